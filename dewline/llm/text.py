"""Text and tokenization helpers for Spark columns and for flat arrays inside a task."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

# In Java regexes, \S matches anything but ASCII whitespace: space, and tab to carriage return.
WORD_PATTERN = r"\S+"

_CHUNK_BYTES = 2**20


def ascii_lower(text: Column) -> Column:
    """Lowercase only A to Z, leaving lengths and other scripts unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of whole texts, about 1 MiB per slice, to bound memory use when tokenizing."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    boundaries = np.flatnonzero(np.diff(ends // _CHUNK_BYTES)) + 1
    for start, stop in zip([0, *boundaries], [*boundaries, len(texts)], strict=True):
        yield slice(int(start), int(stop))


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each batch into chunks by applying `iter_chunk_slices` to its `text` column."""
    return (
        batch[chunk] for batch in batches for chunk in iter_chunk_slices(batch["text"])
    )


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode texts to Python strings, replacing invalid UTF-8. The texts must not be null."""
    return [
        text.decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


def hash_strings(strings: pa.Array) -> np.ndarray:
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which each bit affects all others."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts, flattened and encoded as indices into a shared vocabulary."""

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separator: str | None = None) -> TokenizedTexts:
        """Tokenize on ASCII whitespace, or on the `separator` regex. A null text has no words."""
        if separator is None:
            word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        else:
            word_lists = pc.split_pattern_regex(texts.fill_null(""), separator)
        words = word_lists.flatten()
        non_empty = pc.not_equal(pc.binary_length(words), 0)
        encoded = words.filter(non_empty).dictionary_encode()
        text_indices = pc.list_parent_indices(word_lists).filter(non_empty).to_numpy()
        counts = np.bincount(text_indices, minlength=len(texts))
        return cls(encoded.dictionary, encoded.indices.to_numpy(), text_indices, counts)

    @property
    def starts(self) -> np.ndarray:
        """The offset of each text's first word."""
        return np.cumsum(self.counts) - self.counts

    def hashes(self) -> np.ndarray:
        return hash_strings(self.vocabulary)[self.codes]

    def share(self, mask: np.ndarray) -> np.ndarray:
        """Return the fraction of each text's words selected by `mask`, or 0 if it has no words."""
        return np.bincount(
            self.owners[mask], minlength=len(self.counts)
        ) / self.counts.clip(1)
