"""A weakly supervised text quality classifier that needs no manual labels.

Overlapping heuristic labelling functions vote on every document. Expectation-maximisation estimates
each function's accuracy from their agreement (Dawid and Skene, 1979). The posterior labels then
train a linear scorer on hashed features, which generalises to texts on which the functions abstain
or disagree.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewline.llm.arrays import count_values
from dewline.llm.linear import (
    HashedScorer,
    SparseMatrix,
    featurize,
    fit_logistic,
    sigmoid,
)
from dewline.llm.rows import bounded_sample
from dewline.llm.text import (
    WORD_PATTERN,
    TokenizedTexts,
    hash_strings,
    mix64,
    split_batches,
)
from dewline.storage import materialize

JUNK, ABSTAIN, GOOD = 0, 1, 2

_FEATURE_BITS = 16
_MAX_LABELLERS = 12
_RIDGE = 0.02
_EM_ITERATIONS = 200
# Smoothing prior: every labeller starts with one pseudo-vote at 80% accuracy.
_PRIOR_RIGHT, _PRIOR_VOTES = 0.8, 1
# Each labeller detects only some kinds of junk, so a GOOD vote must never rule junk out.
_ACCURACY_ON_JUNK = (0.2, 0.6)
_ACCURACY_ON_GOOD = (0.8, 0.999)

# Word shapes: a run of uppercase letters maps to A, digits to 0, and lowercase or non-ASCII to a.
_SHAPE_OF_BYTE = np.frombuffer(
    bytes.maketrans(
        (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
        + bytes(range(128, 256)),
        b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
    ),
    np.uint8,
)
# The word shapes that each measure counts.
_SHAPE_PATTERNS = {
    "plain": r"""^["'(]?(A?a|A|0)([-'.,](A?a|0))*["')]?[.,;:!?]?["')]?$""",
    "symbolic": r"[#$%&*|~^<>{}\\]|[!?]{2}",
    "letterless": r"^[^Aa0]+$",
    "sentence_end": r"""[Aa0]["')]?[.!?]["')]?$""",
}


@dataclass(frozen=True)
class LabellingFunction:
    """A threshold heuristic on `measure`, the fraction of a text's words with some property.

    Votes GOOD at or beyond the `good` threshold and JUNK at or beyond the `junk` threshold.
    Abstains between the two and on texts with fewer than `min_words` words.
    """

    measure: str
    good: float
    junk: float
    min_words: int = 1

    def vote(self, fractions: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
        junk_score = (fractions - self.good) / (self.junk - self.good)
        conditions = [word_counts < self.min_words, junk_score <= 0, junk_score >= 1]
        return np.select(conditions, [ABSTAIN, GOOD, JUNK], ABSTAIN)


LABELLING_FUNCTIONS = (
    LabellingFunction("plain", good=0.8, junk=0.6),
    LabellingFunction("symbolic", good=0.05, junk=0.25, min_words=4),
    LabellingFunction("letterless", good=0.1, junk=0.3, min_words=4),
    LabellingFunction("shouted", good=0.1, junk=0.4, min_words=4),
    LabellingFunction("sentence_end", good=0.02, junk=0.005, min_words=40),
    LabellingFunction("short_word", good=0.15, junk=0.05, min_words=20),
    LabellingFunction("commonest_word", good=0.15, junk=0.3, min_words=20),
    LabellingFunction("stutter", good=0.05, junk=0.3, min_words=6),
    LabellingFunction("echo", good=0.15, junk=0.35, min_words=12),
    LabellingFunction("repeated_phrase", good=0.3, junk=0.7, min_words=20),
)


class WordProfile:
    """Per-word properties of a batch of texts, used by the labellers and the scorer."""

    def __init__(self, texts: pa.Array):
        self.words = words = TokenizedTexts.of(texts)
        shapes = _shapes(words.vocabulary).dictionary_encode()
        self._shapes = shapes.dictionary
        self._shape_codes = shapes.indices.to_numpy()[words.codes]
        self._lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
        # Offset word codes by 1, because 0 marks the start of a text.
        self._in_text = words.owners << 32 | (words.codes + 1)
        self._stutter = np.diff(self._in_text, prepend=-1) == 0
        ngram_hashes = self._in_text.view(np.uint64)
        for _ in range(2):
            ngram_hashes = mix64(self._previous(ngram_hashes)) + self._in_text.view(
                np.uint64
            )
        ngram_codes = pa.array(ngram_hashes).dictionary_encode().indices.to_numpy()
        self._repeated = np.diff(np.maximum.accumulate(ngram_codes), prepend=-1) == 0

    def measures(self) -> dict[str, np.ndarray]:
        """Return, for each measure, the fraction of each text's words that have that property."""
        words = self.words
        flags = {
            name: self._shaped(pattern) for name, pattern in _SHAPE_PATTERNS.items()
        }
        is_upper = pc.utf8_is_upper(words.vocabulary).to_numpy(zero_copy_only=False)
        flags["shouted"] = is_upper[words.codes] & (self._lengths > 2)
        flags["short_word"] = flags["plain"] & (self._lengths <= 3) & ~self._stutter
        near_repeat = self._stutter | (
            self._in_text == self._previous(self._previous(self._in_text))
        )
        flags |= {
            "stutter": self._stutter,
            "echo": near_repeat,
            "repeated_phrase": self._repeated,
        }
        word_keys, counts = count_values(self._in_text)
        max_counts = np.zeros(len(words.counts), np.int64)
        np.maximum.at(max_counts, word_keys >> 32, counts)
        fractions = {name: words.share(mask) for name, mask in flags.items()}
        return fractions | {"commonest_word": max_counts / words.counts.clip(1)}

    def features(self) -> SparseMatrix:
        """Return relative frequencies of words, shape bigrams, and shapes by length and repetition."""
        words = self.words
        shapes = hash_strings(self._shapes)[self._shape_codes]
        repetition = (self._repeated + 2 * self._stutter + 1).astype(np.uint64)
        hashes = [
            words.hashes(),
            mix64(mix64(self._previous(shapes)) + shapes),
            mix64(shapes + self._lengths.clip(max=20).astype(np.uint64)),
            mix64(shapes - repetition),
            mix64(repetition),
        ]
        rows = np.tile(words.owners, len(hashes))
        counts = SparseMatrix.counting(
            rows, np.concatenate(hashes), len(words.counts), _FEATURE_BITS
        )
        return counts.scaled(1 / words.counts.clip(1))

    def _shaped(self, pattern: str) -> np.ndarray:
        matches = pc.match_substring_regex(self._shapes, pattern)
        return matches.to_numpy(zero_copy_only=False)[self._shape_codes]

    def _previous(self, values: np.ndarray) -> np.ndarray:
        """Lag `values` by one word, filling with 0 at the start of each text."""
        shifted = np.roll(values, 1)
        shifted[self.words.starts[self.words.counts > 0]] = 0
        return shifted


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good document, and each labeller's per-class accuracy."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_junk: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, doc_counts: np.ndarray) -> LabelModel:
        """Fit by expectation-maximisation on distinct vote patterns, weighted by document count.

        The accuracy bounds make every labeller at least as good as chance. They prevent label
        switching and keep the classes from collapsing onto a single labeller's votes.
        """

        def estimate_accuracy(weights: np.ndarray, label: int) -> np.ndarray:
            correct = weights @ (votes == label)
            total = weights @ (votes != ABSTAIN)
            return (correct + _PRIOR_RIGHT) / (total + _PRIOR_VOTES)

        p_good = ((votes == JUNK).sum(axis=1) < 2).astype(float)
        for _ in range(_EM_ITERATIONS):
            model = cls(
                float((doc_counts @ p_good + 1) / (doc_counts.sum() + 2)),
                estimate_accuracy(doc_counts * p_good, GOOD).clip(*_ACCURACY_ON_GOOD),
                estimate_accuracy(doc_counts * (1 - p_good), JUNK).clip(
                    *_ACCURACY_ON_JUNK
                ),
            )
            p_good, prev_p_good = model.posterior(votes), p_good
            if np.allclose(p_good, prev_p_good, rtol=0, atol=1e-9):
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that each document is good, given its votes."""
        on_good = self.accuracy_on_good
        on_junk = self.accuracy_on_junk
        return sigmoid(
            np.log(self.good_share / (1 - self.good_share))
            + (votes == GOOD) @ np.log(on_good / (1 - on_junk))
            + (votes == JUNK) @ np.log((1 - on_good) / on_junk)
        )


@dataclass(frozen=True)
class QualityModel:
    label_model: LabelModel
    scorer: HashedScorer


def fit_quality_model(
    docs: DataFrame,
    labellers: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
    *,
    max_examples: int = 4_000,
    text_column: str = "text",
) -> QualityModel:
    """Estimate the labellers' accuracies on all of `docs`, then train the scorer.

    The label model collects only the document count per vote pattern to the driver. The scorer
    trains on at most `max_examples` distinct texts, sampled by hash, so duplicates cannot dominate.
    """
    if not 0 < len(labellers) <= _MAX_LABELLERS:
        raise ValueError(f"Need 1 to {_MAX_LABELLERS} labellers")
    place_values = 3 ** np.arange(len(labellers))

    def apply_labellers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            profile = WordProfile(batch["text"])
            fractions, word_counts = profile.measures(), profile.words.counts
            votes = np.array(
                [rule.vote(fractions[rule.measure], word_counts) for rule in labellers]
            )
            yield pa.record_batch(
                {"draw": batch["draw"], "pattern": place_values @ votes}
            )

    def decode_votes(table: pa.Table) -> np.ndarray:
        return table["pattern"].to_numpy()[:, None] // place_values % 3

    texts = docs.select(
        F.xxhash64(text_column).alias("draw"), F.col(text_column).alias("text")
    )
    encoded_votes = texts.mapInArrow(apply_labellers, "draw long, pattern long")
    votes_by_text = materialize(encoded_votes.groupBy("draw", "pattern").count())
    pattern_counts = votes_by_text.groupBy("pattern").agg(F.sum("count").alias("n"))
    patterns = pattern_counts.toArrow().sort_by("pattern")
    label_model = LabelModel.fit(decode_votes(patterns), patterns["n"].to_numpy())

    sampled_votes = bounded_sample(
        votes_by_text.drop("count"), F.col("draw"), max_examples
    )
    sample = texts.join(F.broadcast(sampled_votes), "draw").distinct()
    examples = featurize(sample, quality_features).toArrow().sort_by("draw")
    weights, intercept = fit_logistic(
        SparseMatrix.from_arrow(examples["features"]),
        label_model.posterior(decode_votes(examples)),
        np.full(2**_FEATURE_BITS, _RIDGE),
    )
    return QualityModel(label_model, HashedScorer(quality_features, weights, intercept))


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    *,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Add `quality` (the probability of good text) and `kept` (`quality >= threshold`) to `docs`.

    Texts that are null or have no words score 0. Identical texts always get the same score.
    """
    has_words = F.col(text_column).rlike(WORD_PATTERN)
    quality = F.when(has_words, model.scorer.score(text_column)).otherwise(0.0)
    return docs.withColumn("quality", quality).withColumn(
        "kept", F.col("quality") >= threshold
    )


def quality_features(texts: pa.Array) -> SparseMatrix:
    return WordProfile(texts).features()


def _shapes(vocabulary: pa.Array) -> pa.Array:
    lengths = pc.binary_length(vocabulary).to_numpy()
    starts = np.cumsum(lengths) - lengths
    classes = _SHAPE_OF_BYTE[
        np.frombuffer(vocabulary.buffers()[2] or b"", np.uint8, lengths.sum())
    ]
    keep_mask = (classes != np.roll(classes, 1)) | ~np.isin(classes, list(b"Aa0"))
    keep_mask[starts] = True
    offsets = np.append(0, np.cumsum(keep_mask)[starts + lengths - 1]).astype(np.int32)
    buffers = pa.py_buffer(offsets), pa.py_buffer(classes[keep_mask])
    return pa.StringArray.from_buffers(len(vocabulary), *buffers)
