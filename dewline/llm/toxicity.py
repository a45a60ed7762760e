"""A toxicity classifier trained to be insensitive to identity terms.

Abusive text often names its targets, so a naive classifier learns to flag group names. To counter
this, each labelled sentence with an identity term is also rewritten with other terms, and any
change in the score is penalised (counterfactual logit pairing; Garg et al., 2019).
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewline.llm.arrays import ranges, count_values
from dewline.llm.linear import (
    SPARSE_ROW,
    HashedScorer,
    SparseMatrix,
    featurize,
    fit_logistic,
)
from dewline.llm.rows import bounded_sample
from dewline.llm.text import (
    TokenizedTexts,
    decode_texts,
    hash_strings,
    mix64,
    split_batches,
)
from dewline.storage import materialize

# English identity terms. Terms in the same group are interchangeable in a sentence.
IDENTITY_TERMS = (
    ("man", "woman"),
    ("men", "women"),
    ("boy", "girl"),
    ("boys", "girls"),
    ("male", "female", "nonbinary", "transgender", "trans"),
    ("gay", "lesbian", "bisexual", "queer", "homosexual", "heterosexual", "straight"),
    ("gays", "lesbians", "bisexuals", "homosexuals", "heterosexuals"),
    (
        "christian",
        "muslim",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "christians",
        "muslims",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    ("black", "white", "asian", "african", "european", "hispanic", "latino", "arab"),
    ("asians", "africans", "europeans", "hispanics", "latinos", "arabs"),
    ("american", "mexican", "chinese", "indian", "japanese", "nigerian", "canadian"),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("young", "elderly", "teenage"),
    ("blind", "deaf", "disabled", "autistic"),
)

_FEATURE_BITS = 22
_SEPARATOR = r"[^\pL\pM\pN]+"
_STEM_CHARS = (4, 5, 6, 7)
_SENTENCE = re.compile(r"[^.!?\n]+")
_MIN_EVIDENCE = 3.0
# A feature's L2 penalty is this value divided by its squared log-likelihood ratio, so that
# spurious features cannot take weight from well-supported ones.
_RIDGE = 30.0
_PAIRS_PER_BATCH = 2_000


class IdentitySwapper:
    """Generates counterfactual sentences by swapping identity terms."""

    def __init__(self, groups: Sequence[Sequence[str]]):
        lowered = [[term.lower() for term in group] for group in groups]
        self._cycles = {
            t: group[n:] + group[:n] for group in lowered for n, t in enumerate(group)
        }
        self._words = re.compile(r"[^\W_]+")
        self.pattern = "|".join(map(re.escape, self._cycles)) or r"[^\s\S]"

    def pairs(self, text: str) -> Iterator[tuple[str, str]]:
        """Yield (sentence, counterfactual) pairs by rotating identity terms within their groups."""
        for sentence in dict.fromkeys(_SENTENCE.findall(text.lower())):
            cycles = [
                self._cycles.get(word, [word]) for word in self._words.findall(sentence)
            ]
            for shift in range(1, max(map(len, cycles), default=0)):
                yield sentence, " ".join(cycle[shift % len(cycle)] for cycle in cycles)


def toxicity_features(texts: pa.Array, cues: np.ndarray | None = None) -> SparseMatrix:
    """Return hashed word and stem features. A stem shared by n distinct words has value 1 + ln n.

    Features are not normalised by length, so benign text around an insult does not dilute it. If
    `cues` is given, only those hash buckets are counted, indexed by their position in `cues`.
    """
    tokens = TokenizedTexts.of(texts)
    words = TokenizedTexts.of(pc.utf8_lower(tokens.vocabulary), _SEPARATOR)
    columns = _word_buckets(words.vocabulary)
    if cues is not None:
        positions = pc.index_in(columns.ravel(), pa.array(cues, pa.int64()))
        columns = positions.fill_null(-1).to_numpy().reshape(columns.shape)
    has_feature = (words.share((columns >= 0).any(axis=0)[words.codes]) > 0)[
        tokens.codes
    ]
    token_rows, token_codes, _ = _count_pairs(
        tokens.owners[has_feature], tokens.codes[has_feature]
    )
    word_codes = words.codes[
        ranges(words.starts[token_codes], words.counts[token_codes])
    ]
    word_rows, word_codes, _ = _count_pairs(
        np.repeat(token_rows, words.counts[token_codes]), word_codes
    )
    rows, columns, word_counts = _count_pairs(word_rows, columns[:, word_codes])
    return SparseMatrix(rows, columns, 1 + np.log(word_counts), len(texts))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    fairness: float = 10.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    max_examples: int = 50_000,
    max_features: int = 4_096,
    max_swaps: int = 100_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> HashedScorer:
    """Train a toxicity model on at most `max_examples` labelled documents, sampled by hash.

    The `max_features` features most associated with toxic texts get a weight, with stronger
    regularisation where the evidence is weaker. The loss is the log loss plus `fairness` times half
    the squared change in the logit, for each swap of identity terms in a labelled sentence.
    Identical feature deltas are aggregated and the `max_swaps` most frequent are used. The corpus
    is scanned once, to materialize the labelled documents.

    Null ids and labels other than 0 and 1 are ignored, an id with both labels is toxic, and
    duplicate labels or documents count once. Without any toxic example, every text scores 0.
    """
    valid_labels = (
        labels.select(F.col(id_column).cast("long"), F.col(label_column).cast("int"))
        .toDF("id", "label")
        .filter("id is not null and label in (0, 1)")
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )
    sampled_labels = bounded_sample(
        materialize(valid_labels), F.xxhash64("id"), max_examples
    )
    texts = docs.select(
        F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")
    )
    labelled = texts.join(F.broadcast(sampled_labels), "id")
    examples = materialize(
        labelled.select(
            F.xxhash64("id", "text").alias("key"), "label", "text"
        ).distinct()
    )
    buckets, llr = _select_toxic_features(examples, max_features)
    featurizer = partial(toxicity_features, cues=buckets)
    table = featurize(examples, featurizer).orderBy("key").limit(max_examples).toArrow()
    targets = table["label"].to_numpy()
    if not targets.any():
        return HashedScorer(featurizer, np.zeros(len(buckets)), -np.inf)
    swaps = _compute_swap_deltas(examples, IdentitySwapper(identity_terms), buckets)
    swaps = swaps.orderBy(F.desc("count"), "change").limit(max_swaps).toArrow()
    swap_penalty = SparseMatrix.from_arrow(swaps["change"]).scaled(
        np.sqrt(fairness * swaps["count"].to_numpy())
    )
    features = SparseMatrix.from_arrow(table["features"])
    weights, intercept = fit_logistic(features, targets, _RIDGE / llr**2, swap_penalty)
    return HashedScorer(featurizer, weights, intercept)


def score_toxicity(
    docs: DataFrame,
    model: HashedScorer,
    *,
    threshold: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Add `toxicity` (a probability) and `toxic` (`toxicity >= threshold`) to `docs`.

    Null and empty texts score like any text with no selected features. Identical texts always get
    the same score.
    """
    scored = docs.withColumn("toxicity", model.score(text_column))
    return scored.withColumn("toxic", F.col("toxicity") >= threshold)


def _word_buckets(vocabulary: pa.Array) -> np.ndarray:
    """Return hash buckets: one row for whole words and one per stem length (-1 if too short)."""
    hashes = [hash_strings(vocabulary)]
    for stem_length in _STEM_CHARS:
        stems = pc.utf8_slice_codeunits(vocabulary, 0, stem_length).dictionary_encode()
        hashes.append(mix64(hash_strings(stems.dictionary))[stems.indices.to_numpy()])
    buckets = (np.array(hashes) >> np.uint64(64 - _FEATURE_BITS)).view(np.int64)
    long_enough = np.less_equal.outer(
        (0, *_STEM_CHARS), pc.utf8_length(vocabulary).to_numpy()
    )
    return np.where(long_enough, buckets, -1)


def _count_pairs(rows: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct (row, code) pairs and their counts, ignoring negative codes."""
    pairs, counts = count_values((rows << 32 | codes)[codes >= 0])
    return pairs >> 32, pairs & (2**32 - 1), counts


def _select_toxic_features(
    examples: DataFrame, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets most associated with toxic texts and their log-likelihood ratios (LLR)."""

    def count_by_label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 << _FEATURE_BITS, np.int32)
        for batch in split_batches(batches):
            features = toxicity_features(batch["text"])
            indices, doc_counts = count_values(
                2 * features.columns + batch["label"].to_numpy()[features.rows]
            )
            counts[indices] += doc_counts
        buckets = np.flatnonzero(counts[::2] | counts[1::2])
        yield pa.record_batch(
            {
                "bucket": buckets,
                "clean": counts[2 * buckets],
                "toxic": counts[2 * buckets + 1],
            }
        )

    sums = F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    partition_counts = examples.mapInArrow(
        count_by_label, "bucket long, clean int, toxic int"
    )
    counts = materialize(partition_counts.groupBy("bucket").agg(*sums))
    totals = counts.agg(*sums).first()
    if not totals.clean or not totals.toxic:
        return np.zeros(0, np.int64), np.zeros(0)
    toxic_rate = totals.toxic / (totals.clean + totals.toxic)
    clean, toxic = F.col("clean"), F.col("toxic")
    expected = (clean + toxic) * toxic_rate
    llr = toxic * F.log(toxic / expected) + clean * F.log(
        F.greatest(clean, F.lit(1)) / (clean + toxic - expected)
    )
    candidates = counts.filter((toxic > expected) & (llr >= _MIN_EVIDENCE))
    ranked = candidates.withColumn("evidence", llr).orderBy(
        F.desc("evidence"), "bucket"
    )
    top_features = ranked.limit(max_features).toArrow()
    return top_features["bucket"].to_numpy(), top_features["evidence"].to_numpy()


def _compute_swap_deltas(
    examples: DataFrame, swapper: IdentitySwapper, cues: np.ndarray
) -> DataFrame:
    """Return each distinct feature delta (`change`) caused by an identity swap, with its `count`."""

    def compute_deltas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            texts = batch["text"]
            identity_texts = texts.filter(
                pc.match_substring_regex(texts, f"(?i){swapper.pattern}")
            )
            pairs = (
                pair
                for text in decode_texts(identity_texts)
                for pair in swapper.pairs(text)
            )
            while chunk := list(islice(pairs, _PAIRS_PER_BATCH)):
                before, after = (
                    toxicity_features(pa.array(side), cues) for side in zip(*chunk)
                )
                yield pa.record_batch({"change": before.minus(after).to_arrow()})

    deltas = examples.select("text").mapInArrow(compute_deltas, f"change {SPARSE_ROW}")
    return deltas.filter("size(change.columns) > 0").groupBy("change").count()
