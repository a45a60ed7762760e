"""Regex-based secret scanning, pre-filtered by a trigram index.

Each rule's pattern is compiled to a Boolean trigram query. The postings of those trigrams are
intersected per document, and the pattern is verified on the resulting candidates. A rule without
required trigrams runs on every text. All steps run in the JVM.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dewline.llm.rows import (
    bloom_left_join,
    document_key,
    passthrough_column,
    pack_columns,
    unpack_columns,
)
from dewline.llm.trigrams import MATCH_ALL, build_trigram_postings, build_trigram_query
from dewline.storage import materialize


@dataclass(frozen=True)
class SecretRule:
    """A Java regex that must not match the empty string. Matches are leftmost and do not overlap.

    A match is dropped if its capture `group` has fewer than `min_chars` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 0


# Values assigned to secret-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Z0-9+/_.=-]+)""",
        group=2,
        min_chars=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("github", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]{20,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
)


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = BASE_RULES + FORMAT_RULES,
    *,
    index: DataFrame | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add a `secrets` array of each match's `kind`, `start` and `end`, sorted by start, then rule.

    Offsets are zero-based in code points, and the end is exclusive. Matches of different rules may
    overlap. `index` is the stored output of `build_trigram_postings` for these documents; if it is
    omitted, the postings that the rules need are built first.

    Null and empty texts have no matches. Each row is scanned on its own text, regardless of its id.
    """
    if not rules:
        raise ValueError("Need at least one rule")
    queries = [build_trigram_query(rule.pattern) for rule in rules]
    trigrams = set().union(*(query.trigrams for query in queries))
    if index is None:
        index = build_trigram_postings(
            docs, trigrams, id_column=id_column, text_column=text_column
        )
    else:
        index = index.filter(
            F.col("trigram").isin([F.lit(t.encode()) for t in sorted(trigrams)])
        )
    indexed_queries = {
        rank: query for rank, query in enumerate(queries) if query != MATCH_ALL
    }
    matched_ranks = [
        F.when(query.holds(F.col("present")), rank)
        for rank, query in indexed_queries.items()
    ]
    candidates = (
        index.groupBy("doc")
        .agg(F.collect_list("trigram").alias("present"))
        .select(
            "doc",
            F.array_compact(F.array(*matched_ranks).cast("array<int>")).alias("ranks"),
        )
        .filter("size(ranks) > 0")
    )
    packed_df = pack_columns(docs, doc=document_key(id_column, text_column))
    text = passthrough_column(text_column)
    spans_by_rule = []
    for rank, rule in enumerate(rules):
        is_candidate = (
            F.array_contains("ranks", rank) if rank in indexed_queries else F.lit(True)
        )
        spans = F.when(
            is_candidate,
            F.when(text.rlike(rule.pattern), _find_match_spans(text, rule, rank)),
        )
        spans_by_rule.append(F.coalesce(spans, F.array()))
    secrets = F.transform(
        F.sort_array(F.concat(*spans_by_rule)),
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    return unpack_columns(
        bloom_left_join(packed_df, materialize(candidates), "doc"), secrets=secrets
    )


def _find_match_spans(text: Column, rule: SecretRule, rank: int) -> Column:
    """Compute spans by summing match and gap lengths, since Spark does not report match offsets."""

    def get_match_lengths(group: int) -> Column:
        return F.transform(
            F.regexp_extract_all(text, F.lit(rule.pattern), group), _length
        )

    def compute_spans(lengths: Column) -> Column:
        gaps = F.slice(
            F.transform(F.split(text, rule.pattern), _length), 1, F.size(lengths)
        )
        ends = _let(
            F.zip_with(gaps, lengths, lambda gap, length: gap + length), _prefix_sums
        )
        return F.zip_with(ends, lengths, build_span)

    def build_span(end: Column, length: Column) -> Column:
        fields = {
            "start": end - length,
            "rank": F.lit(rank),
            "end": end,
            "kind": F.lit(rule.kind),
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    spans = _let(get_match_lengths(0), compute_spans)
    if not rule.min_chars:
        return spans
    return F.array_compact(
        F.zip_with(
            spans,
            get_match_lengths(rule.group),
            lambda span, n: F.when(n >= rule.min_chars, span),
        )
    )


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums in log n doubling steps; appending one at a time would be quadratic."""

    def add_shifted(sums: Column, step: Column) -> Column:
        offset = F.pow(F.lit(2), step).cast("int")
        return F.transform(
            sums, lambda x, i: F.coalesce(x + F.get(sums, i - offset), x)
        )

    steps = F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int"))
    return F.aggregate(steps, values, add_shifted)


def _length(text: Column) -> Column:
    return F.length(text)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once, however often `body` refers to it."""
    return F.transform(F.array(value), body)[0]
