"""Trigram index for prefiltering the documents a regular expression can match (Cox, 2012).

Trigrams are three-byte substrings of the ASCII-lowercased text, so one index supports both
case-sensitive and case-insensitive patterns.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Collection, Iterable
from dataclasses import dataclass
from functools import reduce
from itertools import product
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dewline.llm.rows import document_key
from dewline.llm.text import ascii_lower

_MAX_ALTERNATIVES = 16
_MAX_CLASS_SIZE = 6
_CHUNK_BYTES = 1024


@dataclass(frozen=True)
class TrigramQuery:
    """Boolean AND or OR query over `terms`, which are trigrams or nested queries."""

    needs_all: bool
    terms: frozenset[TrigramQuery | str]

    @property
    def trigrams(self) -> set[str]:
        return set().union(
            *({t} if isinstance(t, str) else t.trigrams for t in self.terms)
        )

    def holds(self, doc_trigrams: Column) -> Column:
        """Evaluate the query against an array column of a document's trigrams."""
        conditions = [
            (
                term.holds(doc_trigrams)
                if isinstance(term, TrigramQuery)
                else F.array_contains(doc_trigrams, F.lit(term.encode()))
            )
            for term in sorted(self.terms, key=str)
        ]
        logical_op = operator.and_ if self.needs_all else operator.or_
        return reduce(logical_op, conditions, F.lit(self.needs_all))

    def __str__(self) -> str:
        return (
            "("
            + (" & " if self.needs_all else " | ").join(sorted(map(str, self.terms)))
            + ")"
        )


MATCH_ALL = TrigramQuery(True, frozenset())


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a trigram query satisfied by every text that matches `pattern`.

    Returns `MATCH_ALL` if no trigram is required, if Python's regex parser rejects the pattern, or
    if it uses syntax that Java interprets differently (nested character classes, Unicode case
    folding, comments, vertical whitespace, octal escapes).
    """
    if re.search(r"\[[^\]]*(\[|&&)|\(\?[a-zA-Z]*[uUx]|\\[v0]", pattern):
        return MATCH_ALL
    try:
        return _to_query(_analyse_sequence(syntax.parse(pattern)))
    except re.error:
        return MATCH_ALL


def build_trigram_postings(
    docs: DataFrame,
    trigrams: Collection[str] | None = None,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Build an inverted index of (`trigram`, `doc`) rows, optionally limited to `trigrams`."""
    text = ascii_lower(F.col(text_column)).cast("binary")
    chunks = (
        docs.select(
            document_key(id_column, text_column).alias("doc"), text.alias("text")
        )
        .selectExpr("*", f"explode(sequence(0, length(text), {_CHUNK_BYTES})) as start")
        .selectExpr("doc", f"substring(text, start + 1, {_CHUNK_BYTES + 2}) as chunk")
        .filter("length(chunk) >= 3")
    )
    postings = chunks.selectExpr(
        "*", "explode(sequence(1, length(chunk) - 2)) as at"
    ).selectExpr("substring(chunk, at, 3) as trigram", "doc")
    if trigrams is not None:
        # Filter on hashes, because an IN predicate on integers compiles to a jump table.
        trigram_hashes = [
            F.hash(F.lit(trigram.encode())) for trigram in sorted(trigrams)
        ]
        postings = postings.filter(F.hash("trigram").isin(trigram_hashes))
    return postings.distinct()


# Analysis result for a subpattern: the exact set of strings it can match, or else a query.
_MatchInfo = frozenset[str] | TrigramQuery


def _combine(needs_all: bool, operands: Iterable[TrigramQuery | str]) -> TrigramQuery:
    terms: set[TrigramQuery | str] = set()
    for operand in operands:
        if operand == MATCH_ALL and not needs_all:
            return MATCH_ALL
        can_flatten = isinstance(operand, TrigramQuery) and (
            operand.needs_all == needs_all or len(operand.terms) == 1
        )
        terms |= operand.terms if can_flatten else {operand}
    if len(terms) == 1 and isinstance(single_term := next(iter(terms)), TrigramQuery):
        return single_term
    return TrigramQuery(needs_all, frozenset(terms))


def _to_query(known: _MatchInfo) -> TrigramQuery:
    if isinstance(known, TrigramQuery):
        return known
    queries = (
        _combine(True, (text[i : i + 3] for i in range(len(text) - 2)))
        for text in known
    )
    return _combine(False, queries)


def _analyse_sequence(nodes: Iterable[tuple]) -> _MatchInfo:
    """Concatenate adjacent exact-match sets while they stay small, else fall back to a query."""
    queries, exact = [], frozenset([""])
    for info in (_analyse_node(*node) for node in nodes):
        if isinstance(info, TrigramQuery):
            queries = [*queries, _to_query(exact), info]
            exact = frozenset([""])
        elif len(exact) * len(info) > _MAX_ALTERNATIVES:
            queries = [*queries, _to_query(exact)]
            exact = info
        else:
            exact = frozenset(map("".join, product(exact, info)))
    return _combine(True, [*queries, _to_query(exact)]) if queries else exact


def _analyse_node(opcode, value) -> _MatchInfo:
    match opcode:
        case syntax.LITERAL if value < 128:
            return frozenset([chr(value).lower()])
        case syntax.IN if len(value) <= _MAX_CLASS_SIZE:
            return _merge_alternatives([_analyse_node(*member) for member in value])
        case syntax.BRANCH:
            return _merge_alternatives(
                [_analyse_sequence(branch) for branch in value[1]]
            )
        case syntax.SUBPATTERN:
            return _analyse_sequence(value[-1])
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return frozenset([""])
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_count, max_count, body = value
            if (min_count, max_count) == (0, 1):
                return _merge_alternatives([frozenset([""]), _analyse_sequence(body)])
            return _to_query(_analyse_sequence(body)) if min_count else MATCH_ALL
    return MATCH_ALL


def _merge_alternatives(alternatives: list[_MatchInfo]) -> _MatchInfo:
    if any(isinstance(alternative, TrigramQuery) for alternative in alternatives):
        return _combine(False, map(_to_query, alternatives))
    return frozenset().union(*alternatives)
