import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dewline.llm import queries
from dewline.llm.line_dedup import (
    remove_duplicate_lines,
    variant_keys,
    is_within_edit_distance,
)
from tests.llm import corpus
from tests.llm.corpus import to_row_counter, create_documents_df


def within(a, b, max_edits):
    """Check that the Levenshtein distance is at most `max_edits`, using dynamic programming.

    Exits early once every value in a row exceeds the limit.
    """
    if abs(len(a) - len(b)) > max_edits:
        return False
    row = range(len(b) + 1)
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(row[j] + 1, prev_row[j + 1] + 1, prev_row[j] + (x != y)))
        if min(row) > max_edits:
            return False
    return row[-1] <= max_edits


def brute_force_dedup(rows, max_edits=1, min_fuzzy_length=10):
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        lines = text.split("\n") if text else []
        retained_lines = []
        for line in lines:
            candidates = (
                seen_line
                for seen_line in seen
                if min(len(seen_line), len(line)) >= min_fuzzy_length
            )
            if not line.strip(" \t\r"):
                retained_lines.append(line)
                continue
            if line not in seen and not any(
                within(line, candidate, max_edits) for candidate in candidates
            ):
                retained_lines.append(line)
            seen.add(line)
        results[doc_id, text] = (
            doc_id,
            text and "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        )
    return Counter(results[row] for row in rows)


@settings(deadline=None, max_examples=400)
@given(st.text("ab😀", max_size=6), st.text("ab😀", max_size=6), st.integers(0, 2))
def test_lines_share_variant_key_iff_within_edit_distance(a, b, edits):
    shared_keys = set(variant_keys(a, edits)) & set(variant_keys(b, edits))
    assert (
        bool(shared_keys) == is_within_edit_distance(a, b, edits) == within(a, b, edits)
    )


@pytest.mark.parametrize("edits", [0, 1, 2])
def test_dedup_matches_brute_force_on_near_duplicates_and_edge_cases(spark, edits):
    rng = random.Random(edits)
    base_lines = [" ".join(corpus.words(rng, rng.randint(1, 3))) for _ in range(40)]

    def make_mutated_line():
        line = rng.choice(base_lines)
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(line))
            line = (
                line[:pos]
                + rng.choice(["", "x", "é", "😀"])
                + line[pos + rng.randint(0, 1) :]
            )
        return line

    rows = [(n, "\n".join(make_mutated_line() for _ in range(5))) for n in range(100)]
    rows += [
        (100, None),
        (101, ""),
        (102, "\n \n\nYes.\nYet.\n \nYes.\n"),
        (None, rows[0][1]),
    ]
    rows += [rows[3], (103, "only here"), (103, "only here")]
    docs_df = corpus.with_colliding_columns(create_documents_df(spark, rows))
    result = remove_duplicate_lines(docs_df, max_edits=edits).toArrow()
    assert to_row_counter(
        result, "doc_id", "text", "n_lines", "n_removed"
    ) == brute_force_dedup(rows, edits)
    corpus.assert_colliding_columns_preserved(result)


def test_handles_very_long_lines_and_large_near_duplicate_cluster(spark):
    long_line = " ".join(corpus.words(random.Random(0), 20_000))
    rows = [(0, long_line), (1, long_line[:-1] + "!"), (2, long_line[:-2] + "??")]
    rows += [(10 + n, f"Page {chr(0x4E00 + n)} of the book") for n in range(3_000)]
    unchanged_df = remove_duplicate_lines(create_documents_df(spark, rows)).filter(
        "n_removed = 0"
    )
    assert to_row_counter(unchanged_df, "doc_id") == Counter([(0,), (2,), (10,)])


def test_handles_empty_input(spark):
    assert remove_duplicate_lines(create_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, small_dir):
    rows = corpus.read_rows(small_dir, "documents", "doc_id", "text")
    assert to_row_counter(
        queries.deduplicated_lines(spark, small_dir)
    ) == brute_force_dedup(rows)
