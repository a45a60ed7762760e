import random
import re
from collections import Counter

import pytest

from dewline.bounded import create_local_dataframe
from dewline.llm import queries, queries_sql
from dewline.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tests.compare import assert_same_rows
from tests.llm import corpus
from tests.llm.corpus import to_row_counter, create_documents_df


def create_benchmark_df(spark, items):
    return create_local_dataframe(spark, items, "item_id long, text string")


def split(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_decontamination(rows, items):
    ngram_index = {}
    for item_id, words in ((item_id, split(text)) for item_id, text in items):
        for start in range(max(len(words) - 9, 1) if words else 0):
            ngram_index.setdefault(tuple(words[start : start + 10]), set()).add(item_id)
    results = Counter()
    lengths = {len(ngram) for ngram in ngram_index}
    for doc_id, words in ((doc_id, split(text)) for doc_id, text in rows):
        hit_positions, matched_item_ids = set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    hit_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids - {None}
        results[
            doc_id,
            len(words),
            tuple(sorted(hit_positions)),
            tuple(sorted(matched_item_ids)),
        ] += 1
    return results


@pytest.mark.parametrize("max_broadcast_windows", [10_000, 1])
def test_contamination_matches_brute_force_on_edge_cases(spark, max_broadcast_windows):
    rng = random.Random(0)
    passages = [corpus.words(rng, count) for count in (3, 9, 10, 11, 30, 30)]
    items = [(n, " ".join(words)) for n, words in enumerate(passages)]
    items += [
        (10, items[4][1]),
        items[2],
        (11, None),
        (12, "?!"),
        (13, "Émile"),
        (None, "no id"),
    ]
    rows = []
    for n in range(80):
        excerpt = rng.choice(passages)[rng.choice([0, 0, 1, 5]) :]
        tokens = corpus.words(rng, rng.randint(0, 3)) + excerpt * rng.randint(1, 2)
        rows.append((n, rng.choice([" ", ",\n", "_"]).join(tokens).title()))
    rows += [
        (90, None),
        (91, ""),
        (92, "émile"),
        (93, "ÉMILE, no ID"),
        rows[0],
        (1, items[0][1]),
    ]
    rows += [(None, items[5][1]), (94, "filler " * 100_000 + items[2][1])]
    result = find_contamination(
        corpus.with_colliding_columns(create_documents_df(spark, rows)),
        corpus.with_colliding_columns(create_benchmark_df(spark, items)),
        max_broadcast_windows=max_broadcast_windows,
    )
    corpus.assert_no_python_udf_or_cartesian(result)
    result = result.toArrow()
    assert to_row_counter(
        result, "doc_id", "n_words", "hit_words", "item_ids"
    ) == brute_force_decontamination(rows, items)
    corpus.assert_colliding_columns_preserved(result)


def test_only_ascii_characters_separate_words(spark):
    code_points = [*range(0x250), 0x2003, 0x2028, 0x3000, 0xFEFF, 0x1F600]
    rows = [(code_point, f"a{chr(code_point)}b") for code_point in code_points]
    items = [(1, "a b")]
    result_df = find_contamination(
        create_documents_df(spark, rows), create_benchmark_df(spark, items)
    )
    assert to_row_counter(
        result_df, "doc_id", "n_words", "hit_words", "item_ids"
    ) == brute_force_decontamination(rows, items)


def test_removes_contaminated_spans_or_documents(spark):
    rows = [(1, "  Before. Red, green: BLUE! After."), (2, "Red and green."), (3, None)]
    contamination_df = find_contamination(
        create_documents_df(spark, rows),
        create_benchmark_df(spark, [(1, "red green blue")]),
    )
    expected = Counter([(1, "  Before. After."), *rows[1:]])
    assert (
        to_row_counter(remove_contaminated_spans(contamination_df), "doc_id", "text")
        == expected
    )
    assert to_row_counter(
        drop_contaminated(contamination_df), "doc_id", "text"
    ) == Counter(rows[1:])
    assert drop_contaminated(contamination_df, max_hit_share=0.7).count() == 3


def test_handles_empty_input(spark):
    docs_df = create_documents_df(spark, [(1, "a b")])
    benchmark_df = create_benchmark_df(spark, [(1, "a b")])
    assert find_contamination(docs_df.limit(0), benchmark_df).collect() == []
    assert to_row_counter(
        find_contamination(docs_df, benchmark_df.limit(0))
    ) == Counter([(1, "a b", 2, (), ())])


def test_query_matches_reference_sql(spark, medium_dir):
    expected = corpus.run_sql(queries_sql.BENCHMARK_HITS, medium_dir)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(queries.benchmark_overlap(spark, medium_dir), expected)
