import random
from collections import Counter

import pytest

from dewline.bounded import create_local_dataframe
from dewline.llm import queries
from dewline.llm.mixing import assign_cyclic_weights, explode_copies, mix_sources
from tests.llm import corpus
from tests.llm.corpus import to_row_counter


def create_documents_with_source(spark, rows):
    return create_local_dataframe(
        spark, rows, "doc_id long, text string, source string"
    )


def compute_expected_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[rank % 3] for rank, name in enumerate(names)}
    capped = {}
    while True:
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        scale = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            uncapped.values()
        )
        newly_capped = {
            name: 2 * sizes[name]
            for name in uncapped
            if uncapped[name] * scale > 2 * sizes[name]
        }
        if not newly_capped:
            return capped | {name: weight * scale for name, weight in uncapped.items()}
        capped |= newly_capped


def assert_mix_matches_targets(rows):
    by_source = {}
    for row in rows:
        by_source.setdefault(row["source"], []).append(row)
    sizes = {
        name: sum(row["size"] for row in source_rows)
        for name, source_rows in by_source.items()
    }
    for name, target in compute_expected_targets(sizes).items():
        source_rows, rate = by_source[name], target / max(sizes[name], 1)
        assert all(row["source_size"] == sizes[name] for row in source_rows)
        assert all(row["target"] == pytest.approx(target) for row in source_rows)
        assert all(
            abs(row["copies"] - rate) < 1 and row["copies"] <= 2 for row in source_rows
        )
        assert (
            abs(sum(row["copies"] for row in source_rows) - rate * len(source_rows)) < 1
        )
        sampled_size = sum(row["size"] * row["copies"] for row in source_rows)
        assert abs(sampled_size - target) <= max(row["size"] for row in source_rows)


def test_mix_meets_targets_on_edge_cases_regardless_of_partitioning(spark):
    rng = random.Random(0)
    sources = ["hot"] * 6 + ["Z", "a", "é", "\uffff", "😀", "", None]
    rows = [
        (n, "w " * int(rng.paretovariate(1.2) * 5), rng.choice(sources))
        for n in range(1_500)
    ]
    rows += [
        (None, "x\ty\x0bz\xa0z", "a"),
        (1, None, "a"),
        (2, "", "empty"),
        *[rows[0]] * 40,
    ]
    rows += [(2_000, "long " * 200_000, "Z")]
    docs = corpus.with_colliding_columns(create_documents_with_source(spark, rows))
    mixed_df = queries.build_training_mix(docs)
    corpus.assert_no_python_udf_or_cartesian(mixed_df)
    mixed = mixed_df.toArrow()
    expected = Counter((*row, len((row[1] or "").encode().split())) for row in rows)
    assert to_row_counter(mixed, "doc_id", "text", "source", "size") == expected
    assert_mix_matches_targets(mixed.to_pylist())
    corpus.assert_colliding_columns_preserved(mixed)
    assert to_row_counter(
        queries.build_training_mix(docs.repartition(5))
    ) == to_row_counter(mixed)


def test_explicit_weights_produce_expected_copies(spark):
    docs = create_documents_with_source(
        spark, [(n, "one two", "abc"[n % 3]) for n in range(300)]
    )
    weight_rows = [("a", 3.0), ("b", 1.0), ("x", 9.0)]
    weights = create_local_dataframe(spark, weight_rows, "source string, weight double")
    first, second = (
        explode_copies(mix_sources(docs, weights, seed=n)).toArrow() for n in (1, 2)
    )
    assert (
        to_row_counter(first, "source")
        == to_row_counter(second, "source")
        == {("a",): 225, ("b",): 75}
    )
    assert set(to_row_counter(first, "doc_id", "copy").values()) == {1}
    assert to_row_counter(first, "doc_id") != to_row_counter(second, "doc_id")


def test_weights_cycle_over_many_sources(spark):
    docs = spark.range(3_000).selectExpr("if(id = 0, null, string(id)) as source")
    names = [*sorted(map(str, range(1, 3_000))), None]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        actual = to_row_counter(assign_cyclic_weights(docs, (5, 2, 1)))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert actual == Counter(
        (name, (5, 2, 1)[rank % 3]) for rank, name in enumerate(names)
    )


def test_handles_empty_input_and_null_text(spark):
    assert (
        queries.build_training_mix(create_documents_with_source(spark, [])).collect()
        == []
    )
    mixed_df = queries.build_training_mix(
        create_documents_with_source(spark, [(1, None, None)])
    )
    assert to_row_counter(mixed_df, "size", "source_size", "target", "copies") == {
        (0, 0, 0.0, 0): 1
    }


def test_source_mix_query_meets_targets(spark, medium_dir):
    rows = queries.source_mix(spark, medium_dir).toArrow().to_pylist()
    assert len(rows) == len(corpus.read_rows(medium_dir, "documents", "doc_id"))
    assert all(row["taken"] == row["size"] * row["copies"] for row in rows)
    assert_mix_matches_targets(rows)


def test_only_ascii_whitespace_separates_words(spark):
    chars = [chr(code) for code in (*range(0x100), 0x2003, 0x2028, 0x3000, 0x1F600)]
    docs = create_local_dataframe(
        spark, [(ord(char), f"a{char}b") for char in chars], "doc_id long, text string"
    )
    mixed_df = queries.build_training_mix(docs.selectExpr("*", "'web' as source"))
    assert {chr(row.doc_id) for row in mixed_df.filter("size = 2").collect()} == set(
        " \t\n\v\f\r"
    )
