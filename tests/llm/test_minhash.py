import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest

from dewline.llm import queries, queries_sql
from dewline.llm.arrays import to_matrix
from dewline.llm.minhash import (
    TensoredMinHash,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.compare import assert_same_rows
from tests.llm import corpus
from tests.llm.corpus import to_row_counter, create_documents_df


def get_shingles(text, size):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - size + 1, 1)) if words else ()
    return {tuple(words[start : start + size]) for start in starts}


def brute_force_dedup(rows, size):
    shingle_sets = [(doc_id, get_shingles(text, size)) for doc_id, text in rows]
    sets_with_id = [
        (doc_id, shingles) for doc_id, shingles in shingle_sets if doc_id is not None
    ]
    pairs = combinations(sets_with_id, 2)
    edges = [
        (a, b) for (a, x), (b, y) in pairs if x and 5 * len(x & y) >= 4 * len(x | y)
    ]
    components = corpus.find_connected_components(dict(sets_with_id), edges) | {
        None: None
    }
    return Counter(
        (n, len(shingles), components[n], components[n] == n)
        for n, shingles in shingle_sets
    )


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = corpus.words(rng, 1)[0]
    return words


@pytest.mark.parametrize("size", [2, 5])
def test_components_match_brute_force_with_small_blocks_and_edge_cases(spark, size):
    rng = random.Random(size)
    base = corpus.words(rng, 150)
    passage = corpus.words(rng, 60)
    long_doc = corpus.words(rng, 60_000)
    chain = [corpus.words(rng, 120)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = [
        apply_random_edits(rng, base, rng.randint(0, 20 // size)) for _ in range(120)
    ] + chain
    texts += [passage + corpus.words(rng, rng.randint(3, 30)) for _ in range(60)]
    texts += [
        long_doc,
        apply_random_edits(rng, long_doc, 50),
        long_doc[:45_000] + corpus.words(rng, 15_000),
    ]
    texts = [" ".join(words) for words in texts]
    texts += [
        None,
        None,
        "",
        " \t\n",
        "one",
        "ONE\n",
        "É",
        "é",
        "a b",
        "a\x0bb",
        "a\xa0b",
        "b a",
    ]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts),
        (None, "one"),
        (None, "one"),
        (900, "twice"),
        (900, "twice"),
    ]
    rows += [(901, "left"), (901, "right"), (902, "right"), (901, None)]
    docs = corpus.with_colliding_columns(create_documents_df(spark, rows))
    result_df = find_near_duplicates(
        docs, TensoredMinHash(shingle_words=size), block_rows=16
    )
    assert to_row_counter(result_df) == brute_force_dedup(rows, size)


def test_similarity_threshold_is_inclusive(spark):
    rows = [(1, "a b c d e"), (2, "a b c d e f"), (3, "p q r s"), (4, "p q r s t")]
    result_df = find_near_duplicates(
        create_documents_df(spark, rows), TensoredMinHash(shingle_words=2)
    )
    assert to_row_counter(result_df, "doc_id", "component_id") == Counter(
        [(1, 1), (2, 1), (3, 3), (4, 4)]
    )


def test_half_key_collision_rate_matches_theoretical_probability():
    minhash = TensoredMinHash(shingle_words=1)
    rng = random.Random(0)
    assert (minhash.minhashes, minhash.half_keys**2) == (320, 1024)
    word_lists = [[str(rng.random()) for _ in range(100)] for _ in range(500)]
    first, second = (
        minhash.sketch(pa.array([" ".join(words[word_slice]) for words in word_lists]))
        for word_slice in (slice(0, 90), slice(10, 100))
    )
    for key_column in ("left_keys", "right_keys"):
        collisions = to_matrix(first[key_column]) == to_matrix(second[key_column])
        assert collisions.any(axis=1).all() and collisions.mean() == pytest.approx(
            0.8**5, abs=0.015
        )


def test_deduplication_keeps_one_row_per_component(spark):
    text = corpus.generate_text(random.Random(0), 20)
    rows = [
        (7, text),
        (3, text + " More."),
        (3, text + " More."),
        (5, "own"),
        (5, "own text"),
    ]
    rows += [(8, None), (9, None), (None, text)]
    deduplicated = drop_near_duplicates(
        corpus.with_colliding_columns(create_documents_df(spark, rows))
    ).toArrow()
    assert to_row_counter(deduplicated, "doc_id", "text") == Counter(
        [rows[1], *rows[4:]]
    )
    corpus.assert_colliding_columns_preserved(deduplicated)


def test_handles_empty_input(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []


def test_minhash_duplicates_query_matches_sql(spark, medium_dir):
    expected = corpus.run_sql(queries_sql.WORD_PAIR_COMPONENTS, medium_dir)
    assert_same_rows(queries.minhash_duplicates(spark, medium_dir), expected)
