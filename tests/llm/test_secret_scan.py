"""Every credential in this file is made up for the test."""

import hashlib
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dewline.llm import queries
from dewline.llm.secret_scan import BASE_RULES, FORMAT_RULES, find_secrets
from dewline.llm.trigrams import MATCH_ALL, build_trigram_postings, build_trigram_query
from tests.llm import corpus
from tests.llm.corpus import to_row_counter, create_documents_df

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
PLAIN_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 12),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]
PLAIN_RULES += [(rule.kind, rule.pattern, 0, 0) for rule in FORMAT_RULES]
FRAGMENTS = [
    *[
        "PassWord",
        "passwd",
        "secret",
        "ſecret",
        "TOKEN",
        "toKen",
        "api_key",
        "ApiKey",
        "AKIA",
    ],
    *[
        "=",
        " = ",
        ": ",
        '"',
        "'",
        " ",
        "\n",
        "😀",
        "é",
        "0123abcd",
        "ABCDEFG7",
        "x" * 11,
    ],
    *[
        "token=",
        "secret:",
        "ghp_" + "Z" * 36,
        "-----BEGIN RSA PRIVATE KEY-----",
        "xoxb-",
    ],
]


def brute_force_scan(text):
    spans = [
        (match.start(), rule_index, match.end(), kind)
        for rule_index, (kind, pattern, group, min_length) in enumerate(PLAIN_RULES)
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, end, kind in sorted(spans)]


def holds(query, text):
    results = (
        term in text if isinstance(term, str) else holds(term, text)
        for term in query.terms
    )
    return all(results) if query.needs_all else any(results)


def assert_equals_brute_force(result, rows):
    assert to_row_counter(result, "doc_id", "text") == Counter(rows)
    for row in result.to_pylist():
        assert [tuple(span.values()) for span in row["secrets"]] == brute_force_scan(
            row["text"]
        )


@pytest.mark.parametrize(
    "pattern, query",
    [
        ("AKIA[A-Z]+", "(aki & kia)"),
        ("abc.*(def|ghij)", "(((ghi & hij) | def) & abc)"),
        ("ab[cd]", "(abc | abd)"),
        ("(abc)+x(def)*", "(abc)"),
    ],
)
def test_builds_trigram_query_from_regex(pattern, query):
    assert str(build_trigram_query(pattern)) == query


@pytest.mark.parametrize(
    "pattern",
    ["[0-9a-f]+", "abc|x", "(abc)?", "ab[^cd]", r"\p{L}abc", "a[b[c]]de", r"\0141bc"],
)
def test_patterns_without_required_trigrams_fall_back_to_match_all(pattern):
    assert build_trigram_query(pattern) == MATCH_ALL


PATTERNS = st.recursive(
    st.sampled_from(["a", "Bc", "abc", "cab", "[ab]", "[^a]", ".", "é"]),
    lambda inner: st.builds(
        str.format,
        st.sampled_from(["{}{}", "({}|{})", "({})?{}", "{}({})+", "({}){{2}}{}"]),
        inner,
        inner,
    ),
    max_leaves=7,
)


@settings(deadline=None, max_examples=200)
@given(PATTERNS, st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    text = data.draw(st.from_regex(pattern, fullmatch=True, alphabet="aBbcé"))
    assert holds(build_trigram_query(pattern), text.lower())


def test_spans_match_brute_force_on_edge_cases(spark):
    rng = random.Random(0)
    rows = [
        (n, "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 40)))) for n in range(400)
    ]
    rows += [(None, "token=" + "a" * 12), (1, None), (2, ""), rows[5]]
    rows += [(7, "token=secret:" + "k" * 12)]
    rows += [(500 + n, "-" * (1_020 + n) + "AKIA" + "Q" * 14) for n in range(6)]
    rows += [
        (600, "z " * 300_000 + "passwd: " + "y" * 12),
        (601, "0123456789abcdef é" * 20_000),
    ]
    result = find_secrets(
        corpus.with_colliding_columns(create_documents_df(spark, rows))
    )
    corpus.assert_no_python_udf_or_cartesian(result)
    result = result.toArrow()
    assert_equals_brute_force(result, rows)
    corpus.assert_colliding_columns_preserved(result)


def test_prebuilt_index_determines_candidate_documents(spark):
    rows = [(1, "é token=abcdefghijklm"), (2, "token=abcdefghijklm 0123456789abcdef")]
    docs = create_documents_df(spark, rows)
    index = build_trigram_postings(docs)
    assert_equals_brute_force(find_secrets(docs, index=index).toArrow(), rows)
    partial_df = find_secrets(docs, BASE_RULES, index=index.filter("doc.id = 1"))
    kinds = to_row_counter(partial_df.select("doc_id", "secrets.kind"))
    assert kinds == Counter([(1, ("assign",)), (2, ("hex",))])


def test_handles_empty_input_and_full_scan_only_rules(spark):
    assert find_secrets(create_documents_df(spark, [])).collect() == []
    assert (
        len(
            find_secrets(create_documents_df(spark, [(1, "f" * 16)]), BASE_RULES[2:])
            .first()
            .secrets
        )
        == 1
    )


def test_secret_spans_query_matches_brute_force(spark, medium_dir):
    expected = Counter()
    for doc_id, text in corpus.read_rows(medium_dir, "documents", "doc_id", "text"):
        spans, base_kinds = brute_force_scan(text), ("assign", "access", "hex")
        base_spans_str = ",".join(
            "{}:{}:{}".format(*span) for span in spans if span[0] in base_kinds
        )
        counts = (sum(span[0] == kind for span in spans) for kind in base_kinds)
        all_spans_str = ",".join("{}:{}:{}".format(*span) for span in spans)
        expected[
            doc_id,
            *counts,
            hashlib.sha256(base_spans_str.encode()).hexdigest(),
            all_spans_str,
        ] += 1
    assert to_row_counter(queries.secret_spans(spark, medium_dir)) == expected
