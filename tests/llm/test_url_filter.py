import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from dewline.bounded import create_local_dataframe
from dewline.llm import queries, url_filter
from dewline.llm.url_filter import UrlRule, filter_urls
from tests.llm import corpus
from tests.llm.corpus import to_row_counter


def create_pages_df(spark, urls):
    return create_local_dataframe(spark, enumerate(urls), "page_id long, url string")


def get_char_contexts(url):
    padded = "\x02" * 4 + url.lower() + "\x03"
    return [
        ([padded[i - n : i] for n in range(5)], padded[i])
        for i in range(4, len(padded))
    ]


def fit_log_likelihood_scorer(training_urls):
    ngram_counts = defaultdict(Counter)
    for contexts, character in (
        pair for url in training_urls for pair in get_char_contexts(url)
    ):
        for context in contexts:
            ngram_counts[context][character] += 1

    def smoothed_probability(contexts, character):
        if not contexts:
            return 1 / 256
        counts = ngram_counts[contexts[-1]]
        backoff_prob = smoothed_probability(contexts[:-1], character)
        if not counts:
            return backoff_prob
        return (counts[character] + len(counts) * backoff_prob) / (
            counts.total() + len(counts)
        )

    return lambda url: sum(
        math.log(smoothed_probability(*pair)) for pair in get_char_contexts(url)
    ) / (len(url) + 1)


def test_url_parsing_and_rule_matching_on_edge_cases(spark):
    long_path = "/en/" + "é" * 200_000
    cases = [
        ("http://A.Example.NET/en/x?y#z", "a.example.net", "/en/x", "example.net/en/"),
        ("http://example.net/EN/", "example.net", "/EN/", "net/"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/"),
        ("http://a.net", "a.net", "", None),
        ("http://a.net?x=/", "a.net", "", None),
        ("http://a.net:80/", "a.net:80", "/", None),
        ("http://internet/", "internet", "/", None),
        ("://org/fr/a://b.net/", "org", "/fr/a://b.net/", "org/fr/"),
        ("x://É.example.com/de/\n😀#/", "É.example.com", "/de/\n😀", "example.com/de/"),
        ("http://example.net" + long_path, "example.net", long_path, "example.net/en/"),
        *[(url, "", "", None) for url in ("example.net/en/", "", None, None)],
    ]
    pages_df = corpus.with_colliding_columns(
        create_pages_df(spark, [case[0] for case in cases])
    )
    result = filter_urls(pages_df, queries.URL_RULES)
    corpus.assert_no_python_udf_or_cartesian(result)
    result = result.toArrow()
    assert to_row_counter(result, "url", "host", "path", "rule") == Counter(cases)
    verdicts = {(rule.host + rule.path, rule.verdict) for rule in queries.URL_RULES}
    assert set(to_row_counter(result, "rule", "verdict")) <= verdicts | {
        (None, "allow"),
        (None, "block"),
    }
    corpus.assert_colliding_columns_preserved(result)


def test_model_matches_brute_force_and_generalizes_to_unmatched_hosts(
    spark, monkeypatch
):
    monkeypatch.setattr(url_filter, "_BROADCAST_GRAMS", 50)
    rng = random.Random(0)
    topics = {
        "allow": ["news", "science", "history", "wiki"],
        "block": ["casino", "bonus", "xxx", "pills"],
    }

    def generate_url(domain, verdict):
        host = f"{corpus.words(rng, 1)[0]}.{domain}"
        return f"http://{host}/" + "/".join(rng.choices(topics[verdict], k=6))

    unmatched = {
        generate_url("info", verdict): verdict for verdict in topics for _ in range(40)
    }
    matched = [
        generate_url(*args)
        for args in (("org", "allow"), ("biz", "block"))
        for _ in range(150)
    ]
    rules = [UrlRule("allow", "org"), UrlRule("block", "biz")]
    result_df = filter_urls(
        create_pages_df(spark, [*unmatched, *matched, *matched[:1] * 200]), rules
    )
    rows = result_df.withColumn(
        "trains", F.pmod(F.xxhash64("url"), F.lit(5)) != 0
    ).collect()
    allow_scorer, block_scorer = (
        fit_log_likelihood_scorer(
            {row.url for row in rows if row.trains and row.rule == rule.host}
        )
        for rule in rules
    )
    for row in rows:
        assert row.log_ratio == pytest.approx(
            allow_scorer(row.url) - block_scorer(row.url), abs=1e-7
        )
    assert {row.url: row.verdict for row in rows if row.rule is None} == unmatched


def test_only_rules_block_when_a_training_class_is_missing(spark):
    urls = ["http://a.biz/", "http://a.bit/"]
    result_df = filter_urls(create_pages_df(spark, urls), [UrlRule("block", "biz")])
    assert to_row_counter(result_df, "page_id", "verdict") == Counter(
        [(0, "block"), (1, "allow")]
    )


def test_handles_empty_input_without_rules(spark):
    assert filter_urls(create_pages_df(spark, []), []).collect() == []


def test_url_verdicts_model_agrees_with_rules_on_held_out_urls(spark, large_dir):
    result_df = queries.url_verdicts(spark, large_dir)
    held_out_df = result_df.filter("rule is not null and pmod(xxhash64(url), 5) = 0")
    accuracy_expr = "avg(int((block_probability > 0.5) = (verdict = 'block')))"
    assert held_out_df.selectExpr(accuracy_expr).first()[0] > 0.9
