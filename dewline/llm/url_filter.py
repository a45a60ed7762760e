"""URL filtering with allow/block rules and a fallback classifier for URLs that match no rule.

Rule-labelled URLs train one character-level model per verdict: a variable-order Markov chain with
Witten-Bell smoothing, which backs off to the longest observed context. Unmatched URLs are scored
by the per-character log-likelihood ratio of the two models, calibrated on a holdout set of labelled
URLs. All processing runs in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dewline.bounded import nested_literal
from dewline.llm.rows import pack_columns, unpack_columns
from dewline.llm.text import ascii_lower
from dewline.storage import materialize

ALLOW, BLOCK = "allow", "block"

_START, _END = "\x02", "\x03"
_UNSEEN_CHAR_PROBABILITY = 1 / 256
_FOLDS = 5
_MIN_VARIANCE = 1e-3
_BROADCAST_GRAMS = 200_000


@dataclass(frozen=True)
class UrlRule:
    """Rule matching URLs on a lowercase `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A verdict is {ALLOW!r} or {BLOCK!r}")


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    *,
    max_order: int = 4,
    block_threshold: float = 0.5,
    url_column: str = "url",
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict`, `log_ratio` and `block_probability` to `pages`.

    The longest matching rule applies, with ties going to the first. A URL that matches no rule is
    blocked if its block probability, assuming equal priors, exceeds `block_threshold`. Training
    URLs are deduplicated, and contexts are up to `max_order` characters long. Rules are embedded in
    the query plan as literals, so use at most a few thousand.

    A URL that is null or lacks `://` has an empty host and path; null is scored as an empty string.
    Training needs rule-labelled URLs of both verdicts; without them the probability is 0.
    """
    url = F.coalesce(F.col(url_column), F.lit(""))
    packed = _with_matching_rule(
        pack_columns(pages, url=url, key=F.unhex(F.sha2(url, 256))), rules
    )
    is_holdout = F.pmod(F.xxhash64("url"), F.lit(_FOLDS)) == 0
    labelled = packed.select("key", "url", "fit.verdict", is_holdout.alias("held"))
    urls = materialize(labelled.distinct())
    ngrams = urls.select(
        "key", "verdict", "held", F.explode(_char_ngrams(max_order)).alias("gram")
    )
    ratios = materialize(
        _compute_mean_log_ratios(
            ngrams, materialize(_compute_ngram_log_ratios(ngrams, max_order))
        )
    )
    scored = packed.join(ratios, "key").withColumn(
        "probability", _calibrate_block_probability(urls, ratios)
    )
    model_verdict = F.when(F.col("probability") > block_threshold, BLOCK).otherwise(
        ALLOW
    )
    return unpack_columns(
        scored,
        host=F.col("host"),
        path=F.col("path"),
        rule=F.concat("fit.host", "fit.path"),
        verdict=F.coalesce("fit.verdict", model_verdict),
        log_ratio=F.col("log_ratio"),
        block_probability=F.col("probability"),
    )


def _with_matching_rule(urls: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    url_pattern = "://([^/?#]*)([^?#]*)"
    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    rules_array = nested_literal(
        [vars(rule) for rule in longest_first],
        "array<struct<verdict: string, host: string, path: string>>",
    )

    def matches_rule(rule: Column) -> Column:
        host_matches = F.concat(F.lit("."), "host").endswith(
            F.concat(F.lit("."), rule["host"])
        )
        return host_matches & F.col("path").startswith(rule["path"])

    host = ascii_lower(F.regexp_extract("url", url_pattern, 1))
    path = F.regexp_extract("url", url_pattern, 2)
    parsed = urls.withColumns({"host": host, "path": path})
    return parsed.withColumn("fit", F.get(F.filter(rules_array, matches_rule), 0))


def _char_ngrams(max_order: int) -> Column:
    """Return the URL's n-grams of `max_order + 1` characters, padded with start and end markers."""
    padded = F.concat(F.lit(_START * max_order), ascii_lower(F.col("url")), F.lit(_END))
    return F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{max_order + 1}}}))."), 1)


def _compute_ngram_log_ratios(ngrams: DataFrame, max_order: int) -> DataFrame:
    """Compute log P(last character | allowed) - log P(last character | blocked) per n-gram."""
    labels = (ALLOW, BLOCK)
    train_counts = [
        F.expr(f"count_if(verdict = '{label}' and not held) as {label}")
        for label in labels
    ]
    counts = materialize(
        ngrams.groupBy("gram").agg(F.count("*").alias("uses"), *train_counts)
    )
    suffix_expr = f"explode(transform(sequence(1, {max_order + 1}), n -> right(gram, n))) as ending"
    suffixes = counts.selectExpr("*", suffix_expr)
    suffix_counts = materialize(
        suffixes.groupBy("ending")
        .agg(*(F.sum(label).alias(label) for label in labels))
        .withColumn("context", F.expr("left(ending, length(ending) - 1)"))
    )
    contexts = suffix_counts.groupBy("context").agg(
        *(F.expr(f"sum({label}) as {label}_total") for label in labels),
        *(
            F.expr(f"greatest(count_if({label} > 0), 1) as {label}_kinds")
            for label in labels
        ),
    )
    backoff_levels = suffix_counts.join(contexts, "context").select(
        "ending",
        F.struct(F.length("ending").alias("depth"), *labels, *contexts.columns[1:]),
    )
    backoff_chains = (
        suffixes.select("gram", "uses", "ending")
        .join(materialize(backoff_levels.toDF("ending", "level")), "ending")
        .groupBy("gram", "uses")
        .agg(F.sort_array(F.collect_list("level")).alias("levels"))
    )
    allow_likelihood, block_likelihood = (
        f"aggregate(levels, {_UNSEEN_CHAR_PROBABILITY}D, (shorter, level) ->"
        f" (level.{label} + level.{label}_kinds * shorter)"
        f" / (level.{label}_total + level.{label}_kinds))"
        for label in labels
    )
    ratio_expr = (
        f"cast(ln({allow_likelihood} / {block_likelihood}) as decimal(12, 8)) as ratio"
    )
    return backoff_chains.selectExpr("gram", "uses", ratio_expr)


def _compute_mean_log_ratios(ngrams: DataFrame, ratios: DataFrame) -> DataFrame:
    """Compute each URL's mean `log_ratio`, broadcasting the top n-grams to avoid join skew."""
    frequent = materialize(
        ratios.orderBy(F.desc("uses"), "gram").limit(_BROADCAST_GRAMS)
    )
    frequent = F.broadcast(frequent.select("gram", "ratio"))
    ngrams = ngrams.select("key", "gram")
    rare = ngrams.join(frequent, "gram", "left_anti").join(
        ratios.select("gram", "ratio"), "gram"
    )
    scored = ngrams.join(frequent, "gram").unionByName(rare)
    return scored.groupBy("key").agg(
        F.expr("double(sum(ratio)) / count(*) as log_ratio")
    )


def _calibrate_block_probability(urls: DataFrame, ratios: DataFrame) -> Column:
    """Estimate P(block | log_ratio) by fitting equal-variance Gaussians to the holdout ratios.

    Falls back to the uncalibrated ratio if the holdout set is too small to separate the verdicts.
    """
    holdout_ratio = F.when(F.col("held"), F.col("log_ratio"))
    moments = (
        urls.filter("verdict is not null")
        .join(ratios, "key")
        .groupBy("verdict")
        .agg(
            F.round(F.avg(holdout_ratio), 9).alias("mean"),
            F.round(F.var_samp(holdout_ratio), 9).alias("variance"),
        )
        .collect()
    )
    if len(moments) < 2:
        return F.lit(0.0)
    allowed, blocked = sorted(moments, key=lambda row: row.verdict)
    slope, midpoint = 1.0, 0.0
    if None not in (allowed.variance, blocked.variance) and allowed.mean > blocked.mean:
        variance = max((allowed.variance + blocked.variance) / 2, _MIN_VARIANCE)
        slope = (allowed.mean - blocked.mean) / variance
        midpoint = (allowed.mean + blocked.mean) / 2
    return 1 / (1 + F.exp(slope * (F.col("log_ratio") - midpoint)))
