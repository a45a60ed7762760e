"""Queries that run each corpus operator with production settings on `<data_dir>/<table>.parquet`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dewline.llm import warc
from dewline.llm.decontamination import find_contamination
from dewline.llm.embedding_dedup import CosineSearch, find_near_duplicate_vectors
from dewline.llm.line_dedup import remove_duplicate_lines
from dewline.llm.minhash import TensoredMinHash, find_near_duplicates
from dewline.llm.mixing import assign_cyclic_weights, mix_sources
from dewline.llm.quality import fit_quality_model, score_quality
from dewline.llm.secret_scan import BASE_RULES, find_secrets
from dewline.llm.toxicity import fit_toxicity_model, score_toxicity
from dewline.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls
from dewline.storage import new_scratch_path

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors linked by cosine similarity >= 0.9 and keep one per cluster."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_near_duplicate_vectors(vectors, CosineSearch(threshold=0.9))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate credentials in each document, and count and fingerprint the base rules' matches."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def minhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by word-bigram Jaccard similarity >= 0.8 and keep one per cluster."""
    return find_near_duplicates(
        _read_texts(spark, data_dir), TensoredMinHash(shingle_words=2, threshold=0.8)
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines that match an earlier line to within one character."""
    return remove_duplicate_lines(_read_texts(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a weakly supervised model trained on the corpus itself."""
    docs = _read_texts(spark, data_dir)
    return score_quality(docs, fit_quality_model(docs)).drop("text")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to similarity to rule-matched URLs."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return filter_urls(pages, URL_RULES).drop("url")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. `held_out` marks the 25% reserved for evaluation."""
    docs = _read_texts(spark, data_dir)
    held_out = F.expr("crc32(string(doc_id)) % 4 <=> 2")
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model, threshold=0.3).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        F.col("toxic").cast("int").alias("predicted"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each page as a WARC record, read the archive back, and list its pages."""
    archive_dir = new_scratch_path(spark, "warc")
    warc.write_archive(
        warc.page_records(read_table(spark, data_dir, "pages")), archive_dir
    )
    return warc.list_pages(warc.read_archive(spark, archive_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that each document contributes to the training mix."""
    mixed = build_training_mix(read_table(spark, data_dir, "documents"))
    return mixed.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies as taken",
        "source",
        "copies",
    )


def build_training_mix(docs: DataFrame) -> DataFrame:
    """Mix sources with cyclic weights 5, 2, 1, targeting 150% of the corpus, up to 2 epochs each."""
    return mix_sources(
        docs, assign_cyclic_weights(docs, (5, 2, 1)), budget=1.5, max_epochs=2
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 10-gram overlap with the benchmark and the items it matches."""
    contamination = find_contamination(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) as n_hit",
        "bigint(size(item_ids)) as n_items",
        "sha2(array_join(sort_array(cast(item_ids as array<string>)), ','), 256) as items_sha256",
        "size(hit_words) > 0 as contaminated",
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
