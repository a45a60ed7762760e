"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the input table directory. All but the
last preserve the input columns. See each stage's operator for how it handles edge cases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dewline.llm.decontamination import drop_contaminated, find_contamination
from dewline.llm.line_dedup import remove_duplicate_lines
from dewline.llm.minhash import TensoredMinHash, drop_near_duplicates
from dewline.llm.mixing import explode_copies
from dewline.llm.quality import fit_quality_model, score_quality
from dewline.llm.queries import read_table, build_training_mix
from dewline.llm.rows import passthrough_column, pack_columns, unpack_columns
from dewline.llm.text import WORD_PATTERN
from dewline.storage import new_scratch_path, write_and_read


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality, null and wordless texts using a weakly supervised classifier."""
    return unpack_columns(
        score_quality(_carried(docs), fit_quality_model(docs)).filter("kept")
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines, update `n_chars` and drop modified documents with no words left."""
    deduped_df = remove_duplicate_lines(_carried(docs))
    is_unchanged = F.col("n_removed") == 0
    updates = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = F.when(
            is_unchanged, passthrough_column("n_chars")
        ).otherwise(F.length("text"))
    return unpack_columns(
        deduped_df.filter(is_unchanged | F.col("text").rlike(WORD_PATTERN)), **updates
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs, TensoredMinHash(shingle_words=5, threshold=0.8))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark text."""
    contamination_df = find_contamination(
        _carried(docs), read_table(spark, sf_dir, "benchmark")
    )
    return unpack_columns(drop_contaminated(contamination_df))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per occurrence of each document in the training mix, numbered by `copy`."""
    return explode_copies(build_training_mix(docs))


STAGES = [
    ("quality", keep_good_text),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each result to the shared scratch directory."""
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_and_read(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
    return docs


def _carried(docs: DataFrame) -> DataFrame:
    """Expose `doc_id` and `text`, packing the input row to avoid column name collisions."""
    return pack_columns(docs, doc_id=F.col("doc_id"), text=F.col("text"))
