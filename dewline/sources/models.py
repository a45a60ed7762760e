"""Read and write the model registry (one row per version) and model exports."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from dewline.bounded import collect_bounded, create_local_dataframe
from dewline.ml.linear import FormulaModel, LinearModel, Model
from dewline.protocol import MODEL_NAME, MODEL_TAGS
from dewline.schemas import MODEL_SCHEMA
from dewline.storage import Files, ScratchDirs, unique_name

MAX_MODELS = 10_000

# Non-linear models have no coefficients and store their formula under this tag.
_FORMULA_TAG = "log_odds_sql"


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    """Read all registered versions, or return an empty DataFrame if `path` does not exist."""
    if not Files(spark).exists(path):
        return create_local_dataframe(spark, [], MODEL_SCHEMA)
    return spark.read.schema(MODEL_SCHEMA).parquet(path)


def get_latest_model(
    registry: DataFrame, name: str = MODEL_NAME, as_of: datetime | None = None
) -> Model:
    """Return the highest version of a model, optionally among those registered by `as_of`."""
    versions_df = registry.filter(F.col("model_name") == name)
    if as_of is not None:
        versions_df = versions_df.filter(F.col("registered_time") <= as_of)
    row = versions_df.orderBy(F.desc("model_version")).first()
    if row is None:
        raise LookupError(f"No version of the model {name!r} is registered")
    return model_from_row(row)


def list_models(registry: DataFrame) -> list[Model]:
    """Return all versions of all registered models."""
    return [
        model_from_row(row)
        for row in collect_bounded(registry, MAX_MODELS, "model versions")
    ]


def assign_next_version(registry: DataFrame, model: Model, name: str) -> Model:
    """Return a copy of `model` with the given name and that name's next version number."""
    max_version = (
        registry.filter(F.col("model_name") == name)
        .agg(F.max("model_version"))
        .first()[0]
    )
    return replace(model, name=name, version=(max_version or 0) + 1)


def register_model(
    spark: SparkSession,
    model: Model,
    path: str,
    description: str | None = None,
    tags: Mapping[str, str] = MODEL_TAGS,
) -> None:
    """Append a versioned model to the registry. Concurrent writers are not supported."""
    _model_to_dataframe(spark, model, description, tags).write.mode("append").parquet(
        path
    )


def export_model(spark: SparkSession, model: Model, path: str) -> None:
    """Save a model with its feature order. `load_model` returns the latest export."""
    with pending_export(spark, model, path):
        pass


@contextmanager
def pending_export(spark: SparkSession, model: Model, path: str) -> Iterator[None]:
    """Stage an export in a hidden directory and commit it by renaming if the block succeeds."""
    scratch_dirs = ScratchDirs(spark, path)
    staging_path = f"{scratch_dirs.make('_draft')}/model"
    try:
        _model_to_dataframe(spark, model, None, {}).write.parquet(staging_path)
        yield
        Files(spark).rename(staging_path, f"{path}/{unique_name('export')}")
    finally:
        scratch_dirs.discard()


def load_model(spark: SparkSession, path: str) -> Model:
    """Load the model most recently exported to `path`."""
    exports_df = spark.read.schema(MODEL_SCHEMA).parquet(path, recursiveFileLookup=True)
    return model_from_row(exports_df.orderBy(F.desc("registered_time")).first())


def model_from_row(row: Row) -> Model:
    """Deserialize a model from a registry row."""
    model_key = row.model_name, row.model_version
    if not row.coefficients:
        return FormulaModel(
            tuple(row.features), row.model_tags[_FORMULA_TAG], *model_key
        )
    return LinearModel(
        tuple(row.features), tuple(row.coefficients), row.intercept, *model_key
    )


def _model_to_dataframe(
    spark: SparkSession, model: Model, description: str | None, tags: Mapping[str, str]
) -> DataFrame:
    if isinstance(model, FormulaModel):
        tags = {**tags, _FORMULA_TAG: model.formula}
        weights = ((), 0.0)
    else:
        weights = model.coefficients, model.intercept
    metadata = (
        model.name,
        model.version,
        datetime.now(UTC),
        description,
        list(tags.items()),
    )
    return create_local_dataframe(
        spark, [(*metadata, model.features, *weights)], MODEL_SCHEMA
    )
