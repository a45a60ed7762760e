from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from dewline.operators.slicing import MIN_SLICE_ROWS_SETTING, SLICES_SETTING
from dewline.session import build_session
from tests import odd_fleet

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a SparkSession in a non-UTC time zone to expose time-zone-dependent behavior."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.checkpoint.dir": str(tmp_path_factory.getbasetemp() / "shared"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return odd_fleet.write(tmp_path_factory.mktemp("odd_fleet"))


@pytest.fixture
def hot_keys(spark) -> Iterator[None]:
    """Treat any key with a tenth of the rows as a hot key, regardless of table size."""
    spark.conf.set(SLICES_SETTING, "40")
    spark.conf.set(MIN_SLICE_ROWS_SETTING, "1")
    yield
    spark.conf.unset(SLICES_SETTING)
    spark.conf.unset(MIN_SLICE_ROWS_SETTING)


@pytest.fixture(params=["whole", "sliced"])
def either_way(request) -> None:
    """Run a test once with plain windows and once with hot-key slicing."""
    if request.param == "sliced":
        request.getfixturevalue("hot_keys")
