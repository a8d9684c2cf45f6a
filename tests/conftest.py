"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from siftwell import Warehouse
from siftwell.plans import curation
from tests import awkward, export_model

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local session in a time zone with daylight saving, to catch time-zone-dependent results."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseSerialGC",
        )
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """The folder that holds the sample tables at scales sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_data(sample_data: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the smallest sample tables with edge-case rows added, and return their directory."""
    return awkward.write_tables(
        sample_data / "sf0.001", tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture(scope="session")
def landed_export(awkward_data: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the raw tables expected from ingesting the edge-case export, and return their directory."""
    return export_model.write_raw_layer(
        export_model.read_export(awkward_data), tmp_path_factory.mktemp("landed")
    )


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def no_broadcast(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins so that queries are planned as they are for large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def gated_counts(monkeypatch: pytest.MonkeyPatch) -> list[int]:
    """Record the number of rows that each full table build joins to its parent tables."""
    row_counts = []
    original_join = curation.with_parents_found

    def count_and_join(df: DataFrame, *args: object) -> DataFrame:
        row_counts.append(df.count())
        return original_join(df, *args)

    monkeypatch.setattr(curation, "with_parents_found", count_and_join)
    return row_counts
