"""Streaming jobs for ingestion, quarantine and curation."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from siftwell.model import Suite, Table
from siftwell.operators.row_rules import invalid_rows, valid_rows
from siftwell.plans.incremental import admit
from siftwell.plans.ingest import land
from siftwell.session import run_in_parallel, clone_session, utc_now
from siftwell.sources.csv_files import parse_delivery, read_lines
from siftwell.sources.folders import Folder, escape_glob_path
from siftwell.sources.warehouse import Warehouse
from siftwell.streaming.batches import batch_label, checkpoint_path, for_each_batch

_INGEST_JOB = "ingest"


def ingest_stream(
    warehouse: Warehouse, suite: Suite, landing_path: str
) -> DataStreamWriter:
    """Append each CSV file that arrives under the landing folder to its raw table, exactly once."""
    Folder(warehouse.spark, landing_path).create()
    # Cap the listing parallelism; by default Spark would launch one task per file in the batch.
    listing_tasks = warehouse.spark.sparkContext.defaultParallelism
    session = clone_session(
        warehouse.spark,
        {"spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_tasks},
    )

    def ingest_batch(lines_df: DataFrame, batch_id: int) -> None:
        delivery = parse_delivery(
            lines_df,
            _read_batch_files(lines_df.sparkSession, warehouse, batch_id),
            suite,
        )
        land(warehouse, suite, delivery, utc_now(), append_as=batch_label(batch_id))

    return for_each_batch(
        read_lines(session.readStream, landing_path),
        warehouse,
        _INGEST_JOB,
        ingest_batch,
    )


def _read_batch_files(
    spark: SparkSession, warehouse: Warehouse, batch_id: int
) -> DataFrame:
    """Read a batch's file URLs from Spark's file source log. Empty files produce no lines and appear only there."""
    log_glob = f"{escape_glob_path(checkpoint_path(warehouse, _INGEST_JOB))}/sources/0/{{{batch_id},{batch_id}.compact}}"
    entries_df = spark.read.schema("path string, batchId long").json(log_glob)
    return entries_df.filter(f"batchId = {batch_id}").selectExpr("path AS file_url")


def quarantine_stream(
    warehouse: Warehouse, table: Table, raw_df: DataFrame
) -> DataStreamWriter:
    """Append each incoming row to ``valid_<table>`` or, with the rules it failed, to ``quarantined_<table>``."""

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        outputs = {
            table.valid_name: valid_rows(batch_df, table),
            table.quarantine_name: invalid_rows(batch_df, table),
        }
        label = batch_label(batch_id)
        run_in_parallel(
            warehouse.spark,
            [
                partial(warehouse.append, name, df, label)
                for name, df in outputs.items()
            ],
        )

    return for_each_batch(raw_df, warehouse, table.quarantine_name, route_batch)


def curation_stream(
    warehouse: Warehouse, suite: Suite, table: Table, raw_df: DataFrame
) -> DataStreamWriter:
    """Merge each batch's new keys into the curated table if their parents are stored. Batches must be in load order."""
    return for_each_batch(
        raw_df, warehouse, table.curated_name, partial(admit, warehouse, suite, table)
    )
