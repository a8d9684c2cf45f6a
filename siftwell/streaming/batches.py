"""Shared helpers for streaming jobs: input streams, checkpoints and batch labels."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from siftwell.model import Table
from siftwell.session import scratch_scope, clone_session
from siftwell.sources.warehouse import Warehouse

_STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_STREAMING_SHUFFLE_CONF = {"spark.sql.shuffle.partitions": 4}


def read_raw_stream(
    spark: SparkSession, feed_folder: str, table: Table, calendar_state: bool = False
) -> DataFrame:
    """Stream the Parquet files that arrive under ``<feed folder>/raw_<table>``, using the declared raw schema.

    A job's state stores are fixed on its first run, however much the feed grows, so state defaults to RocksDB across
    all configured shuffle partitions. Set ``calendar_state`` only for jobs with one state entry per time bucket: it
    uses just a few in-memory stores, since each commits files in every batch. The caller's session is not modified.
    """
    session = clone_session(
        spark,
        (
            _STREAMING_SHUFFLE_CONF
            if calendar_state
            else {_STATE_PROVIDER: _ROCKSDB_PROVIDER}
        ),
    )
    reader = session.readStream.schema(table.raw_schema).option(
        "recursiveFileLookup", "true"
    )
    return reader.parquet(f"{feed_folder}/{table.raw_name}")


def batch_label(batch_id: int) -> str:
    """Return the label a batch appends under, so that a retry overwrites the earlier attempt."""
    return f"batch-{batch_id}"


def checkpoint_path(warehouse: Warehouse, job_name: str) -> str:
    return f"{warehouse.root}/checkpoints/{job_name}"


def for_each_batch(
    df: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    handler: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> DataStreamWriter:
    """Build a writer that calls ``handler`` on each micro-batch and checkpoints under the warehouse root.

    Temporary data materialized by a batch is deleted when the batch ends.
    """
    writer = df.writeStream.outputMode(mode).option(
        "checkpointLocation", checkpoint_path(warehouse, job_name)
    )
    return writer.foreachBatch(scratch_scope()(handler))


def run_available_now(writer: DataStreamWriter) -> None:
    """Resume the job from its checkpoint, process all available data, and stop it."""
    writer.trigger(availableNow=True).start().awaitTermination()
