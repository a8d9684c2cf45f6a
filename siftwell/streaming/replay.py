"""Replay stored data through a streaming job in arrival order to backfill the job's state."""

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from siftwell.functions.times import spans
from siftwell.model import Suite, Table
from siftwell.operators.frames import union_all
from siftwell.session import run_in_parallel
from siftwell.sources.folders import Folder, ScratchFolder
from siftwell.sources.landing import unpack_export
from siftwell.streaming.batches import run_available_now, read_raw_stream

DEFAULT_DELIVERY_COUNT = 3


class Replay:
    """Replays raw tables into a feed folder, one load-time range per delivery. A single load is never split."""

    def __init__(
        self, spark: SparkSession, feed_folder: str, raw: Mapping[Table, DataFrame]
    ):
        self._spark = spark
        self._feed_folder = feed_folder
        self._raw = raw
        for table in raw:
            Folder(spark, f"{feed_folder}/{table.raw_name}").create()

    def stream(self, table: Table, calendar_state: bool = False) -> DataFrame:
        """Return a streaming DataFrame of the table's replayed rows."""
        return read_raw_stream(self._spark, self._feed_folder, table, calendar_state)

    def run(
        self, writer: DataStreamWriter, num_deliveries: int = DEFAULT_DELIVERY_COUNT
    ) -> None:
        """Publish the deliveries in order. After each, resume the job from its checkpoint until it catches up."""
        time_filters = _split_time_range(
            self._raw.values(), "_loaded_at", num_deliveries
        )
        for index, staging_folders in enumerate(
            run_in_parallel(
                self._spark,
                [partial(self._pack, time_filter) for time_filter in time_filters],
            )
        ):
            for table, folder in staging_folders.items():
                folder.move_to(f"{self._feed_folder}/{table.raw_name}/delivery-{index}")
            run_available_now(writer)

    def _pack(self, time_filter: str) -> dict[Table, ScratchFolder]:
        """Stage one delivery next to the feeds, where it is not yet visible to any stream."""
        staging_folders = {
            table: ScratchFolder(self._spark, self._feed_folder) for table in self._raw
        }
        for table, folder in staging_folders.items():
            folder.write(self._raw[table].filter(time_filter))
        return staging_folders


def replay_export(
    export_df: DataFrame,
    suite: Suite,
    landing_path: str,
    writer: DataStreamWriter,
    num_deliveries: int = DEFAULT_DELIVERY_COUNT,
) -> None:
    """Unpack an export into the landing folder one delivery-time range at a time, resuming the job after each."""
    for time_filter in _split_time_range([export_df], "delivered_at", num_deliveries):
        unpack_export(export_df.filter(time_filter), suite, landing_path)
        run_available_now(writer)


def _split_time_range(
    dfs: Iterable[DataFrame], column: str, num_ranges: int
) -> list[str]:
    timestamps_df = union_all(df.select(column) for df in dfs)
    start, end = timestamps_df.selectExpr(f"min({column})", f"max({column})").first()
    return spans(
        column,
        (
            [start + (end - start) * i / num_ranges for i in range(1, num_ranges)]
            if start
            else []
        ),
    )
