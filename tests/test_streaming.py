"""Tests for streaming jobs with late-arriving data, restarts and replayed micro-batches."""

from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from siftwell import Warehouse
from siftwell.functions.times import HOUR
from siftwell.queries.streams import stream_ingest_csv
from siftwell.session import clone_session
from siftwell.shop import CUSTOMERS, SHOP, TRANSACTIONS
from siftwell.streaming import intake, monitors
from siftwell.streaming.batches import run_available_now, read_raw_stream
from siftwell.streaming.late_parents import LateParentProcessor
from tests.builders import LOADED_AT, make_raw_table
from tests.comparison import assert_rows_equal, collect_rows
from tests.export_model import read_export


class Feed:
    """A file-based streaming source for one raw table that tests can append rows to."""

    def __init__(self, spark, base_dir, table):
        self._spark = spark
        self._table = table
        self._folder = base_dir / table.raw_name
        self._folder.mkdir()
        self.stream = read_raw_stream(spark, str(base_dir), table)

    def deliver(self, *row_overrides):
        make_raw_table(self._spark, self._table, *row_overrides).coalesce(
            1
        ).write.parquet(str(self._folder), mode="append")


@pytest.fixture
def feed(spark, tmp_path):
    return Feed(spark, tmp_path, TRANSACTIONS)


@pytest.fixture
def crash_and_resume(warehouse, monkeypatch):
    """Return a helper that fails a job right after it commits to the given table, then restarts it."""

    def run(job, fail_after_table):
        original_commit = warehouse.commit

        def commit_then_fail(name, *args):
            original_commit(name, *args)
            if name == fail_after_table:
                raise InterruptedError

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(warehouse, "commit", commit_then_fail)
            run_available_now(job)
        run_available_now(job)

    return run


def test_ingestion_report_matches_csv_module_for_every_file(spark, awkward_data):
    expected = [
        (f.file_id, f.table_name, f.accepted, len(f.rows), f.rejected_records)
        for f in read_export(awkward_data)
    ]
    assert_rows_equal(stream_ingest_csv(spark, awkward_data), expected)


def test_file_is_ingested_exactly_once_on_batch_replay(
    warehouse, tmp_path, crash_and_resume
):
    job = intake.ingest_stream(warehouse, SHOP, str(tmp_path / "landing"))
    csv_text = "product_id,product_name,category,price\nP1,Kettle,home,1\n"
    (tmp_path / "landing" / "products_a.csv").write_text(csv_text)
    crash_and_resume(job, "raw_products")
    (tmp_path / "landing" / "products_b.csv").write_text(csv_text)
    run_available_now(job)
    ingested_rows = sorted(
        collect_rows(
            warehouse.read("raw_products").selectExpr("_seq", "right(_source_file, 5)")
        )
    )
    assert [name for _, name in ingested_rows] == ["a.csv", "b.csv"] and ingested_rows[
        0
    ][0] < ingested_rows[1][0]


def test_rows_are_routed_exactly_once_on_batch_replay(
    warehouse, feed, crash_and_resume
):
    feed.deliver({}, {"status": "shipped", "quantity": "0"})
    crash_and_resume(
        intake.quarantine_stream(warehouse, TRANSACTIONS, feed.stream),
        TRANSACTIONS.valid_name,
    )
    assert_rows_equal(warehouse.read(TRANSACTIONS.valid_name).select("_seq"), [(1,)])
    assert_rows_equal(
        warehouse.read(TRANSACTIONS.quarantine_name).select("_seq", "failed_rules"),
        [(2, [23, 31])],
    )


def test_calendar_state_uses_fewer_partitions_without_changing_caller_session(
    spark, feed, tmp_path
):
    stream_df = read_raw_stream(spark, str(tmp_path), TRANSACTIONS, calendar_state=True)
    assert stream_df.sparkSession.conf.get("spark.sql.shuffle.partitions") == "4"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_batches_clean_up_temp_files_and_report_empty_files_after_log_compaction(
    spark, warehouse, tmp_path
):
    session = clone_session(
        spark, {"spark.sql.streaming.fileSource.log.compactInterval": 2}
    )
    job = intake.ingest_stream(
        Warehouse(session, warehouse.root), SHOP, str(tmp_path / "landing")
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    files_before = set(checkpoint_dir.rglob("*.parquet"))
    for i in range(2):
        (tmp_path / "landing" / f"products_{i}.csv").touch()
        run_available_now(job)
    assert_rows_equal(
        warehouse.read("landed_files").select("reason"), [("empty file",)] * 2
    )
    assert set(checkpoint_dir.rglob("*.parquet")) == files_before


def test_uniqueness_state_uses_rocksdb_despite_small_first_batch(
    warehouse, feed, tmp_path, crash_and_resume
):
    job = monitors.check_stream(warehouse, TRANSACTIONS, feed.stream, "live")

    def read_uniqueness_counts():
        return tuple(
            warehouse.read("live")
            .filter("rule_no = 20")
            .select("total_rows", "failed_rows")
            .first()
        )

    feed.deliver({}, {"transaction_id": None})
    run_available_now(job)
    assert read_uniqueness_counts() == (2, 0)
    feed.deliver({}, {"transaction_id": None})
    crash_and_resume(job, "live")
    assert read_uniqueness_counts() == (4, 2)
    feed.deliver(
        {}, {"transaction_id": "T2"}, {"transaction_id": "T2"}, {"transaction_id": "T3"}
    )
    run_available_now(job)
    assert read_uniqueness_counts() == (8, 5)
    assert len(list(tmp_path.glob("warehouse/checkpoints/live/state/0/[0-9]*"))) == 8
    assert "RocksDB" in (tmp_path / "warehouse/checkpoints/live/offsets/0").read_text()


def test_anomaly_flag_is_cleared_when_late_rows_restore_daily_volume(
    warehouse, feed, crash_and_resume
):
    job = monitors.volume_stream(
        warehouse, feed.stream, TRANSACTIONS["transaction_ts"], "live"
    )
    low_volume_day_row = {"transaction_ts": "2025-01-01"}
    feed.deliver(
        low_volume_day_row,
        *[{"transaction_ts": f"2025-02-{day}"} for day in range(1, 13)] * 3,
    )
    run_available_now(job)
    assert_rows_equal(
        warehouse.read("live").filter("is_anomaly").select("row_count"), [(1,)]
    )
    feed.deliver(low_volume_day_row, low_volume_day_row)
    crash_and_resume(job, "live_counts")
    assert_rows_equal(
        warehouse.read("live").select("row_count", "is_anomaly"), [(3, False)] * 13
    )


def test_late_row_splits_or_closes_gap(warehouse, feed):
    event_time = TRANSACTIONS["transaction_ts"].parsed
    job = monitors.gap_stream(
        warehouse, feed.stream, ["payment_method"], event_time, 4 * HOUR, "live"
    )
    for hours, expected_gaps in [
        ((0, 14, 20), [(0, 14.0), (14, 6.0)]),
        ((5, 18), [(0, 5.0), (5, 9.0)]),
    ]:
        feed.deliver(
            *[{"transaction_ts": str(datetime(2025, 1, 6, hour))} for hour in hours],
            {"transaction_ts": None},
        )
        run_available_now(job)
        assert_rows_equal(
            warehouse.read("live").selectExpr("hour(gap_start)", "gap_hours"),
            expected_gaps,
        )


def test_rows_awaiting_parent_persist_across_restarts(
    spark, warehouse, tmp_path, feed, crash_and_resume
):
    parent_feed = Feed(spark, tmp_path, CUSTOMERS)
    processor = LateParentProcessor(warehouse, TRANSACTIONS.foreign_keys[0])
    job = processor.job(feed.stream, parent_feed.stream)
    deadline = LOADED_AT + timedelta(hours=72)
    after_deadline = LOADED_AT + timedelta(hours=73)

    feed.deliver(
        *[{"customer_id": key} for key in ("C1", "late", "too late", "never", None)]
    )
    run_available_now(job)
    assert processor.verdicts().isEmpty()

    parent_feed.deliver(
        {},
        *[{"customer_id": "late", "_loaded_at": deadline}] * 2,
        {"customer_id": "too late", "_loaded_at": after_deadline},
    )
    feed.deliver(
        {"_seq": 9, "customer_id": "still waiting", "_loaded_at": after_deadline}
    )
    crash_and_resume(job, "late_customers_of_transactions_customer_id_verdicts")
    resolved_rows = [
        (2, "late", "late_parent", deadline),
        (3, "too late", "orphan", None),
        (4, "never", "orphan", None),
    ]
    assert_rows_equal(processor.verdicts(), resolved_rows)

    processor.finish()
    assert_rows_equal(
        processor.verdicts(), [*resolved_rows, (9, "still waiting", "orphan", None)]
    )
