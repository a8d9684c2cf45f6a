"""Queries that replay stored data through the streaming jobs, stopping and resuming each between input batches."""

from pyspark.sql import DataFrame, SparkSession

from siftwell.functions.sql import literal, aliased_columns
from siftwell.functions.times import HOUR
from siftwell.model import Table
from siftwell.operators.frames import union_all
from siftwell.plans.curation import build_curated
from siftwell.plans.ingest import LANDED_FILES, LANDED_FILES_SCHEMA
from siftwell.queries.inputs import create_warehouse, read_export, shop_curation
from siftwell.session import create_work_folder
from siftwell.shop import CUSTOMERS, PAYMENT_METHODS, PRODUCTS, SHOP, TRANSACTIONS
from siftwell.sources.tables import read_raw
from siftwell.streaming import intake, monitors
from siftwell.streaming.late_parents import LateParentProcessor
from siftwell.streaming.replay import Replay, replay_export


def _create_replay(spark: SparkSession, data_dir: str, *tables: Table) -> Replay:
    return Replay(
        spark,
        create_work_folder(spark),
        {table: read_raw(spark, data_dir, table) for table in tables},
    )


def stream_ingest_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each export file exactly once as it arrives, and return a per-file summary."""
    warehouse = create_warehouse(spark)
    landing_dir = create_work_folder(spark)
    replay_export(
        read_export(spark, data_dir),
        SHOP,
        landing_dir,
        intake.ingest_stream(warehouse, SHOP, landing_dir),
    )
    source_file_ids = union_all(
        warehouse.read(table.raw_name, "_file_id bigint") for table in SHOP.tables
    )
    file_row_counts = (
        source_file_ids.selectExpr("_file_id AS file_id").groupBy("file_id").count()
    )
    return (
        warehouse.read(LANDED_FILES, LANDED_FILES_SCHEMA)
        .join(file_row_counts, "file_id", "left")
        .selectExpr(
            "file_id",
            "table_name",
            "accepted",
            "coalesce(`count`, 0) AS landed_rows",
            "rejected_records",
        )
    )


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route incoming transactions to the valid or quarantine table, and count both per load."""
    warehouse = create_warehouse(spark)
    replay = _create_replay(spark, data_dir, TRANSACTIONS)
    replay.run(
        intake.quarantine_stream(warehouse, TRANSACTIONS, replay.stream(TRANSACTIONS))
    )
    aggregations = aliased_columns(
        valid_rows="count_if(failed_rules IS NULL)",
        quarantined_rows="count(failed_rules)",
        rule_failures="coalesce(sum(array_size(failed_rules)), 0)",
    )
    routed_df = union_all(
        map(warehouse.read, (TRANSACTIONS.valid_name, TRANSACTIONS.quarantine_name))
    )
    return routed_df.groupBy("_loaded_at").agg(*aggregations)


def stream_curate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate streaming transactions against static curated customer and product tables."""
    warehouse = create_warehouse(spark)
    replay = _create_replay(spark, data_dir, TRANSACTIONS)
    build_curated(
        warehouse, SHOP, shop_curation(spark, data_dir), only=(CUSTOMERS, PRODUCTS)
    )
    replay.run(
        intake.curation_stream(
            warehouse, SHOP, TRANSACTIONS, replay.stream(TRANSACTIONS)
        )
    )
    return warehouse.read(TRANSACTIONS.curated_name, TRANSACTIONS.curated_schema)


def stream_check_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the 16 single-table transaction check results, including key uniqueness across batches."""
    warehouse = create_warehouse(spark)
    replay = _create_replay(spark, data_dir, TRANSACTIONS)
    replay.run(
        monitors.check_stream(
            warehouse, TRANSACTIONS, replay.stream(TRANSACTIONS), "live_results"
        )
    )
    return warehouse.read("live_results")


def stream_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update daily transaction counts and anomaly flags as on-time and late rows arrive."""
    warehouse = create_warehouse(spark)
    replay = _create_replay(spark, data_dir, TRANSACTIONS)
    stream_df = replay.stream(TRANSACTIONS, calendar_state=True)
    replay.run(
        monitors.volume_stream(
            warehouse, stream_df, TRANSACTIONS["transaction_ts"], "live_volume"
        )
    )
    return warehouse.read("live_volume")


def stream_feed_gaps(
    spark: SparkSession, data_dir: str, *, gap_hours: int = 4
) -> DataFrame:
    """Detect event-time gaps per payment method, updating them when late-arriving rows fill a gap."""
    warehouse = create_warehouse(spark)
    replay = _create_replay(spark, data_dir, TRANSACTIONS)
    stream_df = replay.stream(TRANSACTIONS, calendar_state=True)
    payments = stream_df.filter(
        f"array_contains({literal(PAYMENT_METHODS)}, payment_method)"
    )
    event_time = TRANSACTIONS["transaction_ts"].parsed
    replay.run(
        monitors.gap_stream(
            warehouse,
            payments,
            ["payment_method"],
            event_time,
            gap_hours * HOUR,
            "live_gaps",
        )
    )
    return warehouse.read("live_gaps")


def stream_late_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match transaction and customer streams to distinguish customers up to three days late from true orphans."""
    replay = _create_replay(spark, data_dir, TRANSACTIONS, CUSTOMERS)
    customer_fk = next(
        fk for fk in TRANSACTIONS.foreign_keys if fk.parent == CUSTOMERS.name
    )
    processor = LateParentProcessor(create_warehouse(spark), customer_fk)
    replay.run(processor.job(replay.stream(TRANSACTIONS), replay.stream(CUSTOMERS)))
    processor.finish()
    return processor.verdicts()
