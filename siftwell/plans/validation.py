"""Validation runs that record their results, metrics, anomalies and status in the history tables."""

import time
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame

from siftwell import history
from siftwell.functions.sql import literal, aliased_columns, names
from siftwell.model import Suite
from siftwell.operators import checks
from siftwell.operators.curation import Curation
from siftwell.operators.frames import single_row_frame, union_all
from siftwell.operators.reports import join_runs
from siftwell.operators.volume import event_day, with_z_scores
from siftwell.rules import Rule
from siftwell.session import run_in_parallel, materialize, scratch_scope, utc_now
from siftwell.sources.warehouse import Warehouse

# Columns that identify a daily series. With one point per day, window partitions are bounded by the number of days.
_SERIES_KEYS = ("table_name", "metric_name")


class Run:
    """A validation run of one dataset as of ``clock``. It is closed last, so an interrupted run stays ``running``."""

    def __init__(
        self, warehouse: Warehouse, dataset: str, clock: datetime | None = None
    ):
        self.warehouse = warehouse
        self.dataset = dataset
        self.clock = clock or utc_now()
        self.run_id = str(uuid4())
        self.status = "running"
        self._began = time.monotonic()

    @scratch_scope()
    def record(
        self, suite: Suite, tables: Mapping[str, DataFrame], rules: Sequence[Rule]
    ) -> "Run":
        """Execute and record the full run. Failed checks determine the status but do not abort the run."""
        self.open()
        daily_counts_df = materialize(aggregate_daily_counts(suite, tables, rules))
        daily_metrics_df = to_daily_metric_points(suite, daily_counts_df)

        def record_checks() -> DataFrame:
            stored_df = self.record_results(
                tables, rules, {suite.volume.table: daily_counts_df}
            )
            self.record_metrics(stored_df, daily_metrics_df)
            return stored_df

        results_df, _ = run_in_parallel(
            self.warehouse.spark,
            [record_checks, partial(self.record_anomalies, daily_metrics_df)],
        )
        self.close(results_df)
        return self

    def open(self) -> None:
        """Compact small history parts and log the run as ``running``."""
        for name, schema in history.SCHEMAS.items():
            self.warehouse.merge_small_parts(name, schema)
        self._log(finished_at=None)

    def record_results(
        self,
        tables: Mapping[str, DataFrame],
        rules: Sequence[Rule],
        rule_metrics: Mapping[str, DataFrame] | None = None,
    ) -> DataFrame:
        """Write one result per rule, assigning ids in rule order after the last stored id."""
        rule_position = (
            f"array_position({literal([rule.number for rule in rules])}, rule_no)"
        )
        results_df = checks.validate(tables, rules, self.clock, rule_metrics)
        last_id = _last_id(self.warehouse, history.RESULTS)
        columns = (
            f"{last_id}L + {rule_position} AS id",
            "run_id",
            *checks.RESULT_COLUMNS,
        )
        return self._append(
            history.RESULTS, results_df, *columns, last_id=last_id + len(rules)
        )

    def record_metrics(
        self, results_df: DataFrame, daily_metrics_df: DataFrame
    ) -> DataFrame:
        """Write the row count and check failure rate of each validated table, plus the daily metrics."""
        table_metrics_df = checks.table_metrics(results_df).selectExpr(
            "*", f"{literal(self.clock)} AS captured_at"
        )
        return self._append(
            history.METRICS,
            union_all([table_metrics_df, daily_metrics_df]),
            "run_id",
            *table_metrics_df.columns,
        )

    def record_anomalies(self, daily_metrics_df: DataFrame) -> DataFrame:
        """Write the outliers in the daily metrics, assigning ids in date order after the last stored id."""
        return log_anomalies(self.warehouse, {self: daily_metrics_df})

    def close(self, results_df: DataFrame) -> None:
        """Log the final status derived from the results. The end time is ``clock`` plus the elapsed time."""
        self.status = checks.run_status(results_df).first().status
        self._log(
            finished_at=self.clock + timedelta(seconds=time.monotonic() - self._began)
        )

    def _log(self, finished_at: datetime | None) -> None:
        entry_df = single_row_frame(
            self.warehouse.spark,
            f"{literal(self.clock)} AS started_at",
            f"CAST({literal(finished_at)} AS TIMESTAMP_NTZ) AS finished_at",
            f"{literal(self.dataset)} AS dataset",
            f"{literal(self.status)} AS status",
        )
        self._append(history.RUNS, entry_df, "run_id", *entry_df.columns)

    def _append(
        self, name: str, df: DataFrame, *columns: str, **metadata: int
    ) -> DataFrame:
        # The run id is the part label, so the final run log entry overwrites the initial one.
        output_df = df.selectExpr("*", f"{literal(self.run_id)} AS run_id").selectExpr(
            *columns
        )
        return self.warehouse.append(name, output_df, label=self.run_id, notes=metadata)


def log_anomalies(
    warehouse: Warehouse, metrics_by_run: Mapping[Run, DataFrame]
) -> DataFrame:
    """Append every run's daily metric outliers in one write. Ids follow the last stored id, by run and then date."""
    series_df = union_all(
        daily_metrics_df.selectExpr(
            f"{run_no} AS run_no",
            f"{literal(run.run_id)} AS run_id",
            f"{literal(run.clock)} AS detected_at",
            *_SERIES_KEYS,
            "captured_at",
            "CAST(metric_value AS BIGINT) AS row_count",
        )
        for run_no, (run, daily_metrics_df) in enumerate(metrics_by_run.items())
    )
    last_id = _last_id(warehouse, history.ANOMALIES)
    outliers_df = with_z_scores(series_df, ("run_no", *_SERIES_KEYS)).filter(
        "is_anomaly"
    )
    anomalies_df = outliers_df.selectExpr(
        f"{last_id}L + row_number() OVER (PARTITION BY {names(_SERIES_KEYS)} ORDER BY run_no, captured_at) AS id",
        "run_id",
        *_SERIES_KEYS,
        "CAST(row_count AS DOUBLE) AS observed_value",
        "expected_low",
        "expected_high",
        "z_score",
        "detected_at",
        "captured_at AS observed_at",
    )
    label = "_".join(run.run_id for run in metrics_by_run)
    return warehouse.append(
        history.ANOMALIES,
        anomalies_df,
        label,
        notes=lambda df: {"last_id": last_id + df.count()},
    )


def _last_id(warehouse: Warehouse, name: str) -> int:
    """Return the last assigned id. It is saved in table metadata, so only the first run after an overwrite scans."""
    cached_id = warehouse.notes(name).get("last_id")
    return (
        warehouse.history(name).selectExpr("coalesce(max(id), 0)").first()[0]
        if cached_id is None
        else cached_id
    )


def aggregate_daily_counts(
    suite: Suite, tables: Mapping[str, DataFrame], rules: Sequence[Rule] = ()
) -> DataFrame:
    """Aggregate the monitored table by day, computing its row-level rule counts and daily volume in one scan."""
    volume_config = suite.volume
    df = tables[suite.volume.table]
    day = event_day(
        df,
        volume_config.column,
        suite[volume_config.table][volume_config.column].formats,
    )
    return checks.aggregate_rule_metrics(
        df, [rule for rule in rules if rule.table == volume_config.table], _day=day
    )


def to_daily_metric_points(suite: Suite, daily_counts_df: DataFrame) -> DataFrame:
    """Convert the row counts from ``aggregate_daily_counts`` to metric points timestamped at the start of each day."""
    return daily_counts_df.filter("_day IS NOT NULL").selectExpr(
        f"{literal(suite.volume.table)} AS table_name",
        f"{literal(suite.volume.metric_name)} AS metric_name",
        "CAST(total_rows AS DOUBLE) AS metric_value",
        "CAST(_day AS TIMESTAMP_NTZ) AS captured_at",
    )


def validate_raw(
    warehouse: Warehouse, suite: Suite, clock: datetime | None = None
) -> tuple[Run, Curation]:
    """Record a run of all rules on the raw layer. Return the run and a ``Curation`` over the same file snapshot."""
    raw_tables = warehouse.raw_layer(suite)
    return Run(warehouse, history.RAW, clock).record(
        suite, raw_tables, suite.rules
    ), Curation(suite, raw_tables)


def validate_curated(
    warehouse: Warehouse,
    suite: Suite,
    clock: datetime | None = None,
    layer: str = history.CURATED,
) -> Run:
    """Record a run of the foreign-key and freshness rules on a stored typed layer to verify the curation output."""
    return Run(warehouse, layer, clock).record(
        suite, warehouse.curated_layer(suite, layer), suite.curated_rules
    )


def read_results(warehouse: Warehouse, run_id: str | None = None) -> DataFrame:
    """Read the results of one run, or of all runs, with each run's ``dataset`` and ``run_status``."""
    runs_df, results_df = (
        _read_run_rows(warehouse, name, run_id and [run_id])
        for name in (history.RUNS, history.RESULTS)
    )
    return join_runs(results_df, runs_df, "dataset", "status").withColumnRenamed(
        "status", "run_status"
    )


def _read_run_rows(
    warehouse: Warehouse, name: str, run_ids: Sequence[str] | None
) -> DataFrame:
    """Read history rows for the given runs. If each still has its own part, as recent runs do, scan only those."""
    if run_ids is None:
        return warehouse.history(name)
    if warehouse.parts(name).keys() >= set(run_ids):
        return warehouse.read(name, history.SCHEMAS[name], run_ids)
    return warehouse.history(name).filter(
        f"run_id IN ({', '.join(map(literal, run_ids))})"
    )


def run_summaries(
    warehouse: Warehouse, suite: Suite, run_ids: Sequence[str] | None = None
) -> DataFrame:
    """Return the given runs, or all runs, with counts of their results, metric points and anomalies."""
    runs_df, results_df, metrics_df, anomalies_df = (
        _read_run_rows(warehouse, name, run_ids) for name in history.SCHEMAS
    )
    history_df = union_all(
        [
            results_df,
            metrics_df.selectExpr("run_id", "true AS is_point"),
            anomalies_df.selectExpr("run_id", "true AS is_anomaly"),
        ]
    )
    aggregations = aliased_columns(
        checks="count(id)",
        failed_checks="count_if(NOT passed)",
        first_result_id="min(id)",
        last_result_id="max(id)",
        metric_points="count(is_point)",
        anomaly_count="count(is_anomaly)",
        watched_rows=f"max(total_rows) FILTER (WHERE table_name = {literal(suite.volume.table)})",
    )
    summaries_df = runs_df.join(
        history_df.groupBy("run_id").agg(*aggregations), "run_id", "left"
    )
    return summaries_df.fillna(
        0, ["checks", "failed_checks", "metric_points", "anomaly_count"]
    )
