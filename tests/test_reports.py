"""Tests for report sort orders and parameters. Report contents are checked against SQL elsewhere."""

import pytest

from siftwell.queries import reports
from tests.comparison import assert_rows_equal, query_layer_rows


@pytest.mark.parametrize(
    ("report", "order"),
    [
        (reports.latest_runs, ["dataset"]),
        (reports.run_history, ["started_at"]),
        (
            reports.latest_check_results,
            ["dataset", "dimension", "table_name", "column_name"],
        ),
        (reports.check_drilldown, ["passed", "severity"]),
        (reports.checks_by_dimension, ["dataset", "dimension_no"]),
        (reports.report_facets, ["facet", "facet_value"]),
        (reports.metrics_history, ["captured_at"]),
        (reports.latest_daily_series, ["captured_at"]),
        (reports.row_count_trend, ["table_name", "captured_at"]),
    ],
)
def test_reports_are_sorted_with_nulls_last(spark, awkward_data, report, order):
    rows = report(spark, awkward_data).toArrow().to_pylist()
    sort_keys = [
        [(row[column] is None, row[column]) for column in order] for row in rows
    ]
    assert len(sort_keys) > 1 and sort_keys == sorted(sort_keys)


def test_anomalies_are_sorted_newest_first(spark, awkward_data):
    timestamps = (
        reports.recent_anomalies(spark, awkward_data)
        .toArrow()["detected_at"]
        .to_pylist()
    )
    assert timestamps == sorted(timestamps, reverse=True)


def test_drilldown_filters_by_dataset_dimensions_and_check_status(spark, awkward_data):
    actual_df = reports.check_drilldown(
        spark,
        awkward_data,
        dataset="curated",
        dimensions=["consistency"],
        failing_only=False,
    )
    expected_sql = """
        SELECT * EXCLUDE (dataset, id, run_id) FROM newest_results
        WHERE dataset = 'curated' AND dimension = 'consistency'"""
    assert actual_df.count() == 2
    assert_rows_equal(actual_df, query_layer_rows(awkward_data, expected_sql))
    assert reports.check_drilldown(spark, awkward_data, dimensions=[]).isEmpty()


def test_daily_series_filters_by_dataset(spark, awkward_data):
    series_df = reports.latest_daily_series(spark, awkward_data, dataset="Raw ")
    assert_rows_equal(series_df.drop("captured_at"), [(0.1, "run 7", "Raw ")])
