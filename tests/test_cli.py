"""Tests for the CLI and the README examples."""

import re
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from siftwell import (
    Field,
    Fresh,
    Positive,
    Required,
    Suite,
    Table,
    Time,
    Unique,
    VolumeWatch,
    cli,
    history,
)
from siftwell.queries.catalogue import QUERIES, with_settings
from tests.comparison import assert_rows_equal

README = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
READINGS = Suite(
    (
        Table(
            "readings",
            (Field("Reading Id"), Field("taken", "date", formats=("dd.MM.yyyy",))),
            (
                Required(1, "readings", "Reading Id"),
                Unique(2, "readings", "Reading Id"),
                Time(5, "readings", "taken", formats=("dd.MM.yyyy",)),
            ),
        ),
    ),
    VolumeWatch("readings", "taken", "daily_readings"),
    delimiter=";",
)
CUSTOM_SUITE_ARGS = ("--suite", f"{__name__}:READINGS")


@pytest.fixture
def run(spark, warehouse, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def invoke_cli(*args):
        cli.main([*map(str, args), "--warehouse", warehouse.root])
        return capsys.readouterr().out

    return invoke_cli


def test_shop_pipeline_runs_end_to_end(spark, warehouse, run, tmp_path):
    run("generate", "--landing", tmp_path / "landing")
    assert run("run", "--landing", tmp_path / "landing").count("|failed|") == 2
    assert "|customers   |500 " in run("report", "curated_row_counts")
    assert "|FAILED    |FAILED " in run(
        "query", "health_summary", "--save-as", "health"
    )
    assert warehouse.read("health").first().total_checks == 37
    assert warehouse.history(history.ANOMALIES).count() == 2


@pytest.fixture
def deliveries(tmp_path):
    """Create two landing directories, each containing one readings CSV file."""
    csv_by_dir = {
        "first": '1;02.03.2025\n1;2025-03-03\n2;"so;on"\n',
        "second": "1;04.03.2025\n3,5;2025-03-05\n",
    }
    for dir_name, text in csv_by_dir.items():
        (tmp_path / dir_name).mkdir()
        (tmp_path / dir_name / "readings.csv").write_text(f"reading id;taken\n{text}")
    return [tmp_path / dir_name for dir_name in csv_by_dir]


def test_batch_commands_support_custom_suite(
    spark, warehouse, run, deliveries, tmp_path
):
    run("ingest", "--landing", deliveries[0], *CUSTOM_SUITE_ARGS)
    assert "2/3 rows failed field_uniqueness" in run("validate", *CUSTOM_SUITE_ARGS)
    for command in (
        "curate",
        "revalidate",
        "quarantine",
        "backfill",
        "tidy",
        "publish",
    ):
        run(command, *CUSTOM_SUITE_ARGS)
    run("merge", "--landing", deliveries[1], *CUSTOM_SUITE_ARGS)
    export_path = run(
        "export", "--output", tmp_path / "out", *CUSTOM_SUITE_ARGS
    ).strip()

    assert_rows_equal(
        spark.read.csv(export_path, header=True, sep=";"),
        [("1", "2025-03-04"), ("3,5", "2025-03-05")],
    )
    statuses_df = warehouse.history(history.RUNS).select("dataset", "status")
    assert_rows_equal(
        statuses_df, [("raw", "failed"), ("raw", "failed"), ("curated", "passed")]
    )


def test_incremental_commands_support_custom_suite(warehouse, run, deliveries):
    run("ingest-new", "--landing", deliveries[0], *CUSTOM_SUITE_ARGS)
    run("increment", 1, "--rows", warehouse.root, *CUSTOM_SUITE_ARGS)
    for job in ("quarantine", "curate", "checks", "volume"):
        run("stream", job, "--feed", warehouse.root, *CUSTOM_SUITE_ARGS)

    assert_rows_equal(
        warehouse.read("curated_readings"), [("1", date(2025, 3, 2), 1, 1)]
    )
    assert_rows_equal(
        warehouse.read("quarantined_readings").select("taken"), [("so;on",)]
    )
    assert_rows_equal(
        warehouse.read("live_readings_results").select("rule_no", "failed_rows"),
        [(1, 0), (2, 2), (5, 1)],
    )
    assert_rows_equal(
        warehouse.read("live_readings_volume").selectExpr(
            "day(event_day)", "row_count"
        ),
        [(2, 1), (3, 1)],
    )


def test_strict_and_fail_on_options_exit_with_error(run, deliveries):
    with pytest.raises(
        SystemExit, match="no accepted file for customers, products, transactions"
    ):
        run("ingest", "--landing", deliveries[0], "--strict")
    run("ingest", "--landing", deliveries[0], "--strict", *CUSTOM_SUITE_ARGS)
    with pytest.raises(SystemExit, match="raw run ended as failed"):
        run("validate", "--fail-on", "failed", *CUSTOM_SUITE_ARGS)

    (deliveries[1] / "readings_more.csv").write_text("reading id;taken\n9;soon")
    run("ingest", "--landing", deliveries[1], *CUSTOM_SUITE_ARGS)
    run("validate", "--fail-on", "failed", *CUSTOM_SUITE_ARGS)
    with pytest.raises(SystemExit, match="ended as warning"):
        run("validate", "--fail-on", "warning", *CUSTOM_SUITE_ARGS)


def test_published_tables_can_be_read_without_spark(run, deliveries, tmp_path):
    def read_published_column(table_name, column):
        return sorted(pq.read_table(tmp_path / "open" / table_name)[column].to_pylist())

    for day, landing_dir in enumerate(deliveries, start=1):
        run(
            "run",
            "--landing",
            landing_dir,
            "--clock",
            f"2025-03-0{day}",
            *CUSTOM_SUITE_ARGS,
        )
        run("publish", "--open-to", tmp_path / "open", *CUSTOM_SUITE_ARGS)
        assert len(set(read_published_column("validation_runs", "run_id"))) == 2 * day
    assert read_published_column("curated_readings", "Reading Id") == ["1", "3,5"]
    assert read_published_column("validation_runs", "status") == [
        "failed",
        "passed",
        "passed",
        "passed",
    ]
    assert read_published_column("latest_runs", "dataset") == ["curated", "raw"]

    assert "|deleted|2 " in run("retract", "2025-03-02", *CUSTOM_SUITE_ARGS)
    assert run("superseded").count("/raw_readings/") == 2


@pytest.mark.parametrize(
    ("field", "rule"),
    [
        (Field("value", "date"), Time(1, "t", "value", formats=("dd.MM.yyyy",))),
        (Field("value", "date", formats=("dd.MM.yyyy",)), Fresh(1, "t", "value", 2)),
        (Field("value", "int"), Positive(1, "t", "value", strip="$")),
    ],
)
def test_rule_and_field_parsing_options_must_match(field, rule):
    with pytest.raises(ValueError, match="same strip and formats"):
        Table("t", (field,), (rule,))


def test_query_settings_are_cast_to_types_of_their_defaults():
    reference_time = datetime(2026, 2, 1)

    def get_query_kwargs(name, **settings):
        return with_settings(name, settings, reference_time).keywords

    drilldown = get_query_kwargs(
        "check_drilldown", dimensions="validity,timeliness", failing_only="false"
    )
    assert drilldown == {
        "dimensions": ("validity", "timeliness"),
        "failing_only": False,
    }
    assert get_query_kwargs("price_drift", recent_from="2026-01-31") == {
        "recent_from": datetime(2026, 1, 31)
    }
    assert get_query_kwargs("latest_daily_series", dataset="raw") == {"dataset": "raw"}
    assert get_query_kwargs("check_freshness") == {"clock": reference_time}
    with pytest.raises(ValueError, match="it has: top"):
        get_query_kwargs("top_failing_values", tops="3")


def test_readme_lists_every_query():
    assert [name for name in QUERIES if f"| `{name}` |" not in README] == []


def test_readme_example_runs(spark, tmp_path):
    (tmp_path / "meters.csv").write_text("meter_id,site\nM0000001,north\n")
    rows = [
        "reading_id,meter_id,kwh,taken_at",
        "1,M0000001,1.5,2025-01-06",
        "2,M0000002,1,2025-01-06",
        "3,M1,0,soon",
    ]
    (tmp_path / "readings.csv").write_text("\n".join(rows))
    namespace = {
        "spark": spark,
        "landing_folder": str(tmp_path),
        "warehouse_folder": str(tmp_path / "warehouse"),
    }
    for example in re.findall(r"```python\n(.*?)```", README, re.DOTALL)[:2]:
        exec(example, namespace)
    assert_rows_equal(
        namespace["clean_readings"],
        [("1", "M0000001", Decimal("1.500"), datetime(2025, 1, 6))],
    )
    assert_rows_equal(
        namespace["results"].filter("NOT passed").select("rule_no"),
        [(rule_no,) for rule_no in range(4, 9)],
    )
