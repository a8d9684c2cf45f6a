"""Command-line interface with one subcommand per job. Runs against the shop suite or a custom suite."""

import argparse
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame

from siftwell import history
from siftwell.functions.sql import aliased_columns
from siftwell.model import Suite
from siftwell.operators.curation import curation_funnel
from siftwell.operators.defects import explode_copies
from siftwell.operators.frames import row_counts
from siftwell.operators.synthetic import ShopSize, generate_dirty_shop
from siftwell.plans import (
    curation,
    dashboard,
    incremental,
    ingest,
    maintenance,
    merge,
    refresh,
    retraction,
    validation,
)
from siftwell.queries.catalogue import QUERIES, with_settings
from siftwell.session import build_session, utc_now
from siftwell.shop import SHOP
from siftwell.sources.csv_files import csv_writer
from siftwell.sources.outbox import Outbox
from siftwell.sources.warehouse import Warehouse
from siftwell.streaming import intake, monitors
from siftwell.streaming.batches import run_available_now, read_raw_stream

_OPTIONS = {
    "report": {"choices": dashboard.REPORTS},
    "query": {
        "nargs": "?",
        "choices": QUERIES,
        "metavar": "name",
        "help": "leave it out to list the queries",
    },
    "stream": {"choices": ("quarantine", "curate", "checks", "volume")},
    "number": {"type": int, "help": "the increment's number, rising in load order"},
    "loaded_at": {
        "type": datetime.fromisoformat,
        "help": "the load's time, exactly as in _loaded_at",
    },
    "--rows": {
        "required": True,
        "help": "warehouse or folder with the increment's raw tables",
    },
    "--feed": {
        "required": True,
        "help": "folder in which Parquet files arrive below raw_<table>",
    },
    "--table": {
        "help": "which table's feed (default: the one whose volume the suite watches)"
    },
    "--strict": {
        "action": "store_true",
        "help": "fail, and change nothing, if a table has no accepted file",
    },
    "--fail-on": {
        "choices": ("failed", "warning"),
        "help": "exit with status 1 if a run ends so, or worse",
    },
    "--set": {
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "a keyword argument of the query",
    },
    "--save-as": {"help": "table of the warehouse to replace with the whole result"},
    "--landing": {
        "required": True,
        "help": "folder of CSV files, each named after its table or in a folder that is",
    },
    "--output": {
        "required": True,
        "help": "folder that gets one folder of CSV files per table",
    },
    "--open-to": {
        "help": "folder that gets the curated, history and report tables as plain Parquet, by name"
    },
    "--clock": {
        "type": datetime.fromisoformat,
        "help": "UTC time to judge by (default: now)",
    },
    "--layer": {
        "default": "curated",
        "help": "name of the stored typed layer (default: %(default)s)",
    },
    "--first-date": {
        "type": date.fromisoformat,
        "default": date.min,
        "help": "first load date (default: all)",
    },
    "--last-date": {
        "type": date.fromisoformat,
        "default": date.max,
        "help": "last load date (default: all)",
    },
    "--scale": {
        "type": int,
        "default": 1,
        "help": "size in units of 10,000 transactions (default: %(default)s)",
    },
    "--seed": {
        "type": int,
        "default": 42,
        "help": "the same seed gives the same rows (default: %(default)s)",
    },
}


@dataclass(frozen=True)
class _JobContext:
    """A command's warehouse, suite and parsed options, plus the validation runs it produces."""

    warehouse: Warehouse
    suite: Suite
    options: argparse.Namespace
    runs: list[validation.Run] = field(default_factory=list)

    def results(self, run: validation.Run) -> DataFrame:
        self.runs.append(run)
        return validation.read_results(self.warehouse, run.run_id).orderBy("id")

    def summarise(self, *runs: validation.Run) -> DataFrame:
        self.runs.extend(runs)
        summaries_df = validation.run_summaries(
            self.warehouse, self.suite, [run.run_id for run in runs]
        )
        return summaries_df.orderBy("first_result_id")


def _generate(job: _JobContext) -> None:
    """Write synthetic shop data with injected defects as CSV files to a new landing directory."""
    base_size, scale = ShopSize(), job.options.scale
    size = ShopSize(
        base_size.customers * scale,
        base_size.products * scale,
        base_size.transactions * scale,
    )
    today = (job.options.clock or utc_now()).date()
    for name, df in generate_dirty_shop(
        job.warehouse.spark, size, today, job.options.seed
    ).items():
        csv_writer(explode_copies(df).select(*SHOP[name].columns)).save(
            f"{job.options.landing}/{name}"
        )


def _ingest(job: _JobContext) -> DataFrame:
    """Overwrite the raw tables with the CSV files in the landing directory."""
    ingest.ingest(
        job.warehouse,
        job.suite,
        job.options.landing,
        job.options.clock,
        job.options.strict,
    )
    return ingest.landing_summary(job.warehouse, job.suite)


def _ingest_new(job: _JobContext) -> DataFrame:
    """Append CSV files that have arrived since the last run to the raw tables."""
    run_available_now(
        intake.ingest_stream(job.warehouse, job.suite, job.options.landing)
    )
    return ingest.landing_summary(job.warehouse, job.suite)


def _validate(job: _JobContext) -> DataFrame:
    """Validate the raw tables against all rules and record the run."""
    run, _ = validation.validate_raw(job.warehouse, job.suite, job.options.clock)
    return job.results(run)


def _curate(job: _JobContext) -> DataFrame:
    """Validate the raw tables and overwrite the curated tables."""
    return curation_funnel(
        curation.build_curated(job.warehouse, job.suite),
        job.warehouse.curated_layer(job.suite),
    )


def _revalidate(job: _JobContext) -> DataFrame:
    """Validate a stored typed layer against the foreign-key and freshness rules and record the run."""
    run = validation.validate_curated(
        job.warehouse, job.suite, job.options.clock, job.options.layer
    )
    return job.results(run)


def _refresh(job: _JobContext) -> DataFrame:
    """Validate the raw tables, then rebuild and validate the curated tables."""
    return job.summarise(
        *refresh.refresh(job.warehouse, job.suite, job.options.clock, job.options.clock)
    )


def _run(job: _JobContext) -> DataFrame:
    """Run ingest and refresh end to end, from CSV files to validated curated tables."""
    landing_dir = job.options.landing
    as_of = job.options.clock
    strict = job.options.strict
    return job.summarise(
        *refresh.land_and_refresh(
            job.warehouse, job.suite, landing_dir, as_of, as_of, strict
        )
    )


def _bootstrap(job: _JobContext) -> DataFrame:
    """Create missing tables, and run the initial load only if the warehouse is empty."""
    refresh.bootstrap(job.warehouse, job.suite, job.options.landing)
    return row_counts(
        {name: job.warehouse.read(name) for name in refresh.core_tables(job.suite)}
    )


def _quarantine(job: _JobContext) -> DataFrame:
    """Split each raw table into valid and quarantined rows."""
    curation.quarantine(job.warehouse, job.suite.tables)
    table_names = [
        name
        for table in job.suite.tables
        for name in (table.valid_name, table.quarantine_name)
    ]
    return row_counts({name: job.warehouse.read(name) for name in table_names})


def _increment(job: _JobContext) -> DataFrame:
    """Merge a numbered increment of raw rows into the curated tables, skipping it if already applied."""
    increment_dfs = Warehouse(job.warehouse.spark, job.options.rows).raw_layer(
        job.suite
    )
    incremental.apply_increment(
        job.warehouse, job.suite, job.options.number, increment_dfs
    )
    return row_counts(job.warehouse.curated_layer(job.suite))


def _stream(job: _JobContext) -> None:
    """Run a streaming job on the raw rows that have arrived in a feed since the job's last run."""
    warehouse = job.warehouse
    table = job.suite[job.options.table or job.suite.volume.table]
    read_feed = partial(read_raw_stream, warehouse.spark, job.options.feed, table)
    match job.options.stream:
        case "quarantine":
            run_available_now(intake.quarantine_stream(warehouse, table, read_feed()))
        case "curate":
            run_available_now(
                intake.curation_stream(warehouse, job.suite, table, read_feed())
            )
        case "checks":
            run_available_now(
                monitors.check_stream(
                    warehouse, table, read_feed(), f"live_{table.name}_results"
                )
            )
        case "volume":
            stream_df = read_feed(calendar_state=True)
            time_field = table[job.suite.volume.column]
            run_available_now(
                monitors.volume_stream(
                    warehouse, stream_df, time_field, f"live_{table.name}_volume"
                )
            )


def _merge(job: _JobContext) -> DataFrame:
    """Upsert the CSV files in the landing directory into the curated tables."""
    staging_warehouse = Warehouse(
        job.warehouse.spark, f"{job.warehouse.root}/merged_export"
    )
    ingest.ingest(staging_warehouse, job.suite, job.options.landing)
    actions_df = merge.merge_export(
        job.warehouse, job.suite, staging_warehouse.raw_layer(job.suite)
    )
    return (
        actions_df.groupBy("table_name", "action")
        .count()
        .orderBy("table_name", "action")
    )


def _retract(job: _JobContext) -> DataFrame:
    """Delete one load from the raw tables and propagate the changes to the curated tables."""
    changes_df = retraction.retract_load(
        job.warehouse, job.suite, job.options.loaded_at
    )
    return (
        changes_df.groupBy("table_name", "action")
        .count()
        .orderBy("table_name", "action")
    )


def _export(job: _JobContext) -> None:
    """Export the curated tables as CSV to <output>/<table>, overwriting existing files."""
    destination = Outbox(job.warehouse.spark, job.options.output)
    print(
        *ingest.export_tables(
            destination, job.suite, job.warehouse.curated_layer(job.suite)
        ),
        sep="\n",
    )


def _publish(job: _JobContext) -> DataFrame | None:
    """Overwrite the six dashboard report tables, and optionally export all tables for external tools."""
    if job.options.open_to:
        outbox = Outbox(job.warehouse.spark, job.options.open_to)
        print(
            *dashboard.publish_tables(job.warehouse, job.suite, outbox).values(),
            sep="\n",
        )
        return None
    return row_counts(dashboard.publish_reports(job.warehouse, job.suite), "report")


def _report(job: _JobContext) -> DataFrame:
    """Show one report."""
    return dashboard.REPORTS[job.options.report](job.warehouse, job.suite)


def _query(job: _JobContext) -> DataFrame | None:
    """Run a predefined shop suite query on the warehouse (or on --source), or list the available queries."""
    if job.options.query is None:
        print(
            *[
                f"{name}: {query.__doc__.splitlines()[0]}"
                for name, query in QUERIES.items()
            ],
            sep="\n",
        )
        return None
    settings = dict(setting.split("=", 1) for setting in job.options.set)
    query = with_settings(job.options.query, settings, job.options.clock or utc_now())
    result_df = query(job.warehouse.spark, job.options.source or job.warehouse.root)
    return (
        job.warehouse.replace(job.options.save_as, result_df)
        if job.options.save_as
        else result_df
    )


def _backfill(job: _JobContext) -> DataFrame:
    """Backfill daily check results for past load dates."""
    results = maintenance.backfill(
        job.warehouse, job.suite, job.options.first_date, job.options.last_date
    )
    return (
        results.groupBy("load_date")
        .agg(*aliased_columns(failed_checks="count_if(NOT passed)"))
        .orderBy("load_date")
    )


def _run_maintenance(job: _JobContext) -> DataFrame:
    """Close abandoned runs, prune old metrics, and compact the history and pending-row tables."""
    as_of = job.options.clock or utc_now()
    maintenance.close_abandoned_runs(job.warehouse, job.suite, as_of)
    maintenance.prune_metrics(job.warehouse, job.suite, as_of)
    maintenance.compact(job.warehouse, history.RESULTS, history.ANOMALIES)
    incremental.prune_waiting_tables(job.warehouse, job.suite)
    return row_counts({name: job.warehouse.history(name) for name in history.SCHEMAS})


def _list_superseded_folders(job: _JobContext) -> None:
    """List directories no longer referenced by any table, one per line, for a retention job to expire."""
    for name in job.warehouse.names():
        for folder in job.warehouse.superseded(name):
            print(folder)


_COMMANDS: dict[
    str, tuple[Callable[[_JobContext], DataFrame | None], tuple[str, ...]]
] = {
    "generate": (_generate, ("--landing", "--scale", "--seed", "--clock")),
    "ingest": (_ingest, ("--landing", "--clock", "--strict")),
    "ingest-new": (_ingest_new, ("--landing",)),
    "validate": (_validate, ("--clock", "--fail-on")),
    "curate": (_curate, ()),
    "revalidate": (_revalidate, ("--clock", "--layer", "--fail-on")),
    "refresh": (_refresh, ("--clock", "--fail-on")),
    "run": (_run, ("--landing", "--clock", "--strict", "--fail-on")),
    "bootstrap": (_bootstrap, ("--landing",)),
    "quarantine": (_quarantine, ()),
    "increment": (_increment, ("number", "--rows")),
    "stream": (_stream, ("stream", "--feed", "--table")),
    "merge": (_merge, ("--landing",)),
    "retract": (_retract, ("loaded_at",)),
    "export": (_export, ("--output",)),
    "publish": (_publish, ("--open-to",)),
    "report": (_report, ("report",)),
    "query": (_query, ("query", "--clock", "--set", "--save-as")),
    "backfill": (_backfill, ("--first-date", "--last-date")),
    "tidy": (_run_maintenance, ("--clock",)),
    "superseded": (_list_superseded_folders, ()),
}


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--warehouse",
        default="warehouse",
        help="folder of the stored tables (default: %(default)s)",
    )
    common.add_argument(
        "--source",
        help="folder of <table>.parquet tables that the warehouse starts as a copy of",
    )
    common.add_argument(
        "--suite",
        default="siftwell.shop:SHOP",
        help="module:name of a Suite (default: %(default)s)",
    )
    common.add_argument(
        "--show",
        type=int,
        default=50,
        help="how many result rows to print (default: %(default)s)",
    )
    parser = argparse.ArgumentParser(
        prog="siftwell", description="Validate, curate and monitor tables on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, parents=[common], help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print its summary. Exit with 1 on an incomplete delivery or if a run triggers ``--fail-on``."""
    options = _build_parser().parse_args(argv)
    warehouse = Warehouse(build_session(), options.warehouse, options.source)
    job = _JobContext(warehouse, pkgutil.resolve_name(options.suite), options)
    try:
        summary_df = options.action(job)
    except ingest.IncompleteDeliveryError as exc:
        raise SystemExit(str(exc)) from exc
    if summary_df is not None:
        summary_df.show(options.show, truncate=False)
    warehouse.free_replaced()
    for run in job.runs:
        if options.fail_on and run.status in ("failed", options.fail_on):
            raise SystemExit(f"the {run.dataset} run ended as {run.status}")
