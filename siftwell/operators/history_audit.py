"""Consistency checks for the run history tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from siftwell import history
from siftwell.functions.sql import literal, aliased_columns, stack, struct
from siftwell.operators.checks import RUN_STATUS
from siftwell.operators.frames import union_labelled

_DETAIL_TABLES = (history.RESULTS, history.METRICS, history.ANOMALIES)


def audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Audit the four history tables, returning ``finding`` and ``row_count`` per ``run_id`` and ``history_table``.

    ``unlisted`` rows have no matching run in the run log, and ``repeated`` rows are duplicates apart from their id.
    For finished runs, ``missing`` means no results or no metrics, and ``wrong_status`` a status the results contradict.
    """
    distinct_dfs = {
        name: tables[name].groupBy(tables[name].drop("id").columns).count()
        for name in _DETAIL_TABLES
    }
    counts = {
        name: f"coalesce(sum(`count`) FILTER (WHERE origin = '{name}'), 0)"
        for name in _DETAIL_TABLES
    }
    duplicates = {
        f"{name}_repeats": f"sum(`count` - 1) FILTER (WHERE origin = '{name}')"
        for name in _DETAIL_TABLES
    }
    run_aggs = aliased_columns(
        listed=f"bool_or(origin = '{history.RUNS}')",
        status="max(status)",
        verdict=RUN_STATUS,
    )
    history_df = union_labelled(
        {history.RUNS: tables[history.RUNS], **distinct_dfs}, "origin"
    )
    run_summary_df = history_df.groupBy("run_id").agg(
        *run_aggs, *aliased_columns(**counts, **duplicates)
    )

    is_finished = "listed AND NOT (status <=> 'running')"
    findings = [
        *(
            (name, "unlisted", f"NOT listed AND {name} > 0", name)
            for name in _DETAIL_TABLES
        ),
        *(
            (name, "repeated", f"{name}_repeats > 0", f"{name}_repeats")
            for name in _DETAIL_TABLES
        ),
        *(
            (name, "missing", f"{is_finished} AND {name} = 0", "0L")
            for name in (history.RESULTS, history.METRICS)
        ),
        (
            history.RUNS,
            "wrong_status",
            f"{is_finished} AND {history.RESULTS} > 0 AND NOT (status <=> verdict)",
            "1L",
        ),
    ]
    findings_expr = stack(
        struct(
            history_table=literal(name),
            finding=literal(finding),
            row_count=f"if({condition}, {count}, NULL)",
        )
        for name, finding, condition, count in findings
    )
    return run_summary_df.selectExpr("run_id", findings_expr).filter(
        "row_count IS NOT NULL"
    )
