"""Label each raw row with its curation outcome (disposition) and build reconciliation reports from it."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from siftwell.functions.sql import aliased_columns, names, quote
from siftwell.model import LOAD_ORDER
from siftwell.operators.curation import Curation, parent_keys
from siftwell.operators.joins import KeySample, lookup, with_reliable_size_estimate
from siftwell.operators.ordered import first_per_key
from siftwell.operators.row_rules import with_validity
from siftwell.rules import ForeignKey


def with_dispositions(
    curation: Curation,
    table_name: str,
    parent_columns: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Return every raw row of a table with its ``disposition`` and, for duplicates, the ``first_seq`` of its key.

    The first matching disposition applies: ``invalid``, ``duplicate``, then for each foreign key (e.g.
    ``customer_id``) ``unknown_customer`` (no raw parent) or ``dropped_customer`` (only invalid parents), and
    finally ``curated``. ``parent_columns`` maps parent tables to columns to add from the retained parent row.
    """
    table = curation.suite[table_name]
    raw_df = curation.raw[table_name]
    parent_columns = parent_columns or {}
    sample = KeySample(
        raw_df, [[table.key], *(fk.columns for fk in table.foreign_keys)]
    )
    df = lookup(
        with_validity(raw_df, table),
        _duplicate_keys(curation, table_name),
        [table.key],
        "left",
        sample,
    )
    when_clauses = [
        "WHEN NOT is_valid THEN 'invalid'",
        "WHEN _first_seq != _seq THEN 'duplicate'",
    ]
    for fk in table.foreign_keys:
        entity = fk.columns[0].removesuffix("_id")
        flag_column = quote(f"_{entity}_is_curated")
        parent_status_df = _parent_key_statuses(
            curation, fk, flag_column, parent_columns.get(fk.parent, ())
        )
        df = lookup(df, parent_status_df, fk.columns, "left", sample)
        when_clauses += [
            f"WHEN {flag_column} IS NULL THEN 'unknown_{entity}'",
            f"WHEN NOT {flag_column} THEN 'dropped_{entity}'",
        ]
    return df.selectExpr(
        *map(quote, raw_df.columns),
        *[quote(column) for columns in parent_columns.values() for column in columns],
        f"CASE {' '.join(when_clauses)} ELSE 'curated' END AS disposition",
        "if(is_valid AND _first_seq != _seq, _first_seq, NULL) AS first_seq",
    )


def _duplicate_keys(curation: Curation, table_name: str) -> DataFrame:
    """Return keys with multiple valid rows, with ``_first_seq`` identifying the earliest-loaded one."""
    agg_exprs = aliased_columns(
        copies="count(*)", _first_seq=f"min_by(_seq, ({names(LOAD_ORDER)}))"
    )
    key_counts_df = (
        curation.valid(table_name)
        .groupBy(curation.suite[table_name].key)
        .agg(*agg_exprs)
    )
    return with_reliable_size_estimate(
        key_counts_df.filter("copies > 1").drop("copies")
    )


def _parent_key_statuses(
    curation: Curation, fk: ForeignKey, flag_column: str, columns: Sequence[str]
) -> DataFrame:
    """Return one row per raw parent key, flagging whether it is curated and, if so, including its ``columns``."""
    parent = curation.suite[fk.parent]
    if parent.foreign_keys or fk.parent_columns != (parent.key,):
        raise ValueError(
            "dispositions need foreign keys that name the business key of a table without parents"
        )
    flagged_df = with_validity(curation.raw[parent.name], parent)
    deduplicated_df = first_per_key(
        flagged_df, [parent.key], ["is_valid DESC", *LOAD_ORDER]
    )
    column_exprs = [
        f"if(is_valid, {column}, NULL) AS {column}" for column in map(quote, columns)
    ]
    return parent_keys(deduplicated_df, fk, f"is_valid AS {flag_column}", *column_exprs)


def quality_by_segment(
    dispositions_df: DataFrame, segments: Sequence[str]
) -> DataFrame:
    """Count raw, invalid and curated rows per combination of segment values, with subtotals labelled ``all``."""
    count_exprs = {
        "raw_rows": "count(*)",
        "invalid_rows": "count_if(disposition = 'invalid')",
        "curated_rows": "count_if(disposition = 'curated')",
    }
    return (
        dispositions_df.selectExpr(
            "disposition",
            *[f"coalesce({s}, 'unknown') AS {s}" for s in map(quote, segments)],
        )
        .groupBy(*segments)
        .agg(*aliased_columns(**count_exprs))
        .cube(*segments)
        .agg(*aliased_columns(**{column: f"sum({column})" for column in count_exprs}))
        .selectExpr(
            *[
                f"coalesce({segment}, 'all') AS {segment}"
                for segment in map(quote, segments)
            ],
            *count_exprs,
            "curated_rows / raw_rows AS kept_share",
        )
    )


def reconcile_by_day(
    dispositions_df: DataFrame, day_expr: str, amount_expr: str
) -> DataFrame:
    """Return daily raw row counts and exact amounts, broken down into invalid, duplicate, orphan and curated."""
    category_conditions = {
        "raw": "true",
        "invalid": "disposition = 'invalid'",
        "duplicate": "disposition = 'duplicate'",
        "orphan": "disposition NOT IN ('invalid', 'duplicate', 'curated')",
        "curated": "disposition = 'curated'",
    }
    agg_exprs = {}
    for category, condition in category_conditions.items():
        agg_exprs[f"{category}_rows"] = f"sum(if({condition}, row_count, 0))"
        agg_exprs[f"{category}_amount"] = (
            f"CAST(sum(if({condition}, amount, 0)) AS DECIMAL(28, 2))"
        )
    return (
        dispositions_df.selectExpr(
            f"{day_expr} AS event_day",
            "disposition",
            f"CAST({amount_expr} AS DECIMAL(18, 2)) AS amount",
        )
        .groupBy("event_day", "disposition")
        .agg(*aliased_columns(row_count="count(*)", amount="coalesce(sum(amount), 0)"))
        .groupBy("event_day")
        .agg(*aliased_columns(**agg_exprs))
    )
