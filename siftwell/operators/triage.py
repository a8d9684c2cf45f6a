"""Failure triage: find the rules that reject the most rows and the loads with failure spikes."""

from collections.abc import Mapping, Sequence
from itertools import batched

from pyspark.sql import DataFrame

from siftwell.functions.sql import (
    as_pushdown_barrier,
    literal,
    aliased_columns,
    names,
    quote,
    stack,
    struct,
)
from siftwell.model import LOAD_ORDER, Table
from siftwell.operators.curation import Curation, parent_keys, sample_foreign_keys
from siftwell.operators.frames import (
    single_row_frame,
    union_all,
    union_labelled,
    with_group_aggregates,
)
from siftwell.operators.joins import lookup, with_reliable_size_estimate
from siftwell.operators.ordered import first_per_key
from siftwell.operators.row_rules import flag_name, with_failure_flags
from siftwell.rules import Rule

# A set of scenarios is a 64-bit mask. Bit 0 is the baseline curation, and each other bit simulates fixing one rule.
_FIXES_PER_PASS = 62
_ALL_SCENARIOS_MASK = "-1L"


def rule_impact(curation: Curation) -> DataFrame:
    """Rank gate and foreign key rules by the curated ``gained_rows`` from fixing only that rule's failures.

    Curation is simulated separately for each fix, so a row rejected by two rules counts for neither, and a repaired
    duplicate of a curated key adds nothing. ``gained_children`` is the part of the gain from child rows recovered with
    their parents. A repaired business key is assumed to be new, and a repaired foreign key to reference a curated parent.
    """
    rules = [
        rule
        for table in curation.suite.tables
        for rule in (*table.gate_rules, *table.foreign_keys)
    ]
    impact_df = union_all(
        _count_gained_rows(curation, batch) for batch in batched(rules, _FIXES_PER_PASS)
    )
    return impact_df.selectExpr(
        "rank() OVER (ORDER BY gained_rows DESC) AS rank", "*"
    ).orderBy("rank", "rule_no")


def _count_gained_rows(curation: Curation, rules: Sequence[Rule]) -> DataFrame:
    rule_masks = {rule.number: f"{2 << index}L" for index, rule in enumerate(rules)}
    scenario_dfs: dict[str, DataFrame] = {}
    for table in curation.suite.tables:
        scenario_dfs[table.name] = _with_scenarios(
            curation.raw[table.name], table, rule_masks, scenario_dfs
        )
    counts_df = union_labelled(
        {name: df.groupBy("kept_in").count() for name, df in scenario_dfs.items()},
        "owner",
    )
    placeholder_df = single_row_frame(
        counts_df.sparkSession, "0L AS kept_in", "0L AS `count`", "'' AS owner"
    )
    change_structs = [
        struct(
            rule_no=literal(rule.number),
            table_name=literal(rule.table),
            column_name=literal(",".join(rule.columns)),
            check_name=literal(rule.check_name),
            change=f"`count` * (int(kept_in & {rule_masks[rule.number]} != 0) - (kept_in & 1))",
        )
        for rule in rules
    ]
    return (
        union_all([placeholder_df, counts_df])
        .selectExpr("owner", stack(change_structs))
        .groupBy("rule_no", "table_name", "column_name", "check_name")
        .agg(
            *aliased_columns(
                gained_rows="sum(change)",
                gained_children="sum(if(owner = table_name, 0, change))",
            )
        )
    )


def _with_scenarios(
    raw_df: DataFrame,
    table: Table,
    rule_masks: Mapping[int, str],
    parent_dfs: Mapping[str, DataFrame],
) -> DataFrame:
    """Return each scenario's first valid row per key, with a ``kept_in`` bitmask of the scenarios that retain it."""

    def build_fix_mask(rules: Sequence[Rule]) -> str:
        return " | ".join(
            [
                "0L",
                *(
                    f"if({flag_name(r)}, {rule_masks[r.number]}, 0L)"
                    for r in rules
                    if r.number in rule_masks
                ),
            ]
        )

    def get_column_rules(columns: Sequence[str]) -> list[Rule]:
        return [rule for rule in table.gate_rules if rule.column in columns]

    failure_count_expr = " + ".join(
        ["0", *(f"int({flag_name(rule)})" for rule in table.gate_rules)]
    )
    valid_mask = f"CASE {failure_count_expr} WHEN 0 THEN {_ALL_SCENARIOS_MASK} WHEN 1 THEN {build_fix_mask(table.gate_rules)} END"
    df = with_failure_flags(raw_df, table.gate_rules).selectExpr(
        "*",
        f"{as_pushdown_barrier(valid_mask)} AS valid_in",
        f"if(({build_fix_mask(get_column_rules([table.key]))}) != 0, _seq, NULL) AS new_key",
    )
    # Deduplicate by key and mask first, so window partitions stay small even for hot keys.
    df = first_per_key(
        df.filter("valid_in != 0"), [table.key, "new_key", "valid_in"], LOAD_ORDER
    )
    window = f"PARTITION BY {quote(table.key)}, new_key ORDER BY {names(LOAD_ORDER)}"
    seen_mask = f"coalesce(bit_or(valid_in) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0L)"
    df = df.selectExpr("*", f"valid_in & ~{seen_mask} AS kept_in")
    fk_sample = sample_foreign_keys(raw_df, table.foreign_keys)
    for fk in table.foreign_keys:
        parent_keys_df = parent_keys(parent_dfs[fk.parent], fk, "kept_in")
        parent_masks_df = with_reliable_size_estimate(
            parent_keys_df.groupBy(*map(quote, fk.columns)).agg(
                *aliased_columns(parent_in="bit_or(kept_in)")
            )
        )
        matched_mask = f"coalesce(parent_in, 0L) | {rule_masks.get(fk.number, '0L')} | {build_fix_mask(get_column_rules(fk.columns))}"
        df = lookup(df, parent_masks_df, fk.columns, "left", fk_sample)
        df = df.selectExpr(
            "* EXCEPT (kept_in, parent_in)", f"kept_in & ({matched_mask}) AS kept_in"
        )
    return df


def failure_rates_by_load(
    raw_df: DataFrame, table: Table, num_stddevs: float = 4
) -> DataFrame:
    """Compare each row rule's failure count per load with the count expected from its rate in all other loads.

    ``is_spike`` requires at least twice the expected count, which avoids false positives on large loads, and an excess
    of more than ``num_stddevs`` standard deviations of Poisson noise, which avoids them on small loads.
    """
    failure_structs = [
        struct(rule_no=str(r.number), failed_rows=f"count_if({flag_name(r)})")
        for r in table.row_rules
    ]
    failures_per_load = (
        with_failure_flags(raw_df, table.row_rules)
        .groupBy("_loaded_at")
        .agg(
            *aliased_columns(
                total_rows="count(*)", failures=f"array({', '.join(failure_structs)})"
            )
        )
        .selectExpr("_loaded_at", "inline(failures)", "total_rows")
    )
    baseline_rate_expr = "try_divide(all_failed - failed_rows, all_rows - total_rows)"
    # Variance-stabilizing transform: 2 * sqrt(count) has a standard deviation of about 1, even for small counts.
    is_significant_expr = (
        f"2 * (sqrt(failed_rows) - sqrt(expected_rows)) > {num_stddevs}"
    )
    return (
        with_group_aggregates(
            failures_per_load,
            "rule_no",
            all_failed="sum(failed_rows)",
            all_rows="sum(total_rows)",
        )
        .selectExpr(
            *failures_per_load.columns,
            f"total_rows * {baseline_rate_expr} AS expected_rows",
        )
        .selectExpr(
            "*",
            f"(failed_rows >= 2 * expected_rows AND {is_significant_expr}) IS TRUE AS is_spike",
        )
    )
