"""Tests that skew-aware operators match their standard equivalents and distribute hot keys across partitions."""

import math
import random

import pytest

from siftwell.operators.accuracy import find_near_duplicates
from siftwell.operators.joins import (
    KeySample,
    get_salt_bucket_counts,
    lookup,
    with_reliable_size_estimate,
    prefilter_by_keys,
)
from siftwell.operators.ordered import (
    exact_quantiles,
    first_per_key,
    with_previous,
    with_running_sums,
)
from tests.builders import make_df
from tests.comparison import assert_rows_equal, collect_rows


@pytest.fixture(autouse=True)
def many_tasks(spark):
    """Disable AQE partition coalescing so these small shuffles do not collapse into one task."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0 and a sixth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 != 1 THEN id % 5000 END AS key"
    return spark.range(0, 30_000, numPartitions=16).selectExpr("id", key_expr)


@pytest.fixture
def series(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice(["a", "a", "b", None]), position, rng.randint(0, 30))
        for position in rng.sample(range(900), 300)
    ]
    return make_df(spark, "key string, place bigint, value bigint", rows)


def test_small_table_has_no_hot_keys(skewed):
    assert get_salt_bucket_counts(skewed, ["key"]) == {}


def test_only_keys_needing_multiple_salt_buckets_are_hot(skewed, no_broadcast):
    assert [
        bucket_count > 4
        for bucket_count in get_salt_bucket_counts(skewed, ["key"]).values()
    ] == [True, True]
    assert get_salt_bucket_counts(skewed, ["id"]) == {}


def test_single_scan_detects_hot_keys_for_all_joins(spark, skewed, no_broadcast):
    df = skewed.selectExpr("*", "if(id % 2 = 0, -1, id) AS other")
    join_key_sets = [["key"], ["other"], ["id", "key"]]
    expected = [get_salt_bucket_counts(df, keys) for keys in join_key_sets]
    assert list(map(len, expected)) == [2, 1, 0]

    sample = KeySample(df, join_key_sets)
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    sample.lanes(["key"])
    job_count = scheduler.numTotalJobs()
    assert [sample.lanes(keys) for keys in join_key_sets] == expected
    assert scheduler.numTotalJobs() == job_count


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join_with_different_key_types(
    spark, skewed, no_broadcast, how
):
    lookup_df = spark.range(4000).selectExpr("CAST(id AS INT) AS key", "-id AS detail")
    salted_df = lookup(skewed, lookup_df, ["key"], how)
    assert salted_df.columns[:2] == skewed.columns
    assert_rows_equal(
        salted_df, skewed.join(lookup_df, ["key"], how).select(*salted_df.columns)
    )


@pytest.mark.parametrize("layout", ["one partition", "identical copies"])
def test_salted_lookup_distributes_hot_key_across_partitions(
    spark, skewed, no_broadcast, layout
):
    df = skewed.coalesce(1) if layout == "one partition" else skewed.drop("id")
    joined_df = lookup(df, spark.range(5000).selectExpr("id AS key"), ["key"])
    partition_ids = [
        partition_id
        for key, partition_id in collect_rows(
            joined_df.selectExpr("key", "spark_partition_id()")
        )
        if key == 0
    ]
    assert max(map(partition_ids.count, set(partition_ids))) < len(partition_ids) / 2


def test_salted_lookup_is_deterministic_after_partial_shuffle_output_loss(
    spark, skewed, no_broadcast
):
    joined_df = lookup(
        skewed, spark.range(5000).selectExpr("id AS key"), ["key"]
    ).selectExpr("id", "spark_partition_id()")
    jvm_context = spark.sparkContext._jsc.sc()
    first_shuffle_id = jvm_context.newShuffleId() + 1
    expected = sorted(collect_rows(joined_df))

    output_tracker = jvm_context.env().mapOutputTracker()
    shuffle_server_id = jvm_context.env().blockManager().shuffleServerId()
    for shuffle_id in range(first_shuffle_id, jvm_context.newShuffleId()):
        output_count = output_tracker.getNumAvailableOutputs(shuffle_id)
        for map_index in range(0, output_count, 2):
            output_tracker.unregisterMapOutput(shuffle_id, map_index, shuffle_server_id)
        assert output_tracker.getNumAvailableOutputs(shuffle_id) < output_count

    # Every row must be recomputed into its original partition, because Spark does not rerun completed tasks.
    assert sorted(collect_rows(joined_df)) == expected


def test_large_table_is_not_shuffled_for_small_key_set(spark):
    large_df = spark.range(2_000_000).selectExpr("id AS key")
    keys_df = with_reliable_size_estimate(large_df.filter("key % 1000000 = 7"))
    for joined_df in (
        prefilter_by_keys(large_df, keys_df, "key"),
        lookup(large_df, keys_df, ["key"]),
    ):
        assert (
            "Exchange hashpartitioning"
            not in joined_df._jdf.queryExecution().executedPlan().toString()
        )
        assert_rows_equal(joined_df, [(7,), (1_000_007,)])
    assert prefilter_by_keys(large_df, large_df, "key") is large_df


def test_duplicates_with_same_timestamp_are_split_into_blocks_and_all_detected(
    spark, no_broadcast
):
    burst_df = spark.range(6000).selectExpr(
        "id", "'same' AS item", "TIMESTAMP_NTZ'2025-01-06 09:59:30' AS at"
    )
    duplicates_df = find_near_duplicates(burst_df, "id", "at", ["item"], gap_seconds=60)
    assert "_block" in duplicates_df._jdf.queryExecution().optimizedPlan().toString()
    assert_rows_equal(
        duplicates_df.select("id", "previous_id", "gap_seconds"),
        [(n, n - 1, 0.0) for n in range(1, 6000)],
    )


def test_first_per_key_deduplicates_before_shuffle(skewed):
    plan = (
        first_per_key(skewed, ["key"], ["id"])
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "Partial" in plan[plan.index("Exchange") :]


def test_with_previous_matches_lag_across_blocks(series):
    actual_df = with_previous(series, ["key"], ["place"], ["value"])
    expected_df = series.selectExpr(
        "*", "lag(value) OVER (PARTITION BY key ORDER BY place)"
    )
    assert_rows_equal(
        actual_df.selectExpr(*series.columns, "previous.value AS before"), expected_df
    )


@pytest.mark.parametrize("block", ["place DIV 10", None])
def test_running_sums_accumulate_across_blocks(series, block):
    sum_exprs = [
        "sum(value) OVER (PARTITION BY key ORDER BY place)",
        "sum(value) OVER (PARTITION BY key)",
    ]
    assert_rows_equal(
        with_running_sums(series, ["key"], ["place"], ["value"], block),
        series.selectExpr("*", *sum_exprs),
    )


def test_exact_quantiles_use_nearest_rank(series):
    rows, expected = collect_rows(series), []
    for key in ("a", "b", None):
        values = sorted(value for row_key, _, value in rows if row_key == key)
        expected.append(
            (
                key,
                len(values),
                *[values[math.ceil(len(values) * p / 100) - 1] for p in (25, 95, 100)],
            )
        )
    assert_rows_equal(
        exact_quantiles(
            series, ["key"], "value", "value DIV 4", {"q1": 0.25, "p95": 0.95, "top": 1}
        ),
        expected,
    )
