"""Compare every query expressible in SQL with its reference SQL, run by DuckDB on the edge-case dataset."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from siftwell.queries import sql
from siftwell.queries.catalogue import QUERIES
from tests.comparison import assert_matches_sql

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)
NON_EMPTY_QUERIES = (
    "check_duplicate_rows",
    "column_profile",
    "curation_yield",
    "foreign_key_audit",
    "health_summary",
    "stream_check_results",
    "value_mix_drift",
)


@pytest.fixture(scope="module")
def empty_data(awkward_data, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for table_path in Path(awkward_data).glob("*.parquet"):
        pq.write_table(
            pq.read_schema(table_path).empty_table(), data_dir / table_path.name
        )
    return str(data_dir)


@pytest.mark.parametrize("name", sql.list_sql_queries())
def test_query_matches_reference_sql(spark, awkward_data, name):
    result_df = QUERIES[name](spark, awkward_data)
    assert_matches_sql(result_df, name, awkward_data)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.mark.parametrize(
    "name", ["curate_transactions", "quality_by_segment", "duplicate_key_conflicts"]
)
def test_salted_query_matches_reference_sql(spark, awkward_data, no_broadcast, name):
    result_df = QUERIES[name](spark, awkward_data)
    assert "_lane" in result_df._jdf.queryExecution().optimizedPlan().toString()
    assert_matches_sql(result_df, name, awkward_data)


@pytest.mark.parametrize("name", NON_EMPTY_QUERIES)
def test_summary_queries_return_rows_for_empty_tables(spark, empty_data, name):
    assert_matches_sql(QUERIES[name](spark, empty_data), name, empty_data)
