"""DataFrame construction and reshaping helpers shared across operators."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from siftwell.functions.sql import literal, aliased_columns, quote, stack, struct


def empty_frame(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def single_row_frame(spark: SparkSession, *expressions: str) -> DataFrame:
    """Create a single-row DataFrame from constant expressions."""
    return spark.range(1, numPartitions=1).selectExpr(*expressions)


def values_frame(
    spark: SparkSession, column: str, values: Sequence[object]
) -> DataFrame:
    """Create a DataFrame with one row per value. Union it in before aggregating to preserve empty groups."""
    return single_row_frame(spark, f"explode({literal(values)}) AS {column}")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_labelled(
    dfs: Mapping[str, DataFrame], label: str = "table_name"
) -> DataFrame:
    """Union DataFrames, prepending a column with the name of each row's source."""
    return union_all(
        df.selectExpr(f"{literal(name)} AS {label}", "*") for name, df in dfs.items()
    )


def row_counts(tables: Mapping[str, DataFrame], label: str = "table_name") -> DataFrame:
    """Return one row per table with its ``row_count``, including empty tables."""
    return union_all(
        df.selectExpr(f"{literal(name)} AS {label}", "count(*) AS row_count")
        for name, df in tables.items()
    )


def cells(rows: DataFrame, columns: Sequence[str], *id_exprs: str) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and a string ``value``, keeping ``id_exprs`` on each row."""
    pairs = [
        struct(column_name=literal(column), value=f"CAST({quote(column)} AS STRING)")
        for column in columns
    ]
    return rows.selectExpr(*id_exprs, stack(pairs))


def with_global_aggregates(
    rows: DataFrame, source: DataFrame | None = None, /, **aggregates: str
) -> DataFrame:
    """Add global aggregates of ``source`` (default: ``rows``) to every row using a scalar subquery."""
    subquery = (
        (rows if source is None else source)
        .selectExpr(f"{struct(**aggregates)} AS _overall")
        .scalar()
    )
    return rows.withColumn("_overall", subquery).selectExpr(
        "* EXCEPT (_overall)", "_overall.*"
    )


def with_group_aggregates(
    rows: DataFrame, group_key: str, **aggregates: str
) -> DataFrame:
    """Add each group's aggregates to its rows without shuffling the whole group to one task.

    ``group_key`` must identify something declared in configuration, such as a rule or a column. This bounds the
    number of groups regardless of data size, which makes the broadcast safe.
    """
    return rows.join(
        F.broadcast(rows.groupBy(group_key).agg(*aliased_columns(**aggregates))),
        group_key,
    )
