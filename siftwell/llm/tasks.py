"""Helpers for running Python kernels on Arrow batches in Spark tasks."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from siftwell.functions.sql import quote
from siftwell.llm.text import BLOCK_BYTES, blocks
from siftwell.operators.joins import estimated_bytes
from siftwell.session import materialize, ship_library

type Columns = Sequence[object]

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def materialize_and_free_shuffle(df: DataFrame) -> DataFrame:
    """Materialize the result of a large shuffle and have Spark clean up the shuffle files immediately."""
    conf = df.sparkSession.conf
    original_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP, original_value)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition across all cores if there are too few input splits to use half. Larger inputs are not shuffled."""
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    num_splits = estimated_bytes(df) // spark._jconf.filesMaxPartitionBytes()
    return df.repartition(num_cores) if 2 * num_splits < num_cores else df


def string_column(column: str) -> Column:
    """Cast a column to string, quoting its name to handle special characters."""
    return F.col(quote(column)).cast("string")


def _make_batch_builder(
    df: DataFrame, schema: str
) -> Callable[[Columns], pa.RecordBatch]:
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def build_batch(columns: Columns) -> pa.RecordBatch:
        arrays = [
            pa.array(column, field.type)
            for column, field in zip(columns, arrow_schema, strict=True)
        ]
        return pa.record_batch(arrays, schema=arrow_schema)

    return build_batch


def with_text_columns(
    df: DataFrame,
    text_column: str,
    kernel: Callable[[list[bytes]], Columns],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``kernel`` to blocks of texts to add the columns in ``schema``, replacing any with the same name.

    Only the text column is serialized to Python; all other columns stay in the JVM.
    """
    build_batch = _make_batch_builder(df, schema)
    udf_schema = StructType.fromDDL(schema)

    def compute(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                build_batch(kernel(block)).to_struct_array()
                for block in blocks(texts, block_bytes)
            ]
        )

    passthrough_cols = [
        quote(column) for column in df.columns if column.lower() not in udf_schema.names
    ]
    # Wrap the UDF in a generator (inline) so it runs once, however many downstream expressions use its columns.
    return df.select(
        *passthrough_cols,
        F.inline(F.array(F.arrow_udf(compute, udf_schema)(string_column(text_column)))),
    )


def map_batches(
    df: DataFrame, kernel: Callable[[pa.RecordBatch], Iterator[Columns]], schema: str
) -> DataFrame:
    """Apply ``kernel`` to each Arrow batch. The kernel must yield columns in ``schema`` order."""
    build_batch = _make_batch_builder(df, schema)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(build_batch, kernel(batch))

    return df.mapInArrow(compute, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    kernel: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Group by ``keys`` and apply ``kernel`` to each group. The caller must ensure group sizes are bounded."""
    build_batch = _make_batch_builder(df, schema)

    def compute(group: pa.Table) -> pa.Table:
        return pa.table(build_batch(kernel(group)))

    return df.groupBy(*keys).applyInArrow(compute, schema)


def map_group_pairs(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    kernel: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Like ``map_groups``, but cogroup two DataFrames by ``keys``. Either side of a cogroup may be empty."""
    build_batch = _make_batch_builder(left, schema)

    def compute(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        return pa.table(build_batch(kernel(left_group, right_group)))

    return (
        left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(compute, schema)
    )


def bounded_sample(
    df: DataFrame, max_rows: int, total_rows: int | None = None
) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows for training. Sampling is hash-based, so partitioning has no effect.

    Pass ``total_rows``, if known, to skip the count. Only about twice the sample size is shuffled.
    """
    fraction = 2 * max_rows / max(df.count() if total_rows is None else total_rows, 1)
    row_hash = F.shiftrightunsigned(F.xxhash64(*map(quote, df.columns)), 1)
    return (
        df.where(row_hash <= fraction * 2.0**63)
        .distinct()
        .orderBy(row_hash)
        .limit(max_rows)
    )
