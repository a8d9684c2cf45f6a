"""A blocked Bloom filter over a table's keys, stored as a table so that it has no size limit.

Each key hashes to one block of eight 64-bit words and sets one bit per word (Putze, Sanders and Singler, 2007).
At 24 keys per block, this uses under 3 bytes per key with a false positive rate of about 1 in 5,000.
"""

import math

from pyspark.sql import DataFrame

from siftwell.functions.sql import aliased_columns, quote
from siftwell.operators.joins import fits_broadcast

_KEYS_PER_BLOCK = 24
_BIT_MASKS = {
    f"word_{word}": f"shiftleft(1L, CAST(shiftrightunsigned(xxhash64(1, key_value), {6 * word}) & 63 AS INT))"
    for word in range(8)
}


def _non_null_keys(df: DataFrame, column: str) -> DataFrame:
    return df.selectExpr(f"{quote(column)} AS key_value").filter(
        "key_value IS NOT NULL"
    )


def _with_block(keys_df: DataFrame, block_count: int) -> DataFrame:
    return keys_df.selectExpr(
        "*", f"pmod(xxhash64(key_value), {block_count}L) AS block"
    )


def build_bloom_filter(parent_df: DataFrame, column: str) -> DataFrame:
    """Build a Bloom filter for a column: one row per non-empty ``block``, with its words and the ``block_count``."""
    block_count = max(1, math.ceil(parent_df.count() / _KEYS_PER_BLOCK))
    return (
        _with_block(_non_null_keys(parent_df, column), block_count)
        .groupBy("block")
        .agg(
            *aliased_columns(
                **{word: f"bit_or({mask})" for word, mask in _BIT_MASKS.items()}
            )
        )
        .selectExpr("*", f"{block_count}L AS block_count")
    )


def absent_keys(child_df: DataFrame, column: str, bloom_df: DataFrame) -> DataFrame:
    """Return the keys that are definitely not in the Bloom filter, each with its exact ``orphan_rows`` count."""
    block_count = bloom_df.selectExpr("coalesce(max(block_count), 1)").first()[0]
    keys_df = _non_null_keys(child_df, column)
    # A broadcast filter is probed without a shuffle. For a larger one, pre-aggregate to probe each key only once.
    counts_df = (
        keys_df.selectExpr("*", "1L AS `count`")
        if fits_broadcast(bloom_df)
        else keys_df.groupBy("key_value").count()
    )
    has_unset_bit = " OR ".join(
        f"coalesce({word}, 0) & {mask} = 0" for word, mask in _BIT_MASKS.items()
    )
    return (
        _with_block(counts_df, block_count)
        .join(bloom_df, "block", "left")
        .filter(has_unset_bit)
        .groupBy("key_value")
        .agg(*aliased_columns(orphan_rows="sum(`count`)"))
    )
