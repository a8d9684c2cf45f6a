"""Many-to-one joins that handle skewed join keys."""

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftwell.functions.sql import names, quote
from siftwell.session import materialize

_SAMPLE_SHARE = 0.01
# A key with fewer sampled rows is too small to cause skew, regardless of its share of the sample.
_MIN_SAMPLED_ROWS = 20
_MIN_SLICES = 256
_FILTERING_JOINS = ("left_semi", "left_anti")


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for the DataFrame, which is derived from file sizes."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the estimated size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimated_bytes(rows) <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def with_reliable_size_estimate(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame to get an accurate size estimate, unless it can already be broadcast.

    The optimizer assumes a filtered aggregate is as large as its input. Materializing it often shows that it is
    small enough to broadcast, which avoids shuffling the other side of a join.
    """
    return rows if fits_broadcast(rows) else materialize(rows)


def prefilter_by_keys(lookup_df: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Filter a large table to the join keys in a small batch of ``rows``, so a later join does not shuffle all of it.

    The table is returned unchanged if it can be broadcast itself, or if the keys are too large to broadcast.
    """
    keys_df = rows.selectExpr(quote(key))
    if fits_broadcast(lookup_df) or not fits_broadcast(keys_df):
        return lookup_df
    return lookup_df.join(F.broadcast(keys_df), key, "left_semi")


class KeySample:
    """Detects hot keys for all of a table's joins in one scan, deferred until a join cannot be broadcast.

    A key is hot if it exceeds one equal slice of the rows, with at least two slices per shuffle partition. A join
    therefore has fewer hot keys than slices. Sampling affects only load balancing, never the join result.
    """

    def __init__(self, rows: DataFrame, join_keys: Iterable[Sequence[str]]):
        self._rows = rows
        self._joins = list(dict.fromkeys(map(names, join_keys)))

    def lanes(self, keys: Sequence[str]) -> dict[int, int]:
        """Return a mapping from each hot key's hash to its number of salt buckets."""
        return self._lanes_by_join[names(keys)]

    @cached_property
    def _lanes_by_join(self) -> dict[str, dict[int, int]]:
        bucket_counts: dict[str, dict[int, int]] = {keys: {} for keys in self._joins}
        if fits_broadcast(self._rows):
            return bucket_counts
        num_slices = max(
            _MIN_SLICES,
            2 * int(self._rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )
        hash_exprs = [
            f"xxhash64({keys}) AS `{join_index}`"
            for join_index, keys in enumerate(self._joins)
        ]
        # PySpark ignores the seed keyword argument unless fraction is also passed by keyword.
        sample_df = self._rows.selectExpr(*hash_exprs).sample(
            fraction=_SAMPLE_SHARE, seed=0
        )
        counts_df = (
            sample_df.selectExpr("posexplode(array(*))")
            .selectExpr("struct(*) AS key")
            .rollup("key")
            .count()
        )
        top_counts = dict(
            counts_df.orderBy("count", ascending=False).take(
                len(bucket_counts) * num_slices + 1
            )
        )
        sample_size = top_counts.pop(None, 0) // len(bucket_counts)
        for (join_index, key_hash), count in top_counts.items():
            if count >= _MIN_SAMPLED_ROWS and count * num_slices > sample_size:
                bucket_counts[self._joins[join_index]][key_hash] = math.ceil(
                    count * num_slices / sample_size
                )
        return bucket_counts


def get_salt_bucket_counts(
    rows: DataFrame | KeySample, keys: Sequence[str]
) -> dict[int, int]:
    """Return salt bucket counts by hot key hash, reusing a shared ``KeySample`` or sampling the given DataFrame."""
    return (rows if isinstance(rows, KeySample) else KeySample(rows, [keys])).lanes(
        keys
    )


def lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sample_from: DataFrame | KeySample | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table, left columns first. Lookup keys must be unique, except in semi and anti joins.

    The lookup table is broadcast if it fits Spark's threshold. Otherwise, hot keys are salted and their lookup rows
    are replicated to every salt bucket. Hot keys are detected from ``sample_from``: pass the underlying stored
    table if ``rows`` is expensive to compute, or a ``KeySample`` of it to share across several joins.
    """
    if how not in ("inner", "left", *_FILTERING_JOINS):
        raise ValueError(f"a lookup cannot be a {how} join")
    keys, left_types, right_types = (
        list(keys),
        dict(rows.dtypes),
        dict(lookup_df.dtypes),
    )
    if any(
        (left_types[key] == "string") != (right_types[key] == "string") for key in keys
    ):
        raise TypeError(f"the keys {', '.join(keys)} are text on one side only")

    if fits_broadcast(lookup_df):
        # Without the hint, adaptive query execution may fall back to an unsalted shuffle join.
        joined_df = rows.join(F.broadcast(lookup_df), keys, how)
    else:
        unique_df = (
            lookup_df.select(*keys).distinct() if how in _FILTERING_JOINS else lookup_df
        )
        hot_keys = get_salt_bucket_counts(
            rows if sample_from is None else sample_from, keys
        )
        joined_df = (
            _salted_join(rows, unique_df, keys, how, hot_keys)
            if hot_keys
            else rows.join(unique_df, keys, how)
        )
    return joined_df.selectExpr(
        *map(quote, left_types if how in _FILTERING_JOINS else left_types | right_types)
    )


def _salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    how: str,
    hot_keys: Mapping[int, int],
) -> DataFrame:
    """Join with a salt hashed from each row's partition ID and first hashable non-key column, usually its id.

    The partition ID spreads even exact duplicates. Unlike a random salt, both inputs are stable across task retries.
    """
    dtypes = dict(rows.dtypes)
    non_keys = [
        quote(column)
        for column, dtype in dtypes.items()
        if column not in keys and "map<" not in dtype
    ]
    salt = f"xxhash64({', '.join(['spark_partition_id()', *non_keys[:1]])})"
    salted_df = rows.selectExpr(
        "*", f"pmod({salt}, {_salt_bucket_count_expr(hot_keys, names(keys))}) AS _lane"
    )
    # Cast to the left side's key types, because equal numbers of different types hash differently.
    lookup_keys = ", ".join(f"try_cast({quote(key)} AS {dtypes[key]})" for key in keys)
    replicated_df = lookup_df.selectExpr(
        "*",
        f"explode(sequence(0L, {_salt_bucket_count_expr(hot_keys, lookup_keys)} - 1)) AS _lane",
    )
    return salted_df.join(replicated_df, [*keys, "_lane"], how)


def _salt_bucket_count_expr(hot_keys: Mapping[int, int], keys: str) -> str:
    """Build the expression for a key's salt bucket count. The ``IN`` check limits the map lookup to hot keys."""
    hashes = ", ".join(f"{key_hash}L" for key_hash in hot_keys)
    map_entries = ", ".join(
        f"{key_hash}L, {num_buckets}" for key_hash, num_buckets in hot_keys.items()
    )
    return (
        f"if(xxhash64({keys}) IN ({hashes}), map({map_entries})[xxhash64({keys})], 1)"
    )
