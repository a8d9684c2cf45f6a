"""Entity resolution: cluster IDs that are linked by shared attribute values, directly or transitively."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from siftwell.functions.sql import aliased_columns, quote
from siftwell.operators.frames import union_all
from siftwell.operators.joins import lookup
from siftwell.session import materialize


def cluster_ids(df: DataFrame, id_column: str, match_keys: Sequence[str]) -> DataFrame:
    """Return each distinct ID with its ``cluster_id`` (the minimum ID in its component) and ``cluster_size``.

    Two IDs are linked if their rows match on any of the ``match_keys``, which are string expressions; nulls never
    match. Each ID is linked only to the minimum ID with the same value, so a value shared by n IDs adds O(n) edges.
    """
    quoted_id = quote(id_column)
    df = df.filter(f"{quoted_id} IS NOT NULL")
    keys_df = df.selectExpr(
        f"{quoted_id} AS member",
        f"posexplode(array({', '.join(match_keys)})) AS (kind, detail)",
    )
    keys_df = keys_df.filter("detail IS NOT NULL")
    shared_keys_df = (
        keys_df.groupBy("kind", "detail")
        .agg(*aliased_columns(root="min(member)", last="max(member)"))
        .filter("root != last")
    )
    edges_df = (
        lookup(keys_df, shared_keys_df, ["kind", "detail"])
        .filter("member != root")
        .select("member", "root")
        .distinct()
    )

    components_df = connected_components(edges_df)
    sizes_df = components_df.groupBy("root").agg(
        *aliased_columns(cluster_size="count(*) + 1")
    )
    clustered_df = union_all(
        [
            lookup(components_df, sizes_df, ["root"]),
            sizes_df.selectExpr("*", "root AS member"),
        ]
    )
    return (
        union_all([df.selectExpr(f"{quoted_id} AS member"), clustered_df])
        .groupBy("member")
        .agg(
            *aliased_columns(
                cluster_id="coalesce(max(root), member)",
                cluster_size="coalesce(max(cluster_size), 1)",
            )
        )
        .withColumnRenamed("member", id_column)
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``member`` to the minimum ID in its component, given edges from ``member`` to a smaller ``root``.

    Alternates the large-star and small-star steps of Kiveris et al. (2014). The edge count never grows,
    and a chain of n IDs converges in about log n iterations.
    """
    edges_df = materialize(edges_df)
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df), sample_from=edges_df))
    return edges_df


def _min_roots(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("member").agg(*aliased_columns(least="min(root)"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's root with the minimum ID that root points to, if any."""
    next_roots_df = _min_roots(edges_df).withColumnRenamed("member", "root")
    return lookup(edges_df, next_roots_df, ["root"], "left").selectExpr(
        "member", "coalesce(least, root) AS root"
    )


def _small_star(edges_df: DataFrame, sample_from: DataFrame) -> DataFrame:
    """Connect each member, and all of its other roots, to its minimum root."""
    return (
        lookup(edges_df, _min_roots(edges_df), ["member"], sample_from=sample_from)
        .selectExpr("if(root = least, member, root) AS member", "least AS root")
        .distinct()
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every member has exactly one edge and never appears as a root."""
    endpoints_df = edges_df.selectExpr(
        "posexplode(array(root, member)) AS (is_member, id)"
    )
    degrees_df = endpoints_df.groupBy("id").agg(
        *aliased_columns(is_member="max(is_member)", links="count(*)")
    )
    return degrees_df.filter("is_member = 1 AND links > 1").isEmpty()
