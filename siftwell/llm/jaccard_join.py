"""Exact Jaccard self-join on word shingles, using PartEnum signatures for candidate generation.

1. Documents with identical shingle sets are collapsed into one node.
2. Signature frequencies are counted across all nodes, and each node's rarest signatures are selected. Nodes that
   share no selected signature cannot match and are pruned, which eliminates most of them.
3. Nodes connected by shared signatures form a candidate group (``family``). Each group is compared in a single task,
   or split into tiles if it is large.
4. Within a split group, a node is replicated only to tiles where it shares a signature with a node it is not yet
   connected to. This avoids an all-pairs comparison of large near-duplicate clusters without losing any links.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftwell.functions.sql import aliased_columns, quote
from siftwell.llm.arrays import from_packed, list_sums, run_offsets, to_packed
from siftwell.llm.partenum import PartEnum, shingle_sets
from siftwell.llm.set_links import Tile
from siftwell.llm.tasks import (
    Columns,
    map_batches,
    map_group_pairs,
    map_groups,
    materialize_and_free_shuffle,
    shuffle_partitions,
    repartition_if_small,
    string_column,
    with_text_columns,
)
from siftwell.llm.text import blocks
from siftwell.operators.clusters import connected_components
from siftwell.operators.joins import lookup
from siftwell.operators.ordered import first_per_key
from siftwell.session import materialize

# Fixed per-set overhead added to the shingle count, which caps the number of tiny sets in a tile.
_SET_WEIGHT = 100


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose sets of ``shingle_words``-word shingles have a Jaccard similarity >= ``threshold``.

    Text is tokenised on ASCII whitespace, with A-Z lowercased. A text shorter than ``shingle_words`` forms a single
    shingle. A text that is null or has no words has an empty set and matches nothing. Shingles are compared by their
    64-bit hashes. Columns other than the id and text are ignored. ``block_shingles`` and ``tile_shingles`` bound
    per-task memory and do not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    id_column: str = "doc_id"
    text_column: str = "text"
    block_shingles: int = 1_500_000
    tile_shingles: int = 750_000

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "the threshold must be above 0 and at most 1, and a shingle must have a word"
            )

    def components(self, documents: DataFrame) -> DataFrame:
        """Return each row's id, ``n_shingles`` and ``component_id``, the minimum id in its connected component.

        Duplicate rows each produce an output row. Matching uses only the text, so rows with the same id may belong to
        different components. ``component_id`` is null only if every id in the component is null. Empty input returns
        no rows.
        """
        members = self._members(documents)
        min_ids = self._least_ids(documents, members).select("node", "least_id")
        return lookup(members, min_ids, ["node"], "left").selectExpr(
            f"id AS {quote(self.id_column)}",
            "n_shingles",
            "coalesce(least_id, id) AS component_id",
        )

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Return exactly one unmodified row per connected component, choosing one with the minimum id.

        Rows without words are kept unless they duplicate another row's id and text.
        """
        min_ids = self._least_ids(documents, self._members(documents))
        wrapped = documents.select(
            *self._id_and_text(), F.struct("*").alias("document")
        )
        keyed = self._with_nodes(wrapped).selectExpr(
            "coalesce(node, unhex(sha2(to_json(struct(id, text)), 256))) AS node",
            "id",
            "xxhash64(text) AS spelling",
            "document",
        )
        first_per_node = first_per_key(keyed, ["node"], ["id NULLS LAST", "spelling"])
        return first_per_node.join(
            min_ids.filter("node != least_node"), "node", "left_anti"
        ).select("document.*")

    def pairs(self, documents: DataFrame) -> DataFrame:
        """Return ``left_id``, ``right_id`` and ``similarity`` for every matching pair of distinct shingle sets.

        Each set is identified by its minimum document id. Unlike ``components``, this can be quadratic in the number
        of near-duplicates.
        """
        members = self._members(documents)
        schema = "one binary, other binary, similarity double"
        pairs = materialize(
            self._compare_all(self._placed(documents, members), Tile.pairs, schema)
        )
        set_ids = members.groupBy("node").agg(*aliased_columns(id="min(id)"))
        for side in ("one", "other"):
            pairs = lookup(pairs, set_ids.toDF(side, f"{side}_id"), [side])
        id_exprs = (
            "least(one_id, other_id) AS left_id",
            "greatest(one_id, other_id) AS right_id",
        )
        return pairs.selectExpr(*id_exprs, "similarity")

    def link_counts(self, documents: DataFrame) -> DataFrame:
        """Return each row's id, ``set_id`` (its id in ``pairs``) and ``n_links``, the number of other rows it matches.

        Identical texts and duplicate rows count as links. A row without words has no links and forms its own set.
        Counts are pre-aggregated within tasks, but every link is verified, so runtime is quadratic in the size of a
        near-duplicate cluster. Empty input returns no rows.
        """
        members = self._members(documents)
        sets = (
            members.filter("node IS NOT NULL")
            .groupBy("node")
            .agg(*aliased_columns(set_id="min(id)", n_rows="count(*)"))
        )
        sets = materialize(sets)
        tiled = self._placed(documents, members).join(sets.drop("set_id"), "node")
        near_duplicate_counts = self._compare_all(
            tiled, Tile.link_counts, "node binary, n_links long", "n_rows"
        )
        totals = (
            sets.selectExpr("node", "set_id", "n_rows - 1 AS n_links")
            .unionByName(near_duplicate_counts, allowMissingColumns=True)
            .groupBy("node")
            .agg(*aliased_columns(set_id="min(set_id)", n_links="sum(n_links)"))
        )
        return lookup(
            members, materialize(totals.filter("n_links > 0")), ["node"], "left"
        ).selectExpr(
            f"id AS {quote(self.id_column)}",
            "coalesce(set_id, id) AS set_id",
            "coalesce(n_links, 0) AS n_links",
        )

    @property
    def _scheme(self) -> PartEnum:
        return PartEnum(Fraction(self.threshold).limit_denominator(1_000_000))

    def _id_and_text(self) -> list:
        return [
            F.col(quote(self.id_column)).alias("id"),
            string_column(self.text_column).alias("text"),
        ]

    def _with_nodes(self, texts: DataFrame) -> DataFrame:
        def compute_nodes(block: list[bytes]) -> Columns:
            sets = shingle_sets(block, self.shingle_words)
            return [
                sets.key(index) if size else None
                for index, size in enumerate(sets.sizes)
            ], sets.sizes

        return with_text_columns(
            repartition_if_small(texts),
            "text",
            compute_nodes,
            "node binary, n_shingles long",
        )

    def _members(self, documents: DataFrame) -> DataFrame:
        return materialize(
            self._with_nodes(documents.select(*self._id_and_text())).drop("text")
        )

    def _least_ids(self, documents: DataFrame, members: DataFrame) -> DataFrame:
        """Map each node that has duplicates or links to its component's minimum id and the node with that id."""
        star_edges = self._stars(self._placed(documents, members))
        nodes = (
            members.filter("node IS NOT NULL")
            .selectExpr("node", "id", "node AS root")
            .unionByName(
                star_edges.selectExpr("explode(array(member, root)) AS node", "root"),
                allowMissingColumns=True,
            )
            .groupBy("node")
            .agg(*aliased_columns(id="min(id)", root="min(root)", mentions="count(*)"))
        )
        nodes = materialize(nodes.filter("mentions > 1"))
        min_ids = nodes.groupBy("root").agg(
            *aliased_columns(least="min(struct(id IS NULL, id, node))")
        )
        return materialize(
            lookup(nodes, min_ids, ["root"]).selectExpr(
                "node", "least.id AS least_id", "least.node AS least_node"
            )
        )

    def _stars(self, tiled: DataFrame) -> DataFrame:
        """Return an edge from every connected node to the minimum node of its component."""
        schema = "member binary, root binary"
        split_groups = tiled.filter("divided")
        # Replicate leaders into a split group's tiles to connect the tiles of the same near-duplicate cluster.
        leader_tiles = split_groups.selectExpr("leader AS node", "tile").distinct()
        leaders = lookup(
            leader_tiles,
            split_groups.select("node", "shingles", "signatures"),
            ["node"],
        )
        local_nodes = tiled.unionByName(leaders, allowMissingColumns=True)
        local_nodes = local_nodes.selectExpr("*", "node AS component", "true AS seeks")
        within_tile = self._compare(local_nodes, Tile.spanning_links, schema)
        if split_groups.isEmpty():
            return materialize(within_tile)
        star_edges = connected_components(within_tile.distinct())
        labelled = split_groups.join(
            star_edges.toDF("node", "component"), "node", "left"
        )
        labelled = materialize(
            labelled.withColumn("component", F.coalesce("component", "node"))
        )
        cross_tile = self._compare(
            _replicate_to_tiles(labelled, self.tile_shingles),
            Tile.spanning_links,
            schema,
        )
        return connected_components(star_edges.unionByName(cross_tile).distinct())

    def _compare_all(
        self,
        tiled: DataFrame,
        func: Callable[[Tile], Columns],
        schema: str,
        *extra_cols: str,
    ) -> DataFrame:
        """Compare all candidate pairs, within and across tiles.

        Each node is treated as its own component, so when two nodes share a signature, the smaller always probes the
        larger.
        """
        tiled = tiled.withColumns(
            {"component": F.col("node"), "signatures": F.array_distinct("signatures")}
        )
        within_tile = self._compare(
            tiled.selectExpr("*", "true AS seeks"), func, schema, *extra_cols
        )
        cross_tile = self._compare(
            _replicate_to_tiles(tiled.filter("divided"), self.tile_shingles),
            func,
            schema,
            *extra_cols,
        )
        return within_tile.unionByName(cross_tile)

    def _compare(
        self,
        sets: DataFrame,
        func: Callable[[Tile], Columns],
        schema: str,
        *extra_cols: str,
    ) -> DataFrame:
        def compare_tile(rows: pa.Table) -> Columns:
            return func(
                Tile(
                    rows.sort_by([("seeks", "descending"), ("node", "ascending")]),
                    self._scheme,
                )
            )

        columns = "tile", "seeks", "node", "component", "shingles", "signatures"
        return map_groups(
            sets.select(*columns, *extra_cols), ["tile"], compare_tile, schema
        )

    def _placed(self, documents: DataFrame, members: DataFrame) -> DataFrame:
        """Assign a ``tile`` to each node that shares a selected signature. Small candidate groups share tiles."""
        candidates = materialize_and_free_shuffle(self._candidates(documents, members))
        postings = candidates.selectExpr("node", "explode(signatures) AS signature")
        min_nodes = (
            postings.groupBy("signature")
            .agg(*aliased_columns(head="min(node)", holders="count(*)"))
            .filter("holders > 1")
        )
        # Connect each node only to the minimum node per signature, so a signature shared by n nodes yields n edges.
        edges = materialize(
            lookup(postings, min_nodes, ["signature"])
            .selectExpr("node AS member", "head AS root")
            .distinct()
        )
        leaders = edges.groupBy("member").agg(*aliased_columns(leader="min(root)"))
        node_groups = materialize(
            leaders.join(
                connected_components(edges.filter("member != root")), "member", "left"
            )
            .selectExpr("member AS node", "leader", "coalesce(root, member) AS family")
            .join(candidates.select("node", "weight"), "node")
        )

        max_weight = self.tile_shingles
        num_shared_tiles = self._parts(node_groups, "weight", max_weight // 4 + 1)
        for group_key in ("family", "leader"):
            weights = node_groups.groupBy(group_key).agg(
                F.sum("weight").alias(f"{group_key}_weight")
            )
            node_groups = lookup(node_groups, weights, [group_key])
        salted_tile_expr = f"xxhash64(leader, pmod(xxhash64(node), ceil(leader_weight / {max_weight})))"
        tile_assignments = node_groups.selectExpr(
            "node",
            "leader",
            f"family_weight > {max_weight} AS divided",
            f"""CASE WHEN leader_weight > {max_weight} THEN {salted_tile_expr}
                ELSE pmod(xxhash64(if(family_weight > {max_weight}, leader, family)), {num_shared_tiles}) END AS tile""",
        )
        return candidates.join(materialize(tile_assignments), "node")

    def _candidates(self, documents: DataFrame, members: DataFrame) -> DataFrame:
        """Return the nodes that may have a match, with their shingle sets and selected signatures.

        Texts are shuffled once, into one block per task. Each block distributes its partial signature counts over as
        many buckets as there are blocks, then receives the global counts of signatures that occur more than once.
        This prevents any signature from becoming a hot key.
        """
        num_partitions = self._parts(members, "n_shingles", self.block_shingles)
        texts = repartition_if_small(
            documents.select(string_column(self.text_column).alias("text"))
        )
        node_texts = map_batches(
            texts,
            partial(self._one_text_per_node, num_partitions),
            "block int, node binary, text binary",
        )
        # A node's texts are adjacent within a block, so duplicates from other batches are dropped in a streaming pass.
        is_first_expr = (
            "row_number() OVER (PARTITION BY block, node ORDER BY node) = 1 AS is_first"
        )
        partitioned = node_texts.repartitionById(num_partitions, "block").selectExpr(
            "block", "text", is_first_expr
        )
        partitioned = partitioned.filter("is_first").drop("is_first")

        counts_schema = "block int, bucket int, signatures binary, counts binary"
        partial_counts = map_groups(
            partitioned,
            ["block"],
            partial(self._count_signatures, num_partitions),
            counts_schema,
        )
        totals = map_groups(
            partial_counts.repartitionById(num_partitions, "bucket"),
            ["bucket"],
            _count_repeated_signatures,
            counts_schema,
        )
        totals_by_block = totals.repartitionById(num_partitions, "block")
        schema = "node binary, weight long, shingles binary, signatures array<long>"
        return map_group_pairs(
            partitioned,
            totals_by_block,
            ["block"],
            partial(self._make_offers, num_partitions),
            schema,
        )

    @staticmethod
    def _parts(df: DataFrame, size_column: str, partition_size: int) -> int:
        total_size = df.agg(F.sum(size_column)).first()[0] or 0
        return max(
            math.ceil(total_size / partition_size), shuffle_partitions(df.sparkSession)
        )

    def _one_text_per_node(
        self, num_partitions: int, batch: pa.RecordBatch
    ) -> Iterator[Columns]:
        seen: set[bytes] = set()
        for block in blocks(batch["text"]):
            sets = shingle_sets(block, self.shingle_words)
            texts = {
                sets.key(index): block[index]
                for index in np.flatnonzero(sets.sizes).tolist()
            }
            nodes = [node for node in texts if node not in seen]
            seen.update(nodes)
            yield [int.from_bytes(node) % num_partitions for node in nodes], nodes, [
                texts[node] for node in nodes
            ]

    def _count_signatures(self, num_buckets: int, texts: pa.Table) -> Columns:
        scheme = self._scheme
        signature_batches = (
            scheme.signatures(shingle_sets(block, self.shingle_words))
            for block in blocks(texts["text"])
        )
        keys = np.concatenate(
            [
                _counting_keys(batch.values[batch.filled], num_buckets)
                for batch in signature_batches
            ]
        )
        keys.sort()
        runs = run_offsets(keys)
        keys = keys[runs[:-1]]
        counts = np.diff(runs).astype(np.uint32)
        offsets = run_offsets(keys >> 32)
        block_ids = np.full(len(offsets) - 1, texts["block"][0].as_py())
        bucket_ids = keys[offsets[:-1]] >> 32
        return (
            block_ids,
            bucket_ids,
            to_packed(keys.astype(np.uint32), offsets),
            to_packed(counts, offsets),
        )

    def _make_offers(
        self, num_buckets: int, texts: pa.Table, totals: pa.Table
    ) -> Columns:
        totals = totals.sort_by("bucket")
        low_bits, offsets = from_packed(totals["signatures"], np.uint32)
        repeated_keys = (
            np.repeat(totals["bucket"].to_numpy().astype(np.uint64), np.diff(offsets))
            << 32
            | low_bits
        )
        counts, _ = from_packed(totals["counts"], np.uint32)
        # Most signatures are unique, so this prefilter lets them skip the binary search.
        may_repeat = np.zeros(1 << 21, bool)
        may_repeat[low_bits % len(may_repeat)] = True

        def get_frequencies(signatures: np.ndarray) -> np.ndarray:
            filter_hits = np.flatnonzero(
                may_repeat[signatures.view(np.int64) & len(may_repeat) - 1]
            )
            keys = _counting_keys(signatures[filter_hits], num_buckets)
            positions = np.searchsorted(repeated_keys, keys).clip(
                max=len(repeated_keys) - 1
            )
            frequencies = np.ones(len(signatures), np.int64)
            frequencies[filter_hits] = np.where(
                repeated_keys[positions] == keys, counts[positions], 1
            )
            return frequencies

        scheme, rows = self._scheme, []
        for block in blocks(texts["text"]):
            sets = shingle_sets(block, self.shingle_words)
            for index, selected in (
                scheme.signatures(sets).rarest(get_frequencies).items()
            ):
                shingles = sets[index]
                rows.append(
                    (
                        sets.key(index),
                        len(shingles) + _SET_WEIGHT,
                        shingles.tobytes(),
                        selected.view(np.int64),
                    )
                )
        return list(zip(*rows)) or [[]] * 4


def _counting_keys(signatures: np.ndarray, num_buckets: int) -> np.ndarray:
    """Pack each signature's bucket id and low 32 bits into one key.

    Collisions overestimate a signature's frequency, which only costs an extra candidate.
    """
    return (signatures >> 32) * np.uint64(
        num_buckets
    ) >> 32 << 32 | signatures & 0xFFFFFFFF


def _count_repeated_signatures(bucket: pa.Table) -> Columns:
    """Return, for each block, the global counts of its signatures that occur in more than one node."""
    keys, offsets = from_packed(bucket["signatures"], np.uint32)
    counts, _ = from_packed(bucket["counts"], np.uint32)
    indexed_keys = keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
    indexed_keys.sort()
    order = indexed_keys.astype(np.uint32)
    runs = run_offsets(indexed_keys >> 32)
    totals = np.empty_like(counts)
    totals[order] = np.repeat(
        list_sums(counts[order], runs).clip(max=0xFFFFFFFF), np.diff(runs)
    )
    repeated_indices = np.flatnonzero(totals > 1)
    offsets = np.searchsorted(repeated_indices, offsets)
    partition_keys = bucket["block"].to_numpy(), bucket["bucket"].to_numpy()
    return (
        *partition_keys,
        to_packed(keys[repeated_indices], offsets),
        to_packed(totals[repeated_indices], offsets),
    )


def _replicate_to_tiles(tiled: DataFrame, max_tile_weight: int) -> DataFrame:
    """Replicate the sets of split candidate groups for cross-tile comparison.

    Sets form the build side in their own tile and the probe side (``seeks``) in the tiles they are replicated to.
    For each signature, nodes in the largest component are not replicated: they are already connected to each other,
    and all other nodes with that signature are sent to their tiles.
    """
    postings = tiled.selectExpr(
        "node", "weight", "component", "tile", "explode(signatures) AS signature"
    )
    unresolved_signatures = materialize(
        postings.groupBy("signature", "component")
        .agg(
            *aliased_columns(
                holders="count(*)", first_tile="min(tile)", last_tile="max(tile)"
            )
        )
        .groupBy("signature")
        .agg(
            *aliased_columns(
                largest="max(struct(holders, component)).component",
                is_open="count(*) > 1 AND min(first_tile) != max(last_tile)",
            )
        )
        .filter("is_open")
    )
    postings = materialize(lookup(postings, unresolved_signatures, ["signature"]))
    target_tiles = postings.selectExpr("signature", "tile AS host").distinct()
    probes = lookup(
        postings.filter("component != largest"), target_tiles, ["signature"]
    ).filter("host != tile")
    probes = materialize(probes.selectExpr("node", "weight", "host AS tile").distinct())

    # Salt tiles with too many probe rows for one task: replicate the tile and split the probes across its replicas.
    replica_counts = materialize(
        probes.groupBy("tile").agg(
            *aliased_columns(copies=f"ceil(sum(weight) / {max_tile_weight})")
        )
    )
    probe_side = lookup(
        lookup(probes, replica_counts, ["tile"]),
        tiled.drop("tile", "weight"),
        ["node"],
        sample_from=probes,
    )
    probe_side = probe_side.selectExpr(
        "*", "pmod(xxhash64(node, tile), copies) AS copy", "true AS seeks"
    )
    build_side = lookup(tiled, replica_counts, ["tile"]).selectExpr(
        "*", "explode(sequence(0, copies - 1)) AS copy"
    )
    combined = build_side.withColumn("seeks", F.lit(False)).unionByName(probe_side)
    return combined.withColumn("tile", F.xxhash64("tile", "copy"))
