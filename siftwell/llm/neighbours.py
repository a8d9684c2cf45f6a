"""Approximate nearest neighbour search by inner product, using an inverted multi-index distributed over Spark tasks.

Cells are concatenated and split into equal-sized shards, so a skewed cell spans several shards. Each query probes
cells nearest first until it has enough candidates, and is routed only to the shards containing those cells. Each task
reranks one shard for one bounded block of queries.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftwell.functions.sql import aliased_columns, quote
from siftwell.llm.arrays import (
    from_packed,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    to_packed,
)
from siftwell.llm.multi_index import Codebooks, Vectors, rerank
from siftwell.llm.tasks import (
    Columns,
    bounded_sample,
    map_batches,
    map_group_pairs,
    repartition_if_small,
)
from siftwell.operators.frames import empty_frame
from siftwell.operators.joins import lookup
from siftwell.session import materialize

_ENTRIES_PER_CELL = 16
_MAX_CENTROIDS = 1024
_MAX_SAMPLE_VALUES = 1 << 23
_QUERIES_PER_STEP = 64
_CANDIDATE_SCHEMA = "query_id long, vec_id long, score double, cell int"
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"


@dataclass(frozen=True)
class Calibration:
    """The number of candidates to rerank per query, and the resulting recall on a held-out sample."""

    candidates: int
    recall: float


class NeighbourIndex:
    """An index of the valid vectors in a DataFrame with integer ids.

    A row is excluded from both entries and queries if its id is null, or if its vector is null, all zero, contains a
    null or non-finite value, or differs from the most common vector length. Rows are deduplicated on id and vector.
    Different vectors with the same id are separate entries but share one ranking as queries. Other columns are ignored.

    The codebooks are fitted on at most ``sample_rows`` vectors, capped at 64 MiB. Each has at most 1,024 centroids,
    which bounds the broadcast size. Each task holds about ``shard_rows`` entries.
    """

    def __init__(
        self,
        vectors: DataFrame,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        sample_rows: int = 16_384,
        shard_rows: int = 16_384,
    ):
        self._spark = vectors.sparkSession
        self._shard_rows = shard_rows
        self._names = id_column, vector_column
        self._columns = (
            f"bigint({quote(id_column)}) AS id",
            f"{quote(vector_column)} AS vector",
        )
        valid_df = materialize(self._usable(vectors))
        length_counts_df = valid_df.groupBy(F.size("vector").alias("length")).count()
        self.dimensions, self.size = length_counts_df.orderBy(
            F.desc("count"), "length"
        ).first() or (0, 0)
        if not self.size:
            return
        valid_df = valid_df.filter(f"size(vector) = {self.dimensions}")

        sample_size = min(sample_rows, _MAX_SAMPLE_VALUES // self.dimensions + 1)
        sample = _to_matrix(
            bounded_sample(valid_df, sample_size, self.size).toArrow()["vector"]
        )
        self._codebooks = Codebooks.fit(
            sample, min(math.isqrt(self.size // _ENTRIES_PER_CELL) + 1, _MAX_CENTROIDS)
        )
        self._entries = materialize(
            _assign_cells(repartition_if_small(valid_df), self._codebooks)
        )
        cell_counts = self._entries.groupBy("cell").count().toArrow()
        self._cell_sizes = np.zeros(self._codebooks.cells, np.int64)
        self._cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts[
            "count"
        ].to_numpy()

    def calibrate(
        self,
        queries: DataFrame,
        k: int,
        recall: float = 0.95,
        sample_queries: int = 256,
        least_recall: float = 0.9,
    ) -> Calibration:
        """Tune the candidate count on one sample of the queries and measure recall on a held-out sample.

        The initial count covers a ``recall`` fraction of the tuning sample's true neighbours. It is doubled while
        held-out recall is below ``least_recall``. Identical vectors with different ids count as separate queries.
        If there are too few queries for two samples, all entries are candidates.
        """
        sample = bounded_sample(self._queries(queries), 2 * sample_queries).toArrow()
        if not len(sample):
            return Calibration(k + 1, 1.0)
        query_vectors = _to_vectors(sample)
        held_out_ids = list(dict.fromkeys(query_vectors.ids))[1::2]
        if not held_out_ids:
            return Calibration(self.size, 1.0)
        ground_truth = self._brute_force(query_vectors, k).toArrow()
        is_held_out = np.isin(query_vectors.ids, held_out_ids)
        depths = self._depths(query_vectors[~is_held_out], ground_truth)
        num_candidates = max(
            int(np.quantile(depths or [1], recall, method="higher")), 2 * k + 1
        )

        held_out_df = self._spark.createDataFrame(sample.filter(is_held_out)).toDF(
            *self._names
        )
        expected_pairs = _count_pairs(
            ground_truth.filter(
                np.isin(ground_truth["query_id"].to_numpy(), held_out_ids)
            )
        )
        while True:
            matched_pairs = expected_pairs & _count_pairs(
                self.search(held_out_df, k, num_candidates).toArrow()
            )
            measured_recall = (
                matched_pairs.total() / expected_pairs.total()
                if expected_pairs
                else 1.0
            )
            if measured_recall >= least_recall or num_candidates >= self.size:
                return Calibration(num_candidates, measured_recall)
            num_candidates = min(2 * num_candidates, self.size)

    def search(
        self, queries: DataFrame, k: int, num_candidates: int, block_queries: int = 2048
    ) -> DataFrame:
        """Return each query's top k neighbours among ``num_candidates`` candidates.

        The output columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. The score is the exact inner
        product in double precision, and ties go to the smaller id. Entries with the query's own id are excluded.
        Returns no rows if the index is empty or there are no queries.
        """
        if not self.size:
            return empty_frame(self._spark, _RESULT_SCHEMA)
        shard_rows = self._shard_rows
        layout_bc = self._spark.sparkContext.broadcast(
            (self._codebooks, self._cell_sizes)
        )
        vector_type = (
            queries.selectExpr(*self._columns).schema["vector"].dataType.simpleString()
        )

        def route_queries(batch: pa.RecordBatch) -> Iterator[Columns]:
            codebooks, sizes = layout_bc.value
            cell_offsets = lengths_to_offsets(sizes)
            size_list = sizes.tolist()
            for start in range(0, len(batch), _QUERIES_PER_STEP):
                chunk = batch.slice(start, _QUERIES_PER_STEP)
                probes = [
                    sorted(codebooks.nearest_cells(query, size_list, num_candidates))
                    for query in _to_matrix(chunk[1])
                ]
                query_idx = np.repeat(np.arange(len(chunk)), list(map(len, probes)))
                cell = np.concatenate(probes)
                first_shard = cell_offsets[cell] // shard_rows
                spans = (cell_offsets[cell + 1] - 1) // shard_rows - first_shard + 1
                query_idx = np.repeat(query_idx, spans)
                cell = np.repeat(cell, spans)
                shard = concat_ranges(first_shard, spans)
                runs = run_offsets(shard * len(chunk) + query_idx)
                yield *chunk.take(query_idx[runs[:-1]]).columns, shard[
                    runs[:-1]
                ], to_packed(cell.astype(np.int32), runs)

        def assign_shards(batch: pa.RecordBatch) -> Iterator[Columns]:
            sizes = layout_bc.value[1]
            cell = batch["cell"].to_numpy()
            offset_in_cell = (mix64(batch["id"].to_numpy().view(np.uint64)) >> 1).view(
                np.int64
            ) % sizes[cell]
            yield *batch.columns, (
                lengths_to_offsets(sizes)[cell] + offset_in_cell
            ) // shard_rows

        def rerank_shard(probes: pa.Table, entries: pa.Table) -> Columns:
            cells, offsets = from_packed(probes["cells"], np.int32)
            return _search_cells(
                _to_vectors(probes),
                np.repeat(np.arange(len(probes)), np.diff(offsets)),
                cells,
                entries,
                k,
            )

        queries_df = self._queries(queries).repartition(
            self._spark.sparkContext.defaultParallelism
        )
        probes_df = materialize(
            map_batches(
                queries_df,
                route_queries,
                f"id long, vector {vector_type}, shard long, cells binary",
            )
        )
        block_counts_df = materialize(
            probes_df.groupBy("shard").agg(
                *aliased_columns(blocks=f"ceil(count(*) / {block_queries})")
            )
        )
        entries_df = map_batches(
            self._entries, assign_shards, f"{self._entries.schema.toDDL()}, shard long"
        )
        candidates_df = map_group_pairs(
            lookup(probes_df, block_counts_df, ["shard"]).selectExpr(
                "*", "pmod(xxhash64(id, vector), blocks) AS block"
            ),
            entries_df.join(block_counts_df, "shard").selectExpr(
                "* EXCEPT (blocks)", "explode(sequence(0, blocks - 1)) AS block"
            ),
            ["shard", "block"],
            rerank_shard,
            _CANDIDATE_SCHEMA,
        )
        return _top_k_per_query(candidates_df, k).select(
            "query_id", "rank", "vec_id", "score"
        )

    def _usable(self, df: DataFrame) -> DataFrame:
        is_finite = "forall(vector, x -> coalesce(abs(x) < double('inf'), false))"
        is_valid = f"id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
        return df.selectExpr(*self._columns).filter(is_valid).distinct()

    def _queries(self, df: DataFrame) -> DataFrame:
        return self._usable(df).filter(f"size(vector) = {self.dimensions}")

    def _depths(self, queries: Vectors, ground_truth: pa.Table) -> list[int]:
        """Return the minimum candidate count needed to reach the cell of each true neighbour of the queries."""
        query_ids = ground_truth["query_id"].to_numpy()
        cells = ground_truth["cell"].to_numpy()
        depths = []
        for query_id, query in zip(queries.ids, queries.values):
            remaining_cells = cells[query_ids == query_id].tolist()
            num_scanned = 0
            for cell in self._codebooks.traverse(query):
                while cell in remaining_cells:
                    remaining_cells.remove(cell)
                    depths.append(num_scanned + 1)
                if not remaining_cells:
                    break
                num_scanned += self._cell_sizes[cell]
        return depths

    def _brute_force(self, queries: Vectors, k: int) -> DataFrame:
        queries_bc = self._spark.sparkContext.broadcast(queries)

        def scan_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
            query_idx = np.arange(len(queries_bc.value.ids))
            yield _search_cells(
                queries_bc.value,
                query_idx,
                np.zeros_like(query_idx),
                batch,
                k,
                as_one_cell=True,
            )

        return _top_k_per_query(
            map_batches(self._entries, scan_batch, _CANDIDATE_SCHEMA), k
        )


def _to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        pc.list_flatten(column)
        .to_numpy()
        .astype(float)
        .reshape(len(column), -1 if len(column) else 0)
    )


def _to_vectors(batch: pa.Table | pa.RecordBatch) -> Vectors:
    return Vectors(batch["id"].to_numpy(), _to_matrix(batch["vector"]))


def _count_pairs(results: pa.Table) -> Counter:
    return Counter(zip(results["query_id"].to_pylist(), results["vec_id"].to_pylist()))


def _assign_cells(vectors: DataFrame, codebooks: Codebooks) -> DataFrame:
    codebooks_bc = vectors.sparkSession.sparkContext.broadcast(codebooks)

    def quantise(batch: pa.RecordBatch) -> Iterator[Columns]:
        yield *batch.columns, codebooks_bc.value.cell_of(_to_matrix(batch["vector"]))

    return map_batches(vectors, quantise, f"{vectors.schema.toDDL()}, cell int")


def _search_cells(
    queries: Vectors,
    probe_queries: np.ndarray,
    probe_cells: np.ndarray,
    entry_batch: pa.Table | pa.RecordBatch,
    k: int,
    as_one_cell: bool = False,
) -> Columns:
    entries = _to_vectors(entry_batch)
    cells = entry_batch["cell"].to_numpy()
    query_idx, entry_idx, scores = rerank(
        queries,
        probe_queries,
        probe_cells,
        entries,
        np.zeros_like(cells) if as_one_cell else cells,
        k,
    )
    return queries.ids[query_idx], entries.ids[entry_idx], scores, cells[entry_idx]


def _top_k_per_query(candidates_df: DataFrame, k: int) -> DataFrame:
    rank_expr = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return candidates_df.selectExpr("*", rank_expr).filter(f"rank <= {k}")
