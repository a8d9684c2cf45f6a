"""Plan training batches with minimal padding, using optimal length buckets and a token budget per batch."""

from collections import deque
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftwell.functions.sql import quote
from siftwell.operators.ordered import with_running_sums
from siftwell.session import materialize


def optimal_boundaries(histogram: Mapping[int, int], max_buckets: int) -> list[int]:
    """Return up to ``max_buckets`` boundaries that minimise total tokens when sequences are padded to the next one.

    Uses dynamic programming, adding one bucket per pass: ``cost[j]`` is the minimum total for the j shortest lengths.
    """
    lengths = sorted(histogram)
    prefix_counts = [0, *accumulate(histogram[length] for length in lengths)]
    cost = [0, *(length * count for length, count in zip(lengths, prefix_counts[1:]))]
    backpointers = [[0] * len(cost)]
    for _ in range(min(max_buckets, len(lengths)) - 1):
        cost, splits = _add_bucket(cost, lengths, prefix_counts)
        backpointers.append(splits)

    boundaries, end = [], len(lengths)
    while end:
        boundaries.append(lengths[end - 1])
        end = backpointers.pop()[end]
    return boundaries[::-1]


def _add_bucket(
    cost: list[int], lengths: list[int], prefix_counts: list[int]
) -> tuple[list[int], list[int]]:
    """Return the minimum costs and their split points after adding one bucket.

    For each j, minimises ``cost[i] + lengths[j - 1] * (prefix_counts[j] - prefix_counts[i])`` over i. Each i defines a
    linear function of the length, so only the lines on the lower envelope are kept (the convex hull trick).
    """

    def evaluate_line(split: int, length: int) -> int:
        return cost[split] - length * prefix_counts[split]

    def is_middle_dominated(first: int, middle: int, last: int) -> bool:
        rise = cost[last] - cost[first]
        run = prefix_counts[last] - prefix_counts[first]
        return (
            rise * (prefix_counts[middle] - prefix_counts[first])
            <= (cost[middle] - cost[first]) * run
        )

    envelope: deque[int] = deque()
    min_costs, splits = [0], [0]
    for index, length in enumerate(lengths):
        while len(envelope) > 1 and is_middle_dominated(
            envelope[-2], envelope[-1], index
        ):
            envelope.pop()
        envelope.append(index)
        while len(envelope) > 1 and evaluate_line(envelope[1], length) <= evaluate_line(
            envelope[0], length
        ):
            envelope.popleft()
        min_costs.append(
            evaluate_line(envelope[0], length) + length * prefix_counts[index + 1]
        )
        splits.append(envelope[0])
    return min_costs, splits


def plan_batches(
    documents: DataFrame,
    max_length: int = 4096,
    max_buckets: int = 16,
    batch_tokens: int = 65_536,
    id_column: str = "doc_id",
    length_column: str = "n_tokens",
) -> DataFrame:
    """Assign every token of every document to a batch, returning one row per sequence.

    Documents longer than ``max_length`` are split into sequences, each with a 0-based ``part`` and ``n_tokens`` tokens
    starting at ``first_token``. A sequence is padded to the ``padded_length`` of its ``bucket`` and occupies one
    ``slot`` in batch ``batch_id``. A batch holds at most ``batch_tokens`` padded tokens, and only the last batch in a
    bucket may be partial. Sequences are shuffled within each bucket by a hash, independently of the partitioning.

    A document with a null length or no tokens gets one row with 0 tokens and a null bucket and batch. Duplicate rows
    and rows with a null id are packed normally, and other columns are ignored. Empty input returns no rows.
    """
    if max_buckets < 1 or not 0 < max_length <= batch_tokens:
        raise ValueError(
            "there must be a bucket, and a batch must hold a sequence of the greatest length"
        )
    sequences_df = materialize(
        _split_into_sequences(documents, max_length, id_column, length_column)
    )
    non_empty_df = sequences_df.filter("n_tokens > 0")
    histogram = dict(non_empty_df.groupBy("n_tokens").count().collect())

    boundaries = optimal_boundaries(histogram, max_buckets) or [max_length]
    batch_sizes = [batch_tokens // boundary for boundary in boundaries]
    bucket_counts = [
        sum(count for length, count in histogram.items() if low < length <= high)
        for low, high in zip([0, *boundaries], boundaries)
    ]
    batch_offsets = [
        0,
        *accumulate(
            -(-count // batch_size)
            for count, batch_size in zip(bucket_counts, batch_sizes)
        ),
    ]

    def lookup_by_bucket(values: list[int]) -> str:
        return f"array({', '.join(f'{value}L' for value in values)})[bucket]"

    bucket_expr = " + ".join(f"int(n_tokens > {boundary})" for boundary in boundaries)
    bucketed_df = non_empty_df.selectExpr(
        "*", f"{bucket_expr} AS bucket", "xxhash64(id, part) AS draw", "1 AS sequences"
    )
    ranked_df = with_running_sums(
        bucketed_df, ["bucket"], ["draw", "n_tokens", "row_no"], ["sequences"]
    )
    batched_df = ranked_df.selectExpr(
        *sequences_df.columns,
        "bucket",
        f"{lookup_by_bucket(boundaries)} AS padded_length",
        f"{lookup_by_bucket(batch_offsets)} + (running_sequences - 1) div {lookup_by_bucket(batch_sizes)} AS batch_id",
        f"int((running_sequences - 1) % {lookup_by_bucket(batch_sizes)}) AS slot",
    )
    plan_df = batched_df.unionByName(
        sequences_df.filter("n_tokens = 0"), allowMissingColumns=True
    )
    return plan_df.drop("row_no").withColumnRenamed("id", id_column)


def _split_into_sequences(
    documents: DataFrame, max_length: int, id_column: str, length_column: str
) -> DataFrame:
    """Split documents into sequences of at most ``max_length`` tokens.

    ``row_no`` is a tie-breaker, so that large groups of duplicate rows can be ranked across several tasks.
    """
    return (
        documents.selectExpr(
            f"{quote(id_column)} AS id",
            f"greatest(bigint({quote(length_column)}), 0) AS total",
        )
        .selectExpr(
            "*",
            f"explode(sequence(0, int((total - 1) div {max_length}) * int(total > 0))) AS part",
        )
        .selectExpr(
            "id",
            "part",
            f"part * {max_length}L AS first_token",
            f"least(total - part * {max_length}L, {max_length}) AS n_tokens",
        )
        .withColumn("row_no", F.monotonically_increasing_id())
    )
