"""Parse CSV files of any size in parallel splits, even when quoted fields contain line breaks.

A line starts a record unless it begins inside a quoted field. A split's initial quote state is unknown at scan time,
so its records are counted for both possible states. The actual state is then resolved from one summary row per
split. Only those summaries, the headers and the lines of multiline records are shuffled.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftwell.functions.csv_text import has_unclosed_quote
from siftwell.functions.sql import aliased_columns
from siftwell.operators.frames import union_all
from siftwell.operators.joins import lookup
from siftwell.session import materialize, ship_library

_FILE_WINDOW_SPEC = "PARTITION BY file_url ORDER BY split_start"
_OVER_PRECEDING_SPLITS = (
    f"OVER ({_FILE_WINDOW_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
)
_OVER_ALL_SPLITS = f"OVER ({_FILE_WINDOW_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"

# Aggregate expression that concatenates a record's lines in order.
RECORD_TEXT_AGG = (
    r"nullif(array_join(sort_array(collect_list((place, record))).record, '\n'), '')"
)


class Records(NamedTuple):
    """Single-line and multiline records, each with ``file_url``, ``record_no`` (0 for the header) and ``record``.

    Lines after an unclosed quote are not concatenated: each is a separate row with that record's number, flagged
    ``is_tail``. ``file_pieces`` holds the header lines and, in separate rows, each split's ``records`` count.
    ``lines`` is the underlying materialized DataFrame, which is cheap to sample.
    """

    of_one_line: DataFrame
    of_several_lines: DataFrame
    file_pieces: DataFrame
    lines: DataFrame


def parse_records(lines: DataFrame, delimiter: str) -> Records:
    """Parse records from rows of ``file_url``, ``file_size``, ``split_start`` and ``line``, given in scan order."""
    lines = materialize(_with_progress_per_quote_state(lines, delimiter))
    splits = materialize(_resolve_split_states(lines))
    # progress is bit-packed: 4 * records started, plus 2 if the line starts inside quotes and 1 if it ends inside them.
    ends_in_crlf = r"progress & 1 = 0 AND NOT is_unended AND endswith(line, '\r')"
    numbered = (
        lookup(
            lines.drop("file_size"), splits.drop("records"), ["file_url", "split_start"]
        )
        .selectExpr(
            "*",
            "if(split_quoted, if_quoted, if_not) AS progress",
            "line_no <=> unended_line AS is_unended",
        )
        .filter(r"line NOT IN ('', '\r') OR progress & 2 = 2 OR is_unended")
        .selectExpr(
            "file_url",
            r"earlier_records + progress DIV 4 - int(line != '\r' OR progress & 2 = 2) AS record_no",
            f"if({ends_in_crlf}, left(line, length(line) - 1), line) AS record",
            "(split_start, line_no) AS place",
            "progress & 3 AS quoting",
            "unclosed_record",
            # A file's first split starts outside quotes, so these two flags filter out most of its lines before the join.
            "split_start > 0 OR if_not & 3 > 0 AS may_span_lines",
            "split_start > 0 OR if_not DIV 4 <= 1 AS may_be_header",
        )
        .selectExpr("*", "record_no <=> unclosed_record AS is_unclosed")
        .selectExpr("*", "is_unclosed AND quoting > 1 AS is_tail")
    )
    is_multiline = "quoting > 0 AND NOT is_unclosed"
    fragments = numbered.filter(f"may_span_lines AND {is_multiline}")
    multiline_df = fragments.groupBy("file_url", "record_no").agg(
        *aliased_columns(record=RECORD_TEXT_AGG, is_tail="false")
    )
    headers = numbered.filter("may_be_header AND record_no = 0 AND NOT is_tail").select(
        "file_url", "place", "record"
    )
    single_line_df = numbered.filter(f"NOT ({is_multiline})").select(
        *multiline_df.columns
    )
    return Records(
        single_line_df,
        multiline_df,
        union_all([headers, splits.select("file_url", "records")]),
        lines,
    )


def _with_progress_per_quote_state(lines: DataFrame, delimiter: str) -> DataFrame:
    """Add each line's progress for both initial quote states of its split. Only three bits per line go to Python."""
    ship_library(lines.sparkSession)
    opens_quote, stays_open = (
        has_unclosed_quote("line", delimiter, begins_quoted)
        for begins_quoted in (False, True)
    )
    line_flags = F.expr(
        rf"tinyint(int({opens_quote}) + 2 * int({stays_open}) + 4 * int(line NOT IN ('', '\r')))"
    )
    progress = F.arrow_udf(_track_quote_state, "if_not long, if_quoted long")(
        F.xxhash64("file_url", "split_start"), line_flags
    )
    numbered = lines.selectExpr("*", "monotonically_increasing_id() AS line_no")
    return numbered.select("*", F.inline(F.array(progress))).selectExpr(
        "*", "octet_length(line) + 1 AS line_bytes", r"line = '\r' AS is_return"
    )


def _track_quote_state(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    prev_split_id, prev_progress = None, [0, 0]
    for split_ids, line_flags in batches:
        split_ids, line_flags = split_ids.to_numpy(), line_flags.to_numpy()
        is_split_start = np.append(True, split_ids[1:] != split_ids[:-1])
        progress = [
            _compute_progress(
                line_flags,
                is_split_start,
                quoted,
                prev_progress[quoted] if split_ids[0] == prev_split_id else quoted,
            )
            for quoted in (0, 1)
        ]
        prev_split_id, prev_progress = split_ids[-1], [
            column[-1] for column in progress
        ]
        yield pa.StructArray.from_arrays(progress, ["if_not", "if_quoted"])


def _compute_progress(
    line_flags: np.ndarray, is_split_start: np.ndarray, quoted: int, prev_progress: int
) -> np.ndarray:
    """Compute the bit-packed record count and quote state for each line.

    A line resets, preserves or toggles the quote state, so the state follows from the toggles since the last reset.
    """
    opens_quote = line_flags & 1
    stays_open = line_flags >> 1 & 1
    is_nonempty = line_flags >> 2
    line_indices = np.arange(len(line_flags))
    initial_state = np.where(line_indices == 0, prev_progress & 1, quoted)
    last_reset = np.maximum.accumulate(
        line_indices * (is_split_start | (opens_quote == stays_open))
    )
    toggles = np.cumsum(opens_quote > stays_open)
    ends_quoted = (
        np.where(initial_state, stays_open, opens_quote)[last_reset]
        + toggles
        - toggles[last_reset]
    ) & 1
    begins_quoted = np.where(is_split_start, initial_state, np.roll(ends_quoted, 1))

    records_started = np.append(0, np.cumsum(is_nonempty > begins_quoted))
    first_line = np.maximum.accumulate(line_indices * is_split_start)
    record_counts = (
        records_started[1:]
        - records_started[first_line]
        + (first_line == 0) * (prev_progress >> 2)
    )
    return record_counts << 2 | begins_quoted << 1 | ends_quoted


def _resolve_split_states(lines: DataFrame) -> DataFrame:
    """Resolve each split's initial quote state (``split_quoted``) and record offset in its file (``earlier_records``).

    Like a line, a split resets, preserves or toggles the quote state.
    """
    aggregates = aliased_columns(
        size="max(file_size)",
        bytes="sum(line_bytes)",
        last_line="max(line_no)",
        **{
            column: f"max_by({column}, line_no)"
            for column in ("if_not", "if_quoted", "is_return")
        },
    )
    # The scan strips line feeds and any 3-byte BOM, so detect a missing final line feed from the file size.
    is_unterminated = f"split_start = max(split_start) {_OVER_ALL_SPLITS} AND size - sum(bytes) {_OVER_ALL_SPLITS} IN (-1, 2)"
    reset_state = "if(if_not & 1 = if_quoted & 1, if_not + flips, NULL)"
    return (
        lines.groupBy("file_url", "split_start")
        .agg(*aggregates)
        .selectExpr(
            "*",
            f"count_if(if_not & 1 > if_quoted & 1) {_OVER_PRECEDING_SPLITS} AS flips",
            f"{is_unterminated} AS is_unended",
        )
        .selectExpr(
            "*",
            f"(coalesce(last({reset_state}) IGNORE NULLS {_OVER_PRECEDING_SPLITS}, 0) + flips) & 1 = 1 AS split_quoted",
        )
        .selectExpr("*", "if(split_quoted, if_quoted, if_not) AS progress")
        .selectExpr(
            "*",
            "progress DIV 4 + int(is_unended AND is_return AND progress & 2 = 0) AS records",
        )
        .selectExpr(
            "file_url",
            "split_start",
            "split_quoted",
            "records",
            f"coalesce(sum(records) {_OVER_PRECEDING_SPLITS}, 0) AS earlier_records",
            "if(is_unended, last_line, NULL) AS unended_line",
            f"if(last(progress) {_OVER_ALL_SPLITS} & 1 = 1, sum(records) {_OVER_ALL_SPLITS} - 1, NULL) AS unclosed_record",
        )
    )
