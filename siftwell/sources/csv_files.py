"""Read CSV files as text using each file's own header, and write CSV that round-trips losslessly.

Spark's CSV reader applies one schema to all files by position and cannot number records. Deliveries vary in
column order and count, so records are parsed with built-in string functions instead. A leading byte order mark
and empty lines are skipped, empty fields become null, and values are not trimmed.
"""

import re
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.streaming import DataStreamReader

from siftwell.functions.csv_text import has_unclosed_quote, record_pattern, split_fields
from siftwell.functions.sql import as_pushdown_barrier, literal, aliased_columns
from siftwell.functions.text import ascii_lower
from siftwell.model import Suite
from siftwell.operators.frames import union_all
from siftwell.operators.joins import estimated_bytes, lookup
from siftwell.session import run_in_parallel, materialize
from siftwell.sources.csv_splits import RECORD_TEXT_AGG, parse_records
from siftwell.sources.folders import escape_glob_path

# Rejection reason for the continuation lines of a record with an unclosed quote.
AFTER_UNCLOSED_QUOTE = "after an unclosed quote"

# Also match part files: Spark's text writer stores each CSV file as a folder of that name with a single part file.
_FILE_NAME_GLOB = "{*.[cC][sS][vV],part-*.txt}"
_LISTED_FILES_PER_TASK = 5000
_BYTES_PER_TASK = 16 * 2**20


@dataclass(frozen=True)
class Delivery:
    """Source files and parsed records for a suite's tables.

    ``files`` has ``source_file``, ``table_name``, ``record_count`` and, if the file is rejected, a ``reason``.
    ``records`` has one row per record, plus one per header with ``record_no`` 0. For accepted records, ``fields``
    holds the column values in schema order. Rejected records, including all rows of a rejected file, have a
    ``reason`` and their raw text in ``rejected_text``.
    """

    files: DataFrame
    records: DataFrame


def read_lines(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Recursively read a folder's CSV files as lines with file split metadata, in batch or streaming mode."""
    lines = reader.options(
        recursiveFileLookup="true", pathGlobFilter=_FILE_NAME_GLOB
    ).text(escape_glob_path(folder), lineSep="\n")
    return lines.selectExpr(
        "_metadata.file_path AS file_url",
        "_metadata.file_size",
        "_metadata.file_block_start AS split_start",
        "value AS line",
    )


def listed_files(lines: DataFrame) -> DataFrame:
    """Return the ``file_url`` of every input file of a batch scan, including the empty files Spark skips.

    The DataFrame is built directly from Spark's file index, so the listing never passes through Python.
    """
    spark = lines.sparkSession
    listing = getattr(
        spark._jvm, "scala.collection.immutable.ArraySeq"
    ).unsafeWrapArray(lines._jdf.inputFiles())
    encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    urls = spark._jsc.sc().parallelize(
        listing, listing.size() // _LISTED_FILES_PER_TASK + 1, encoder.clsTag()
    )
    return DataFrame(
        spark._jsparkSession.createDataset(urls, encoder).toDF(), spark
    ).toDF("file_url")


def read_delivery(spark: SparkSession, folder: str, suite: Suite) -> Delivery:
    """Read and parse all CSV files under the folder. Files are parsed the same way regardless of size."""
    lines = read_lines(spark.read, folder)
    # Spark adds a 4 MB open cost per file, so coalesce to stop small files from creating many tiny tasks.
    num_partitions = max(
        2 * spark.sparkContext.defaultParallelism,
        estimated_bytes(lines) // _BYTES_PER_TASK,
    )
    return parse_delivery(lines.coalesce(num_partitions), listed_files(lines), suite)


def parse_delivery(lines: DataFrame, file_listing: DataFrame, suite: Suite) -> Delivery:
    """Build a ``Delivery`` from ``read_lines`` output and a file listing, which may include empty files."""
    parsed = parse_records(lines, suite.delimiter)
    # Normalize local URLs, which Spark reports with either one slash or three.
    source_file = "url_decode(replace(regexp_replace(file_url, '^([a-z]+):///', '$1:/'), '+', '%2B')) AS source_file"
    files = (
        union_all(
            [
                parsed.file_pieces.selectExpr("*", source_file),
                file_listing.selectExpr(source_file),
            ]
        )
        .groupBy("source_file")
        .agg(
            *aliased_columns(
                file_url="max(file_url)",
                header=RECORD_TEXT_AGG,
                record_count="greatest(sum(records) - 1, 0)",
            )
        )
    )
    shuffled_dfs = _bind_headers(files, suite), parsed.of_several_lines
    files, multiline_df = run_in_parallel(
        lines.sparkSession, [partial(materialize, df) for df in shuffled_dfs]
    )

    max_fields = max(len(table.fields) for table in suite.tables)
    values = ", ".join(
        f"nullif(get(cells, get(positions, {index})), '')"
        for index in range(max_fields)
    )
    reason = f"""CASE
        WHEN file_reason IS NOT NULL THEN file_reason
        WHEN is_tail THEN '{AFTER_UNCLOSED_QUOTE}'
        WHEN {has_unclosed_quote("record", suite.delimiter)} THEN 'unclosed quote'
        WHEN size(cells) != width THEN size(cells) || ' fields instead of ' || width END"""
    validated_df = (
        lookup(
            union_all([parsed.of_one_line, multiline_df]),
            files,
            ["file_url"],
            sample_from=parsed.lines,
        )
        .selectExpr("*", f"{split_fields('record', suite.delimiter)} AS cells")
        .selectExpr("*", f"{as_pushdown_barrier(reason)} AS reason")
        .selectExpr(
            "source_file",
            "table_name",
            "record_no",
            f"if(record_no > 0 AND reason IS NULL, slice(array({values}), 1, size(positions)), NULL) AS fields",
            "reason",
            "if(reason IS NULL, NULL, record) AS rejected_text",
        )
    )
    return Delivery(
        files.selectExpr(
            "source_file", "table_name", "record_count", "file_reason AS reason"
        ),
        validated_df,
    )


def csv_writer(df: DataFrame, delimiter: str = ",") -> DataFrameWriter:
    """Return a writer for the CSV dialect that ``read_delivery`` expects, with a header in every file."""
    return df.write.format("csv").options(
        header="true",
        sep=delimiter,
        encoding="UTF-8",
        escape='"',
        emptyValue="",
        ignoreLeadingWhiteSpace="false",
        ignoreTrailingWhiteSpace="false",
    )


def header_drift(files: DataFrame, suite: Suite) -> DataFrame:
    """Return files whose header differs from the declared schema. Requires ``table_name`` and ``csv_text`` columns."""
    text_without_bom = (
        "if(startswith(csv_text, '\\uFEFF'), substr(csv_text, 2), csv_text)"
    )
    first_record = (
        f"regexp_extract({text_without_bom}, {record_pattern(suite.delimiter)}, 0)"
    )
    headers = files.selectExpr(
        "* EXCEPT (csv_text)", f"nullif({first_record}, '') AS header"
    )
    return (
        _with_header_names(headers, suite)
        .filter("header_names != declared")
        .selectExpr(
            "* EXCEPT (header, header_names, declared)",
            "array_except(declared, header_names) AS missing_columns",
            "filter(header_names, name -> NOT array_contains(declared, name)) AS extra_columns",
            "array_intersect(header_names, declared) != array_intersect(declared, header_names) AS reordered",
            "size(array_except(declared, header_names)) = 0 AS accepted",
        )
    )


def _with_header_names(files: DataFrame, suite: Suite) -> DataFrame:
    """Filter to files of known tables and add the lowercased ``header_names`` and ``declared`` column lists."""
    map_entries = ", ".join(
        f"{literal(table.name)}, array({', '.join(ascii_lower(literal(column)) for column in table.columns)})"
        for table in suite.tables
    )
    header_names = f"coalesce({split_fields(ascii_lower('header'), suite.delimiter)}, array()) AS header_names"
    return files.selectExpr(
        "*", f"map({map_entries})[table_name] AS declared", header_names
    ).filter("declared IS NOT NULL")


def _table_name_expr(suite: Suite) -> str:
    """Build SQL that infers a file's table from its name prefix, or else the nearest folder named after a table."""
    table_pattern = "|".join(
        sorted((re.escape(table.name) for table in suite.tables), key=len, reverse=True)
    )
    by_name = f"regexp_extract(source_file, {literal(f'[/=]({table_pattern})[_.-][^/]*(/part-[^/]*txt)?$')}, 1)"
    by_folder = f"regexp_extract(source_file, {literal(f'^.*/({table_pattern})/')}, 1)"
    return f"coalesce(nullif({by_name}, ''), {by_folder})"


def _bind_headers(files: DataFrame, suite: Suite) -> DataFrame:
    """Resolve each file's table, the header ``positions`` of that table's columns, and any rejection reason."""
    missing = "array_except(declared, header_names)"
    return _with_header_names(
        files.selectExpr("*", f"{_table_name_expr(suite)} AS table_name"), suite
    ).selectExpr(
        "* EXCEPT (header, header_names, declared)",
        "size(header_names) AS width",
        "transform(declared, name -> CAST(array_position(header_names, name) AS INT) - 1) AS positions",
        f"""CASE WHEN header IS NULL THEN 'empty file'
                 WHEN size({missing}) > 0 THEN 'header lacks ' || array_join({missing}, ', ') END AS file_reason""",
    )
