"""Unpack a source export into the landing folder as one CSV file per delivery.

Files are named ``<table>_<delivered at>_<file id>.csv``, so their origin and export order can be parsed from the
path. Files with other names can also be ingested; they sort first, ordered by path.
"""

from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftwell.functions.sql import literal
from siftwell.model import Suite
from siftwell.sources.folders import Folder

_FILES_PER_FOLDER = 100_000
_ORIGIN_PATTERN = literal(r"_([0-9]{20})_(-?[0-9]{1,19})\.csv(?:/|$)")
_PATH_SUFFIX = "substring_index(source_file, '/', -2)"

# SQL expressions over ``source_file``. The delivery timestamp is a 20-digit string that sorts chronologically.
DELIVERY_STAMP = f"regexp_extract({_PATH_SUFFIX}, {_ORIGIN_PATTERN}, 1)"
FILE_ID = f"try_cast(nullif(regexp_extract({_PATH_SUFFIX}, {_ORIGIN_PATTERN}, 2), '') AS BIGINT)"

EXPORT_TABLE = "source_files"
EXPORT_SCHEMA = "file_id bigint, file_name string, table_name string, delivered_at timestamp_ntz, csv_text string"


def unpack_export(export: DataFrame, suite: Suite, folder: str) -> None:
    """Write the exported files for the suite's tables to the landing folder from the executors.

    HDFS and object stores use Spark's text writer, which stores each file as a folder with a single part file.
    """
    landing = Folder(export.sparkSession, folder)
    landing.create()
    timestamp_expr = (
        "rpad(regexp_replace(CAST(delivered_at AS STRING), '[^0-9]', ''), 20, '0')"
    )
    files = export.filter(
        f"array_contains({literal([table.name for table in suite.tables])}, table_name)"
    ).selectExpr(
        f"file_id DIV {_FILES_PER_FOLDER} AS shard",
        f"concat_ws('_', table_name, {timestamp_expr}, file_id) || '.csv' AS name",
        "csv_text",
    )
    if landing.uri.startswith("file:"):
        _write_to_mounted_folder(files, Path(landing.uri.removeprefix("file:")))
    else:
        # The writer appends an LF to each file. Double a trailing CR so it is not lost as part of a CRLF line ending.
        padded_df = files.withColumn(
            "csv_text",
            F.expr(r"if(endswith(csv_text, '\r'), csv_text || '\r', csv_text)"),
        )
        padded_df.write.partitionBy("shard", "name").mode("append").text(landing.uri)


def _write_to_mounted_folder(files: DataFrame, root: Path) -> None:
    """Write files directly to a mounted file system, which is many times faster than Spark's writer.

    Each file is written to a temporary path and renamed atomically, so streaming readers never see partial files
    and task retries are idempotent.
    """

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        attempt_id = TaskContext.get().taskAttemptId()
        for batch in batches:
            for shard, name, text in zip(
                batch["shard"], batch["name"], batch["csv_text"]
            ):
                temp_path = root / str(shard) / f".{name}.{attempt_id}"
                temp_path.parent.mkdir(exist_ok=True)
                temp_path.write_bytes(text.as_buffer())
                temp_path.replace(temp_path.with_name(str(name)))
            yield batch.select(["name"])

    files.mapInArrow(write_batches, "name string").write.format("noop").mode(
        "append"
    ).save()
