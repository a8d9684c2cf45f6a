"""Named Parquet tables with atomic writes, so an interrupted job never leaves a table partially written.

Spark's overwrite mode deletes a table before it writes the new rows, and its append mode duplicates rows when a job
is retried. So every write here goes to a new folder, and then commits a small manifest, ``_versions/<number>``, that
lists the table's current folders. ``_latest`` caches that number, so neither reads nor writes need a directory
listing, regardless of how many versions exist. Only one job may write to a table at a time.
"""

import json
import re
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import partial
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from siftwell import history
from siftwell.model import Suite
from siftwell.operators.frames import empty_frame
from siftwell.session import run_in_parallel
from siftwell.sources.folders import Folder, ScratchFolder, escape_glob_path

_REPLACEMENT_LABEL = "all"
_PARTS_PER_MERGE = 16

# Metadata to commit with appended rows, or a function that computes it from the written rows.
type Notes = Mapping | Callable[[DataFrame], Mapping] | None


class MissingTableError(LookupError):
    """A table was read before anything was written to it."""

    def __init__(self, name: str, root: str):
        super().__init__(f"there is no table {name} in {root}")


@dataclass(frozen=True)
class _TableVersion:
    """A version manifest: the table's folders by label, whether they supersede its base data, schema and metadata."""

    folders: dict[str, str] = field(default_factory=dict)
    stands_alone: bool = False
    schema: dict | None = None
    notes: dict = field(default_factory=dict)


def _create_writer(df: DataFrame) -> DataFrameWriter:
    """Create a writer using Zstandard unless the session sets a codec, as replaced data uses storage until deleted."""
    return df.write.option(
        "compression",
        df.sparkSession.conf.get("spark.sql.parquet.compression.codec", "zstd"),
    )


class Warehouse:
    """Versioned tables under ``root``. A plain ``<root>/<table>.parquet`` is treated as a table's base data.

    If ``source`` is the root of another warehouse, this one starts as a shallow clone of it, excluding the tables in
    ``without``. No data is copied: source tables are read in place, and all changes go to ``root``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        source: str | None = None,
        without: Sequence[str] = (),
    ):
        self.spark = spark
        self._root = Folder(spark, root)
        self._source = Warehouse(spark, source) if source else None
        self._without = without
        self._written: dict[str, list[ScratchFolder]] = defaultdict(list)

    @property
    def root(self) -> str:
        return self._root.uri

    def names(self) -> list[str]:
        """List the tables that have been written to this warehouse."""
        return [path.partition("/")[0] for path in self._root.glob("*/_versions")]

    def exists(self, name: str) -> bool:
        return bool(self.parts(name))

    def parts(self, name: str) -> dict[str, str]:
        """Return the table's current data folders by label, oldest first."""
        return self._contents(name)[0]

    def notes(self, name: str) -> dict:
        """Return the metadata committed to the table since it was last replaced."""
        _, version = self._newest(name)
        inherits = (
            self._source and name not in self._without and not version.stands_alone
        )
        return (self._source.notes(name) if inherits else {}) | version.notes

    def read(
        self,
        name: str,
        schema: str | StructType | None = None,
        labels: Collection[str] | None = None,
    ) -> DataFrame:
        """Read a snapshot of the table, or of the parts with the given labels. Later writes do not affect it.

        A missing table or part returns an empty DataFrame if a schema is given, and raises otherwise.
        """
        parts, stored_schema = self._contents(name)
        folders = [
            escape_glob_path(folder)
            for label, folder in parts.items()
            if labels is None or label in labels
        ]
        if not folders:
            if schema is None:
                raise MissingTableError(name, self.root)
            return empty_frame(self.spark, schema)
        schema = schema or (stored_schema and StructType.fromJson(stored_schema))
        return (self.spark.read.schema(schema) if schema else self.spark.read).parquet(
            *folders
        )

    def parts_holding(
        self, name: str, filter_rows: Callable[[DataFrame], DataFrame]
    ) -> list[str]:
        """Return the labels of the parts that contain at least one row matched by ``filter_rows``."""
        parts = self.parts(name)
        if not parts:
            return []
        df = self.read(name).selectExpr(
            "*", "split_part(_metadata.file_path, '/', -2) AS _folder"
        )
        matched_folders = {
            row[0] for row in filter_rows(df).select("_folder").distinct().collect()
        }
        label_by_folder = {
            folder.rpartition("/")[2]: label for label, folder in parts.items()
        }
        # Only the table's base Parquet folder can contain subfolders.
        return list(
            {
                label_by_folder.get(folder, _REPLACEMENT_LABEL)
                for folder in matched_folders
            }
        )

    def raw_layer(self, suite: Suite) -> dict[str, DataFrame]:
        """Read the raw tables with their actual schemas, so that missing columns can be detected."""
        return {table.name: self.read(table.raw_name) for table in suite.tables}

    def curated_layer(
        self, suite: Suite, layer: str = history.CURATED
    ) -> dict[str, DataFrame]:
        """Read the typed tables stored as ``<layer>_<table>``."""
        return {
            table.name: self.read(f"{layer}_{table.name}") for table in suite.tables
        }

    def history(self, name: str) -> DataFrame:
        """Read one of the four history tables, which are empty before the first run."""
        return self.read(name, history.SCHEMAS[name])

    def replace(
        self, name: str, df: DataFrame, notes: Mapping | None = None
    ) -> DataFrame:
        """Overwrite the table and return the written rows. ``df`` may be derived from the table itself."""
        return self._store(name, df, _REPLACEMENT_LABEL, (), notes)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite several tables in parallel, committing each independently."""
        run_in_parallel(
            self.spark, [partial(self.replace, name, df) for name, df in tables.items()]
        )

    def replace_by_split(
        self,
        df: DataFrame,
        columns: Mapping[str, Sequence[str]],
        presplit_dfs: Mapping[str, DataFrame] | None = None,
    ) -> None:
        """Overwrite several tables, each with its ``columns``, in a single write partitioned by ``target_table``.

        The partitioned write sorts the rows. ``presplit_dfs`` holds additional rows by table, which skip the sort.
        """
        staging = ScratchFolder(self.spark, self.root)
        try:
            _create_writer(df).partitionBy("target_table").parquet(staging.uri)
            for name, table_df in (presplit_dfs or {}).items():
                _create_writer(table_df).mode("append").parquet(
                    f"{staging.uri}/target_table={name}"
                )
            for name, table_columns in columns.items():
                folder, partition = self._new_folder(name), Folder(
                    self.spark, f"{staging.uri}/target_table={name}"
                )
                partition.create()
                partition.move_to(folder.uri)
                self.commit(
                    name,
                    folder,
                    StructType([df.schema[column] for column in table_columns]),
                )
        finally:
            staging.remove()

    def append(
        self,
        name: str,
        df: DataFrame,
        label: str | None = None,
        instead_of: Collection[str] = (),
        notes: Notes = None,
    ) -> DataFrame:
        """Append and return the written rows, atomically dropping parts labeled ``label`` or in ``instead_of``."""
        if label is not None and (
            label == _REPLACEMENT_LABEL or not re.fullmatch(r"[\w-]+", label)
        ):
            raise ValueError(f"{label!r} cannot be used as a label")
        return self._store(name, df, label or uuid4().hex, instead_of, notes)

    def commit(
        self,
        name: str,
        folder: ScratchFolder,
        schema: StructType,
        label: str = _REPLACEMENT_LABEL,
        instead_of: Collection[str] = (),
        notes: Mapping | None = None,
    ) -> None:
        """Commit a fully written folder in a new table version. This is the last step of every write."""
        version_number, previous = self._newest(name)
        if label == _REPLACEMENT_LABEL:
            previous = _TableVersion(stands_alone=True)
        retained = {
            part: path
            for part, path in previous.folders.items()
            if part != label and part not in instead_of
        }
        version = _TableVersion(
            retained | {label: folder.name},
            previous.stands_alone or _REPLACEMENT_LABEL in instead_of,
            previous.schema or schema.jsonValue(),
            previous.notes | dict(notes or {}),
        )
        self._root.write_file(
            f"{name}/_versions/{version_number + 1}",
            json.dumps(asdict(version)).encode() + b"\n",
        )
        self._root.write_file(f"{name}/_latest", b"%d" % (version_number + 1))

    def merge_small_parts(
        self, name: str, schema: str | StructType, keep: str | None = None
    ) -> None:
        """Compact the table in tiers to limit its part count: merge every 16 parts of a level into one of the next.

        Compacted parts lose their labels, so a job that may be retried must exclude its own label with ``keep``.
        """
        labels_by_level = defaultdict(list)
        for label in self._newest(name)[1].folders.keys() - {_REPLACEMENT_LABEL, keep}:
            labels_by_level[
                int(label.split("-")[1]) if label.startswith("merged-") else 0
            ].append(label)
        for level, labels in labels_by_level.items():
            if len(labels) >= _PARTS_PER_MERGE:
                compacted_df = self.read(name, schema, labels).hint("rebalance")
                self.append(
                    name, compacted_df, f"merged-{level + 1}-{uuid4().hex}", labels
                )

    def superseded(self, name: str) -> list[str]:
        """List the table's unreferenced folders: replaced data and leftovers from interrupted writes."""
        active_folders = set(self.parts(name).values())
        folders = [
            f"{self.root}/{folder}" for folder in self._root.glob(f"{name}/rows-*")
        ]
        return [folder for folder in folders if folder not in active_folders]

    def free_replaced(self, *names: str) -> int:
        """Delete the superseded folders this instance wrote for the given tables (default: all) and return the count.

        This invalidates DataFrames that were read before a replacement. Folders written by earlier applications are
        never deleted; ``superseded`` lists them for a retention policy.
        """
        deleted_count = 0
        for name in names or list(self._written):
            active_folders = set(self.parts(name).values())
            for folder in [
                folder
                for folder in self._written[name]
                if folder.uri not in active_folders
            ]:
                folder.remove()
                self._written[name].remove(folder)
                deleted_count += 1
        return deleted_count

    def _newest(self, name: str) -> tuple[int, _TableVersion]:
        """Return the highest version number in use and the latest fully written manifest."""
        try:
            version_number = int(self._root.read_file(f"{name}/_latest") or 0)
        except Py4JJavaError:
            # The file is being rewritten concurrently. It is only a hint, so scan from the first version.
            version_number = 0
        while self._root.has(f"{name}/_versions/{version_number + 1}"):
            version_number += 1
        for candidate in range(version_number, 0, -1):
            if (
                content := self._root.read_file(f"{name}/_versions/{candidate}")
            ).endswith(b"\n"):
                return version_number, _TableVersion(**json.loads(content))
        return version_number, _TableVersion()

    def _contents(self, name: str) -> tuple[dict[str, str], dict | None]:
        _, version = self._newest(name)
        own_parts = {
            label: f"{self.root}/{name}/{folder}"
            for label, folder in version.folders.items()
        }
        if version.stands_alone:
            return own_parts, version.schema
        if self._root.has(f"{name}.parquet"):
            return {_REPLACEMENT_LABEL: f"{self.root}/{name}.parquet"} | own_parts, None
        inherited, schema = (
            self._source._contents(name)
            if self._source and name not in self._without
            else ({}, None)
        )
        return inherited | own_parts, schema if inherited else version.schema

    def _new_folder(self, name: str) -> ScratchFolder:
        self._written[name].append(
            folder := ScratchFolder(self.spark, f"{self.root}/{name}", "rows")
        )
        return folder

    def _store(
        self,
        name: str,
        df: DataFrame,
        label: str,
        instead_of: Collection[str],
        notes: Notes,
    ) -> DataFrame:
        if instead_of and (
            inherited := self.parts(name).keys() - self._newest(name)[1].folders
        ) & set(instead_of):
            # Base data can only be dropped as a whole, so copy the inherited parts that are not being replaced.
            df = df.unionByName(self.read(name, df.schema, inherited - set(instead_of)))
            instead_of = [*instead_of, _REPLACEMENT_LABEL]
        folder = self._new_folder(name)
        _create_writer(df).parquet(folder.uri)
        stored_df = self.spark.read.schema(df.schema).parquet(
            escape_glob_path(folder.uri)
        )
        self.commit(
            name,
            folder,
            df.schema,
            label,
            instead_of,
            notes(stored_df) if callable(notes) else notes,
        )
        return stored_df
