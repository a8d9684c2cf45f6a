"""Reference export parser built on Python's csv module, used to verify the Spark reader."""

import csv
import io
from dataclasses import dataclass
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from siftwell.shop import SHOP


@dataclass
class ExportFile:
    file_id: int
    table_name: str
    header: list[str]
    records: list[list[str]]

    @property
    def declared(self) -> list[str]:
        return SHOP[self.table_name].columns

    @property
    def accepted(self) -> bool:
        return set(self.declared) <= set(self.header)

    @property
    def rows(self) -> dict[int, list[str | None]]:
        """The accepted records, keyed by 1-based record number."""
        return {
            record_number: [
                record[self.header.index(column)] or None for column in self.declared
            ]
            for record_number, record in enumerate(self.records, start=1)
            if self.accepted and len(record) == len(self.header)
        }

    @property
    def rejected_records(self) -> int:
        return len(self.records) - len(self.rows) if self.accepted else 0


def read_export(data_dir: str) -> list[ExportFile]:
    """Parse the source files for the shop's tables and return them in export order."""
    files = []
    source_files = pq.read_table(f"{data_dir}/source_files.parquet").to_pylist()
    for file in sorted(
        source_files, key=lambda file: (file["delivered_at"], file["file_id"])
    ):
        if file["table_name"] in {table.name for table in SHOP.tables}:
            buffer = io.StringIO(file["csv_text"].removeprefix("\ufeff"), newline="")
            header, *records = [record for record in csv.reader(buffer) if record] or [
                []
            ]
            column_names = [name.encode().lower().decode() for name in header]
            files.append(
                ExportFile(file["file_id"], file["table_name"], column_names, records)
            )
    return files


def write_raw_layer(files: list[ExportFile], output_dir: Path) -> str:
    """Write the raw tables expected from ingesting the files, and return the output directory."""
    for table in SHOP.tables:
        rows = [
            row
            for file in files
            if file.table_name == table.name
            for row in file.rows.values()
        ]
        columns = {
            name: pa.array([row[index] for row in rows], pa.string())
            for index, name in enumerate(table.columns)
        }
        raw_columns = (
            {"_seq": range(len(rows))}
            | columns
            | {"_loaded_at": [datetime(2025, 5, 3)] * len(rows)}
        )
        pq.write_table(pa.table(raw_columns), output_dir / f"{table.raw_name}.parquet")
    return str(output_dir)
