"""Tests for CSV parsing, ingestion and export. The files are synthetic, and some are intentionally malformed."""

import csv
import io
import random
from datetime import datetime
from uuid import uuid4

import pytest
from siftwell.plans.ingest import (
    LANDED_FILES,
    REJECTED_RECORDS,
    IncompleteDeliveryError,
    export_tables,
    ingest,
)
from siftwell.queries import files
from siftwell.queries.inputs import create_landing_folder
from siftwell.shop import SHOP
from siftwell.sources.csv_files import read_delivery
from siftwell.streaming.batches import run_available_now
from siftwell.streaming.intake import ingest_stream
from tests.builders import raw_layer
from tests.comparison import assert_rows_equal, query_layer_rows, collect_rows
from tests.export_model import read_export

HEADER = "product_id,product_name,category,price\n"


@pytest.fixture
def tiny_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "97")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.fixture(params=["mounted", "hadoop"])
def any_file_system(request, spark, tmp_path):
    """Use a local path or a viewfs URI that only Hadoop can resolve as the shared checkpoint directory."""
    original_dir = spark.conf.get("spark.checkpoint.dir")
    if request.param == "hadoop":
        cluster = uuid4().hex
        spark._jsc.hadoopConfiguration().set(
            f"fs.viewfs.mounttable.{cluster}.link./shared", tmp_path.as_uri()
        )
        spark._jconf.setConfString("spark.checkpoint.dir", f"viewfs://{cluster}/shared")
    yield
    spark._jconf.setConfString("spark.checkpoint.dir", original_dir)


def test_records_match_stdlib_csv(spark, awkward_data, any_file_system):
    expected = [
        (file.file_id, record_no, file.table_name, row)
        for file in read_export(awkward_data)
        for record_no, row in file.rows.items()
    ]
    assert_rows_equal(files.scan_csv_as_text(spark, awkward_data), expected)


def test_records_are_independent_of_input_splits(spark, tmp_path, request):
    landing_dir = tmp_path / "a b+c%20[1]"
    landing_dir.mkdir()
    records = [
        f'{n},"line\r\n\n""{n}"",{"x" * 11 * n}\n",,P{n}\r\n\r\n{n},plain,home,Q{n}\nshort\n'
        for n in range(12)
    ]
    header = "\ufeff\nprice,product_name,category,product_id\n"
    (landing_dir / "products.csv").write_bytes(
        (header + "".join(records) + "\r").encode()
    )
    (landing_dir / "products_blank.csv").write_bytes(b"\r\n\n")
    (landing_dir / "products_open.csv").write_text(
        HEADER + 'P1,a,,1\nP2,b,,"2' + "\nP3,c,,3" * 40
    )
    unsplit_rows = collect_rows(read_delivery(spark, str(landing_dir), SHOP).records)
    assert len(unsplit_rows) == 38 + 43
    request.getfixturevalue("tiny_splits")
    assert_rows_equal(
        read_delivery(spark, str(landing_dir), SHOP).records, unsplit_rows
    )


@pytest.mark.parametrize("split", [False, True])
def test_random_quoting_matches_stdlib_csv(spark, tmp_path, request, split):
    if split:
        request.getfixturevalue("tiny_splits")
    rng = random.Random(11)

    def generate_field():
        text = "".join(
            rng.choices(["a", "é", '"', '"', ",", "\n", "\r\n"], k=rng.randint(0, 6))
        )
        return rng.choice(
            ['"' + text.replace('"', '""') + '"'] * 3 + ['27" wide', 'a""', "", "plain"]
        )

    lines = [
        ",".join(generate_field() for _ in range(rng.choice([0, 3, 4, 4, 4])))
        for _ in range(150)
    ]
    text = "".join(
        line + rng.choice(["\n", "\r\n"])
        for line in ["product_id,product_name,category,price", *lines]
    )
    (tmp_path / "products.csv").write_bytes(text.encode())

    records = enumerate(filter(None, csv.reader(io.StringIO(text, newline=""))))
    expected = [
        (n, [value or None for value in row] if n and len(row) == 4 else None)
        for n, row in records
    ]
    actual_df = read_delivery(spark, str(tmp_path), SHOP).records
    assert_rows_equal(actual_df.select("record_no", "fields"), expected)


def test_ingest_preserves_source_order_and_is_idempotent(
    spark, warehouse, awkward_data, landed_export
):
    landing_dir = create_landing_folder(spark, awkward_data)
    for _ in range(2):
        ingest(warehouse, SHOP, landing_dir, datetime(2025, 5, 3))
    for table in SHOP.tables:
        raw_rows = sorted(
            collect_rows(warehouse.read(table.raw_name, table.raw_schema)),
            key=lambda row: row[0],
        )
        expected = query_layer_rows(
            landed_export,
            f"SELECT * EXCLUDE (_seq) FROM {table.raw_name} ORDER BY _seq",
        )
        assert [row[1:] for row in raw_rows] == expected
        assert len({row[0] for row in raw_rows}) == len(raw_rows)


def test_sequence_numbers_follow_file_order_when_file_list_is_distributed(
    warehouse, tmp_path, no_broadcast
):
    for file_no in range(10, 30):
        (tmp_path / f"products_{file_no}.csv").write_text(
            HEADER + f"{file_no}a,a,home,1\n{file_no}b,a,home,1"
        )
    ingest(warehouse, SHOP, str(tmp_path))
    keys = [f"{file_no}{letter}" for file_no in range(10, 30) for letter in "ab"]
    assert_rows_equal(
        warehouse.read("raw_products").select("_seq", "product_id"),
        list(enumerate(keys, start=1)),
    )


def test_rejected_files_and_records_are_stored_with_reasons(warehouse, tmp_path):
    products_dir = tmp_path / "landing" / "products"
    products_dir.mkdir(parents=True)
    (products_dir / "a.csv").write_text(
        HEADER + 'P1,Kettle,home,1\nP2,short\nP3,x,home,"1\nP6,y,home,1\n'
    )
    (products_dir / "b.csv").write_text("product_id,price\nP4,1\n")
    (products_dir.parent / "refunds.csv").write_text(
        "product_id,product_name,category,price\nP5,x,home,1\n"
    )
    ingest(warehouse, SHOP, str(products_dir.parent))
    header_error = "header lacks product_name, category"
    assert_rows_equal(
        warehouse.read(REJECTED_RECORDS).select("record_no", "reason", "rejected_text"),
        [
            (2, "2 fields instead of 4", "P2,short"),
            (3, "unclosed quote", 'P3,x,home,"1'),
            (3, "after an unclosed quote", "P6,y,home,1"),
            (0, header_error, "product_id,price"),
            (1, header_error, "P4,1"),
        ],
    )
    files_df = warehouse.read(LANDED_FILES).select(
        "accepted", "reason", "rejected_records"
    )
    assert_rows_equal(files_df, [(True, None, 2), (False, header_error, 0)])
    assert_rows_equal(
        warehouse.read("raw_products").select("product_id", "_record_no"), [("P1", 1)]
    )
    assert warehouse.read("raw_customers").isEmpty()


@pytest.mark.parametrize("as_stream", [False, True])
def test_ingest_tracks_every_input_file(warehouse, tmp_path, tiny_splits, as_stream):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    file_contents = {
        "products_[1].csv": HEADER + "bracket,a,home,1\n" * 20,
        "products_1.csv": HEADER + "plain,a,home,1\n" * 30,
        "products_c é.CSV": HEADER + "upper,a,home,1\r\n",
        "products_cr.csv": "\ufeffprice,category,product_name,product_id\n1,home,a,P1\r",
        "products_empty é+.csv": "",
    }
    for name, text in file_contents.items():
        (landing_dir / name).write_bytes(text.encode())
    if as_stream:
        run_available_now(ingest_stream(warehouse, SHOP, str(landing_dir)))
    else:
        ingest(warehouse, SHOP, str(landing_dir))

    counts_df = warehouse.read("raw_products").groupBy("product_id").count()
    assert_rows_equal(
        counts_df, [("bracket", 20), ("plain", 30), ("upper", 1), ("P1\r", 1)]
    )
    files_df = warehouse.read(LANDED_FILES).selectExpr(
        "substring_index(source_file, '/', -1)", "reason"
    )
    assert_rows_equal(
        files_df,
        [
            (name, None if text else "empty file")
            for name, text in file_contents.items()
        ],
    )


def test_single_line_records_are_read_without_shuffle(spark, tmp_path, tiny_splits):
    (tmp_path / "products.csv").write_text(HEADER + 'P1,"a,b",home,1\n' * 50)
    plan = (
        read_delivery(spark, str(tmp_path), SHOP)
        .records._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "Exchange hashpartitioning" not in plan and "Sort" not in plan


def test_strict_ingest_writes_nothing_when_delivery_is_incomplete(warehouse, tmp_path):
    for table in SHOP.tables:
        (tmp_path / f"{table.name}.csv").write_text(
            ",".join(table.columns) + "\nP1,a,home,1"
        )
    ingest(warehouse, SHOP, str(tmp_path), strict=True)
    (tmp_path / "products.csv").write_text(HEADER)
    (tmp_path / "customers.csv").write_text("")
    (tmp_path / "transactions.csv").write_text("transaction_id\nT1")
    with pytest.raises(IncompleteDeliveryError, match="for customers, transactions$"):
        ingest(warehouse, SHOP, str(tmp_path), strict=True)
    assert warehouse.read("raw_products").count() == 1


def test_ingest_summary_counts_files_and_records(spark, awkward_data, any_file_system):
    expected = []
    for table in SHOP.tables:
        table_files = [
            file for file in read_export(awkward_data) if file.table_name == table.name
        ]
        rejected_files = sum(not f.accepted for f in table_files)
        rejected_records = sum(f.rejected_records for f in table_files)
        expected.append(
            (
                table.name,
                len(table_files),
                rejected_files,
                rejected_records,
                sum(len(f.rows) for f in table_files),
            )
        )
    assert_rows_equal(files.ingest_csv_to_raw(spark, awkward_data), expected)


def test_schema_drift_lists_missing_extra_and_reordered_columns(spark, awkward_data):
    expected = []
    for file in read_export(awkward_data):
        if file.header != file.declared:
            indices = [
                file.header.index(column)
                for column in file.declared
                if column in file.header
            ]
            missing = [column for column in file.declared if column not in file.header]
            extra = [name for name in file.header if name not in file.declared]
            expected.append(
                (
                    file.file_id,
                    file.table_name,
                    missing,
                    extra,
                    indices != sorted(indices),
                    file.accepted,
                )
            )
    assert_rows_equal(files.csv_schema_drift(spark, awkward_data), expected)


def test_csv_export_round_trips_without_data_loss(spark, awkward_data):
    expected = [
        (
            table.name,
            row[0],
            [None if value in (None, "") else str(value) for value in row],
        )
        for table in SHOP.tables
        for row in query_layer_rows(awkward_data, f"FROM {table.curated_name}")
    ]
    assert_rows_equal(files.export_csv(spark, awkward_data), expected)
