"""Tests for warehouse table overwrites, repeated appends and interrupted writes."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from siftwell import Warehouse
from siftwell.plans.maintenance import compact
from siftwell.session import materialize, clone_session, get_shared_folder
from siftwell.sources.folders import Folder
from siftwell.sources.warehouse import MissingTableError
from tests.builders import make_df


def make_numbers_df(spark, *values):
    return make_df(spark, "n bigint", [(value,) for value in values])


def read_stored_values(warehouse):
    return sorted(row.n for row in warehouse.read("t", "n bigint").collect())


def test_missing_table_reads_as_empty_only_with_explicit_schema(warehouse):
    assert read_stored_values(warehouse) == []
    with pytest.raises(MissingTableError):
        warehouse.read("t")


def test_table_can_be_overwritten_with_rows_derived_from_itself(spark, warehouse):
    warehouse.append("t", make_numbers_df(spark, 1))
    warehouse.replace("t", warehouse.read("t").selectExpr("n + 1 AS n"))
    warehouse.append("t", make_numbers_df(spark, 3))
    compact(warehouse, "t")
    assert read_stored_values(warehouse) == [2, 3]
    assert (len(warehouse.parts("t")), len(warehouse.superseded("t"))) == (1, 3)


def test_append_with_same_label_does_not_duplicate_rows(spark, warehouse):
    for label, value in [("first", 1), ("second", 2), ("first", 3)]:
        warehouse.append("t", make_numbers_df(spark, value), label)
    assert read_stored_values(warehouse) == [2, 3]
    with pytest.raises(ValueError, match="label"):
        warehouse.append("t", make_numbers_df(spark, 4), "../elsewhere")


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    warehouse.replace("t", make_numbers_df(spark, 1))
    with pytest.raises(PySparkException):
        warehouse.replace(
            "t",
            spark.range(4).selectExpr("if(id = 3, raise_error('stopped'), id) AS n"),
        )
    assert read_stored_values(warehouse) == [1]
    warehouse.append("t", make_numbers_df(spark, 2))
    assert read_stored_values(warehouse) == [1, 2]


def test_writes_do_not_modify_source_directory(spark, tmp_path):
    make_numbers_df(spark, 1).write.parquet(str(tmp_path / "source" / "t.parquet"))
    source = str(tmp_path / "source")
    root = str(tmp_path / "root")
    Warehouse(spark, root, source).append("t", make_numbers_df(spark, 2))
    assert read_stored_values(Warehouse(spark, root, source)) == [1, 2]
    assert read_stored_values(Warehouse(spark, root, source, without=["t"])) == [2]
    Warehouse(spark, root, source).replace("t", make_numbers_df(spark, 3))
    assert read_stored_values(Warehouse(spark, root, source)) == [3]
    assert read_stored_values(Warehouse(spark, str(tmp_path / "other"), source)) == [1]


def test_reads_and_appends_do_not_list_previous_versions(
    spark, warehouse, tmp_path, monkeypatch
):
    warehouse.replace("t", make_numbers_df(spark, 1))
    table_dir = tmp_path / "warehouse" / "t"
    for version in range(2, 10_002):
        (table_dir / f"rows-{version}").mkdir()
        (table_dir / "_versions" / str(version)).write_bytes(
            (table_dir / "_versions" / "1").read_bytes()
        )
    Folder(spark, str(table_dir)).write_file("_latest", b"10001")

    existence_checks, original_has = [], Folder.has
    monkeypatch.delattr(Folder, "glob")
    monkeypatch.setattr(
        Folder,
        "has",
        lambda folder, name: existence_checks.append(name)
        or original_has(folder, name),
    )
    reopened_warehouse = Warehouse(spark, warehouse.root)
    reopened_warehouse.append("t", make_numbers_df(spark, 2))
    assert (
        read_stored_values(reopened_warehouse) == [1, 2] and len(existence_checks) < 10
    )


def test_interrupted_commit_preserves_previous_versions(spark, warehouse):
    warehouse.replace("t", make_numbers_df(spark, 1))
    warehouse.append("t", make_numbers_df(spark, 2))
    table_dir = Folder(spark, f"{warehouse.root}/t")
    table_dir.write_file("_latest", b"")
    table_dir.write_file("_versions/3", b'{"folders": {"all')
    assert read_stored_values(warehouse) == [1, 2]
    warehouse.append("t", make_numbers_df(spark, 3))
    assert read_stored_values(warehouse) == [1, 2, 3]


def test_small_appends_are_compacted_into_fewer_parts(spark, warehouse):
    for i in range(18):
        warehouse.append("t", make_numbers_df(spark, i), f"n{i}", notes={"last": i})
        warehouse.merge_small_parts("t", "n bigint", keep=f"n{i}")
    assert read_stored_values(warehouse) == list(range(18))
    assert len(warehouse.parts("t")) == 3 and warehouse.notes("t") == {"last": 17}


def test_cleanup_deletes_only_superseded_parts_from_same_application(spark, warehouse):
    Warehouse(spark, warehouse.root).replace("t", make_numbers_df(spark, 1))
    preexisting_parts = list(warehouse.parts("t").values())
    warehouse.replace("t", make_numbers_df(spark, 2))
    warehouse.replace("t", make_numbers_df(spark, 3))
    warehouse.append("t", make_numbers_df(spark, 4))
    assert (warehouse.free_replaced(), warehouse.free_replaced()) == (1, 0)
    assert (
        read_stored_values(warehouse) == [3, 4]
        and warehouse.superseded("t") == preexisting_parts
    )


def test_replacing_one_source_part_preserves_other_parts(spark, warehouse, tmp_path):
    warehouse.replace("t", make_numbers_df(spark, 1))
    warehouse.append("t", make_numbers_df(spark, 2))
    overlay = Warehouse(spark, str(tmp_path / "copy"), warehouse.root)
    overlay.append(
        "t",
        make_numbers_df(spark, 3),
        instead_of=overlay.parts_holding("t", lambda df: df.filter("n = 2")),
    )
    assert (read_stored_values(overlay), read_stored_values(warehouse)) == (
        [1, 3],
        [1, 2],
    )


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = materialize(make_numbers_df(spark, 1)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_cloned_session_inherits_runtime_config_and_skips_static_config(
    spark, no_broadcast
):
    reused_session = SparkSession.builder.config(
        "spark.executor.memory", "3g"
    ).getOrCreate()
    cloned_session = clone_session(reused_session, {"spark.sql.shuffle.partitions": 3})
    assert cloned_session.conf.get("spark.sql.autoBroadcastJoinThreshold") == "-1"
    assert cloned_session.conf.get("spark.sql.shuffle.partitions") == "3"
