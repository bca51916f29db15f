"""Tests for Parquet I/O, scratch storage and keyed tables."""

from dataclasses import replace
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import assert_true, col, raise_error
from pyspark.sql.types import StructType

from tests.rows import (
    LEGACY_BILL_SCHEMA,
    bill,
    make_df,
    to_sorted_tuples,
    write_parquet_file,
)
from tillbook.schemas import BILL_SCHEMA, BILLS, LANDED_BILL_SCHEMA
from tillbook.sources.folders import (
    list_entries,
    write_parquet_atomic,
    write_parquet_if_absent,
)
from tillbook.sources.keyed_table import KeyedTable
from tillbook.sources.scratch import materialize, new_scratch_path
from tillbook.sources.tables import read_landed, read_table, repartition_for_parallelism

KEY_VALUE_SCHEMA = "key int, value string"
INITIAL_ROWS = [(1, "a"), (1, "a"), (2, "b"), (3, None)]


def get_parquet_mtimes(folder) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*.parquet")}


def test_failed_write_leaves_no_output(spark, tmp_path):
    failing_df = spark.range(0, 40, 1, 4).filter(assert_true(col("id") != 35).isNull())
    with pytest.raises(SparkRuntimeException):
        write_parquet_atomic(failing_df, f"{tmp_path}/out")
    assert list_entries(spark, str(tmp_path)) == []
    assert write_parquet_atomic(spark.range(3), f"{tmp_path}/out").count() == 3


def test_existing_output_is_not_overwritten(spark, tmp_path):
    write_parquet_atomic(spark.range(3), f"{tmp_path}/out")
    with pytest.raises(FileExistsError):
        write_parquet_atomic(spark.range(5), f"{tmp_path}/out")
    assert write_parquet_if_absent(spark.range(5), f"{tmp_path}/out").count() == 3


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=cluster_context), "step")


def test_read_landed_handles_schema_drift(spark, tmp_path):
    schema_without_issuer = StructType(
        [field for field in LANDED_BILL_SCHEMA if field.name != "issuer"]
    )
    schema_with_note = StructType(list(LANDED_BILL_SCHEMA)).add("note", "string")
    write_parquet_file(
        tmp_path / "run=1" / "a.parquet", schema_without_issuer, [bill(1)]
    )
    write_parquet_file(
        tmp_path / "run=2" / "a.parquet", schema_with_note, [bill(2, note="new")]
    )
    landed = read_landed(spark, str(tmp_path))
    assert landed.columns == LANDED_BILL_SCHEMA.names
    assert to_sorted_tuples(landed, "id", "issuer") == [(1, None), (2, "Market")]


def test_read_landed_upcasts_legacy_schema_losslessly(spark, tmp_path):
    midnight = datetime(2020, 3, 4)
    row = {"id": 1, "total_price": 44473.56, "extracted_timestamp": midnight.date()}
    landed = read_landed(
        spark, write_parquet_file(tmp_path / "a.parquet", LEGACY_BILL_SCHEMA, [row]), ""
    )
    columns = ("issuer", "total_price", "extract_timestamp")
    assert to_sorted_tuples(landed, *columns) == [("", 44473.55859375, midnight)]


def test_read_landed_rejects_source_schema(spark, tmp_path):
    with pytest.raises(ValueError, match="no landed bills"):
        read_landed(
            spark, write_parquet_file(tmp_path / "a.parquet", BILL_SCHEMA, [bill(1)])
        )


def test_repartitions_only_large_scans_with_few_partitions(
    spark, small_dir, large_dir, tmp_path
):
    if spark.sparkContext.defaultParallelism < 4:
        pytest.skip("spreading does not pay on so few cores")
    small_df, single_file_df = (
        read_table(spark, data_dir, BILLS) for data_dir in (small_dir, large_dir)
    )
    assert repartition_for_parallelism(small_df) is small_df
    multi_file_df = write_parquet_atomic(
        repartition_for_parallelism(single_file_df), f"{tmp_path}/bills"
    )
    assert len(multi_file_df.inputFiles()) >= 4
    assert multi_file_df.count() == single_file_df.count()
    assert repartition_for_parallelism(multi_file_df) is multi_file_df


@pytest.fixture
def table(spark, tmp_path) -> KeyedTable:
    initial_df = make_df(spark, KEY_VALUE_SCHEMA, INITIAL_ROWS)
    path = f"{tmp_path}/table"
    table = KeyedTable(
        spark, path, initial_df.schema, ["key"], part="key DIV 2", max_layers=3
    )
    table.overwrite(initial_df)
    return table


def test_replace_upserts_and_deletes_by_key(spark, table):
    updates_df = make_df(spark, KEY_VALUE_SCHEMA, [(2, "x"), (2, "y"), (4, "z")])
    table.replace(
        updates_df, "first", clear=make_df(spark, "key int", [(2,), (3,), (9,)])
    )
    assert to_sorted_tuples(table.read()) == [
        (1, "a"),
        (1, "a"),
        (2, "x"),
        (2, "y"),
        (4, "z"),
    ]
    filter_df = make_df(spark, "value string", [("b",), ("x",), ("x",)])
    assert to_sorted_tuples(table.read(matching=filter_df)) == [(2, "x")]


def test_lists_keys_table_matches_default_table(spark, table):
    key_list_table = replace(table, path=f"{table.path}-listed", lists_keys=True)
    key_list_table.overwrite(table.read())
    for change_id, keys in enumerate([(1, 1, 2, None), (), (None, 1, 4), (0, 1)]):
        updates_df = make_df(
            spark, KEY_VALUE_SCHEMA, [(key, str(change_id)) for key in keys]
        )
        delete_keys = make_df(
            spark, "key int", [(key,) for key in (*keys, change_id + 1)]
        )
        for target in (table, key_list_table):
            target.replace(updates_df, change_id, delete_keys)
        assert to_sorted_tuples(key_list_table.read()) == to_sorted_tuples(table.read())
    with pytest.raises(ValueError, match="all of its keys"):
        key_list_table.replace(updates_df, "unlisted")


def test_replace_is_idempotent_after_compaction(spark, table):
    for change_id, value in enumerate("xyz"):
        table.replace(make_df(spark, KEY_VALUE_SCHEMA, [(1, value)]), change_id)
    superseded = [Path(path).name.split("-")[-1] for path in table.superseded_folders()]
    assert superseded == ["part=0", "0", "1", "2"]
    assert to_sorted_tuples(
        table.replace(make_df(spark, KEY_VALUE_SCHEMA, [(1, "again")]), 0)
    ) == [(1, "x")]
    assert to_sorted_tuples(table.read()) == [(1, "z"), (2, "b"), (3, None)]


def test_small_changes_rewrite_only_affected_partitions(spark, table):
    table.overwrite(make_df(spark, KEY_VALUE_SCHEMA, [(key, "a") for key in range(13)]))
    original_files = set(table.read().inputFiles())
    for change_id, value in enumerate("xyz"):
        table.replace(make_df(spark, KEY_VALUE_SCHEMA, [(1, value)]), change_id)
    rewritten_files = original_files ^ set(table.read().inputFiles())
    assert {Path(file).parent.name for file in rewritten_files} == {"part=0"}
    assert to_sorted_tuples(table.read(matching=make_df(spark, "key int", [(1,)]))) == [
        (1, "z")
    ]


def test_read_joins_only_changed_partitions_and_prunes_scans(spark, table, configure):
    configure({"spark.sql.maxMetadataStringLength": "9999"})
    updates_df = make_df(spark, KEY_VALUE_SCHEMA, [(1, "x")])
    table.replace(updates_df, "first")
    plan = table.read()._jdf.queryExecution().executedPlan().toString()
    scan_plan, _, join_plan = plan.partition("Join")
    assert (
        "part=1" in scan_plan
        and "Exchange" not in scan_plan
        and "part=1" not in join_plan
    )
    assert all("part=0" in file for file in table.read(near=updates_df).inputFiles())


def test_replace_preserves_existing_files_and_read_snapshots(spark, table):
    table.compact()
    original_mtimes = get_parquet_mtimes(table.path)
    snapshot_df = table.read()
    table.replace(make_df(spark, KEY_VALUE_SCHEMA, [(1, "x")]), "first")
    assert original_mtimes.items() <= get_parquet_mtimes(table.path).items()
    assert to_sorted_tuples(snapshot_df) == INITIAL_ROWS


def test_failed_replace_leaves_table_unchanged(spark, table):
    failing_df = table.read().withColumn("value", raise_error("made up").cast("string"))
    with pytest.raises(SparkRuntimeException):
        table.replace(failing_df, "first", clear=table.read())
    assert not table.has_change("first")
    assert to_sorted_tuples(table.read()) == INITIAL_ROWS
