"""Test the command-line interface."""

from datetime import date

import pytest

from tests.commands import run
from tests.rows import (
    ITEM_ROW_SCHEMA,
    at,
    bill,
    make_df,
    item,
    to_sorted_tuples,
    write_parquet_file,
    write_tables,
)
from tillbook.plans.item_upkeep import item_table
from tillbook.plans.outcome_upkeep import outcome_table
from tillbook.schemas import BILL_SCHEMA, BILLS_ITEMS, LANDED_BILL_SCHEMA
from tillbook.sources.locations import open_warehouse
from tillbook.streaming.items import ItemStream


def test_run_writes_or_prints_job_result(spark, tmp_path, capsys):
    data_dir = write_tables(tmp_path / "data", bills=[bill(1, date="1-6-2564")])
    run("run", "bill_dates_clean", data=data_dir, output=tmp_path / "out")
    assert to_sorted_tuples(spark.read.parquet(f"{tmp_path}/out"), "date_text") == [
        ("1-6-2021",)
    ]
    run("run", "bill_dates_clean", data=data_dir)
    assert "2021-06-01" in capsys.readouterr().out


def test_set_option_overrides_job_parameters(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", bills=[bill(1)])
    run(
        "run",
        "stream_spend_limit_alerts",
        data=data_dir,
        output=tmp_path / "out",
        set="limit=9.5",
    )
    assert to_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/out"), "bill_id", "spend"
    ) == [(1, 10.0)]
    with pytest.raises(SystemExit, match="this job has limit"):
        run("run", "stream_spend_limit_alerts", data=data_dir, set="ceiling=9.5")


def test_upsert_and_purge_update_same_item_table(spark, tmp_path):
    initial_path = write_parquet_file(
        tmp_path / "loaded.parquet", ITEM_ROW_SCHEMA, map(item, [1, 2, 3])
    )
    landed_path = write_parquet_file(
        tmp_path / "landed.parquet", LANDED_BILL_SCHEMA, [bill(1)]
    )
    export_path = write_parquet_file(
        tmp_path / "bills.parquet", BILL_SCHEMA, [bill(2, deleted_at=at(9))]
    )
    table_options = {"table": f"{tmp_path}/items", "initial": initial_path}
    run("upsert", **table_options, landed=landed_path)
    run(
        "purge",
        **table_options,
        application=export_path,
        corrections=tmp_path / "corrections",
    )
    items_df = item_table(spark, table_options["table"]).read()
    assert to_sorted_tuples(items_df, "bill_id", "updated_at") == [
        (1, at(2)),
        (3, at(1)),
    ]


def test_merge_populates_and_syncs_new_outcome_table(spark, tmp_path):
    initial_path = write_parquet_file(
        tmp_path / "loaded.parquet", ITEM_ROW_SCHEMA, [item(1, total=7.0), item(2)]
    )
    landed_path = write_parquet_file(
        tmp_path / "landed.parquet", LANDED_BILL_SCHEMA, [bill(1)]
    )
    run(
        "merge",
        table=tmp_path / "items",
        initial=initial_path,
        outcome=tmp_path / "days",
        landed=landed_path,
    )
    assert to_sorted_tuples(
        outcome_table(spark, f"{tmp_path}/days").read(), "total"
    ) == [(20.0,)]


def test_catalog_warehouse_applies_writer_options_and_partitioning(spark):
    spark.sql("CREATE NAMESPACE partitioned")
    uri = "catalog:partitioned:parquet?compression=gzip&partition_by=type,absent"
    warehouse = open_warehouse(spark, uri, connections=1)
    rows = [item(day, transform_timestamp=at(day)) for day in (1, 2)]
    for row in [*rows, *rows]:
        warehouse.append(BILLS_ITEMS, make_df(spark, ITEM_ROW_SCHEMA, [row]), "load")
    items_df = warehouse.read(BILLS_ITEMS)
    assert to_sorted_tuples(items_df) == to_sorted_tuples(
        make_df(spark, ITEM_ROW_SCHEMA, rows)
    )
    assert all(
        "/type=inventory/" in file and ".gz." in file for file in items_df.inputFiles()
    )


def test_backfill_respects_date_range(spark, tmp_path):
    export_path = write_parquet_file(
        tmp_path / "bills.parquet", BILL_SCHEMA, [bill(1), bill(2, date="2-6-2021")]
    )
    date_range = {"first_day": "2021-05-01", "last_day": "2021-06-01"}
    run("backfill", table=tmp_path / "outcome", application=export_path, **date_range)
    assert to_sorted_tuples(
        outcome_table(spark, f"{tmp_path}/outcome").read(), "total"
    ) == [(10.0,)]


def test_stream_reads_from_etl_landing_directory(spark, tmp_path):
    export_path = write_parquet_file(tmp_path / "bills.parquet", BILL_SCHEMA, [bill(1)])
    run(
        "expense-etl",
        application=export_path,
        warehouse=tmp_path,
        lake=tmp_path,
        stop_after="extract",
    )
    run("stream", "items", inbox=tmp_path / "extracted", path=tmp_path / "stream")
    assert to_sorted_tuples(
        ItemStream(spark, f"{tmp_path}/stream").result(), "name"
    ) == [("rice",)]


def test_reads_credentials_from_environment(spark, monkeypatch):
    # The JDBC URL and credentials are dummy test values.
    monkeypatch.setenv("TILLBOOK_WAREHOUSE_USER", "someone")
    monkeypatch.setenv("TILLBOOK_WAREHOUSE_PASSWORD", "made-up")
    database = open_warehouse(spark, "jdbc:postgresql://db.invalid/books", 2).database
    assert database.properties == {"user": "someone", "password": "made-up"}
    with pytest.raises(ValueError, match="unsupported database"):
        open_warehouse(spark, "jdbc:other://db.invalid/books", 2)
