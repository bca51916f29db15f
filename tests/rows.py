"""Helpers for building small test tables. All bills, names and amounts are synthetic."""

import json
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    DateType,
    DoubleType,
    FloatType,
    StructType,
    TimestampNTZType,
)

from tillbook.schemas import (
    BILL_SCHEMA,
    BILLS,
    BILLS_EXTRACTED,
    BILLS_ITEMS,
    EXTRA_LABELS,
    MONTH_NAMES,
    Table,
    build_schema,
)
from tillbook.sources.tables import LEGACY_LANDING_TABLE

ITEM_ROW_SCHEMA = BILLS_ITEMS.schema

_LEGACY_TYPES = {DoubleType(): FloatType(), TimestampNTZType(): DateType()}

LEGACY_BILL_SCHEMA = build_schema(
    **{
        field.name: _LEGACY_TYPES.get(field.dataType, field.dataType)
        for field in BILL_SCHEMA
        if field.name != "issuer"
    },
    extracted_timestamp=DateType(),
)


def at(day: float) -> datetime:
    """Convert a fractional day offset to a timestamp, where 1 is 2021-06-01 00:00."""
    return datetime(2021, 5, 31) + timedelta(days=day)


def make_items_json(**totals: float) -> str:
    """Build a JSON array of items with the given names and totals."""
    return json.dumps(
        [{"name": name, "total": total} for name, total in totals.items()]
    )


def bill(id: int, **values) -> dict:
    """Build a valid bill eligible for extraction; ``values`` override the defaults."""
    return {
        "id": id,
        "store_id": 1,
        "bill_path": f"{id}.jpg",
        "date": "1-6-2021",
        "issuer": "Market",
        "items": make_items_json(rice=10),
        "price": 10.0,
        "total_price": 10.0,
        "is_analyzed": 1,
        "created_at": at(1),
        "updated_at": at(2),
        "extract_timestamp": at(3),
        **values,
    }


def item(bill_id: int, **values) -> dict:
    """Build a loaded line item that counts as spend; ``values`` override the defaults."""
    return {
        "bill_id": bill_id,
        "store_id": 1,
        "date": date(2021, 6, 1),
        "issuer": "Market",
        "name": "rice",
        "amount": 1.0,
        "unit": "kg",
        "price": 10.0,
        "total": 10.0,
        "type": "inventory",
        "updated_at": at(1),
        "extract_timestamp": at(1.5),
        "transform_timestamp": at(1.5),
        **values,
    }


def _to_arrow_table(schema: StructType, rows: Iterable[dict | tuple]) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Build a DataFrame from ``rows``, filling missing columns with null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def evaluate(
    spark: SparkSession, expression: Column, values: Iterable, data_type="string"
) -> dict:
    """Evaluate an expression over column ``value``, mapping each of ``values`` to its result."""
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return dict(df.select("value", expression).collect())


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = map(tuple, df.select(*columns or df.columns).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def write_parquet_file(path: Path, schema: StructType, rows: Iterable[dict]) -> str:
    """Write one Parquet file, creating parent directories as needed."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(schema, rows), path)
    return str(path)


def write_tables(folder: Path, **rows_by_table: list[dict]) -> str:
    """Write rows by table name to a data directory; unspecified tables are written empty."""
    legacy = Table(LEGACY_LANDING_TABLE, LEGACY_BILL_SCHEMA)
    for table in (
        BILLS,
        BILLS_EXTRACTED,
        legacy,
        BILLS_ITEMS,
        EXTRA_LABELS,
        MONTH_NAMES,
    ):
        write_parquet_file(
            folder / f"{table.name}.parquet",
            table.schema,
            rows_by_table.get(table.name, []),
        )
    return str(folder)
