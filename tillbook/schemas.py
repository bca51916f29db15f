"""Schema definitions for the tables that the jobs read and write.

All timestamps are UTC values stored without a time zone, so results do not depend on the
session or system time zone.
"""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The expense columns of the outcome table, in order. "invesment" (sic) is the actual column name.
EXPENSE_TYPES = (
    "inventory",
    "material",
    "invesment",
    "equipment",
    "operation",
    "rent",
    "employee",
    "utilities",
    "personal",
    "none",
)


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by nullable ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


BILL_SCHEMA = build_schema(
    id=LongType(),
    store_id=LongType(),
    bill_path=StringType(),
    type=LongType(),
    date=StringType(),
    issuer=StringType(),
    items=StringType(),
    price=DoubleType(),
    discount_price=DoubleType(),
    service_price=DoubleType(),
    transport_price=DoubleType(),
    vat_price=DoubleType(),
    total_price=DoubleType(),
    is_analyzed=LongType(),
    created_at=TimestampNTZType(),
    updated_at=TimestampNTZType(),
    deleted_at=TimestampNTZType(),
)

LANDED_BILL_SCHEMA = build_schema(BILL_SCHEMA, extract_timestamp=TimestampNTZType())


def _build_item_schema(date_type: DataType) -> StructType:
    return build_schema(
        bill_id=LongType(),
        store_id=LongType(),
        date=date_type,
        issuer=StringType(),
        name=StringType(),
        amount=DoubleType(),
        unit=StringType(),
        price=DoubleType(),
        total=DoubleType(),
        type=StringType(),
        updated_at=TimestampNTZType(),
    )


ITEM_SCHEMA = _build_item_schema(DateType())

LANDED_ITEM_SCHEMA = build_schema(ITEM_SCHEMA, extract_timestamp=TimestampNTZType())

OUTCOME_SCHEMA = build_schema(
    store_id=LongType(),
    date=DateType(),
    **dict.fromkeys(EXPENSE_TYPES, DoubleType()),
    total=DoubleType(),
)


@dataclass(frozen=True)
class Table:
    """The name and schema of a stored table."""

    name: str
    schema: StructType


@dataclass(frozen=True)
class WarehouseTable(Table):
    """A warehouse table that each load appends to.

    ``split_column`` is the integer column used to partition parallel database reads, and
    ``stamp_column`` holds the timestamp of the run that produced the row.
    """

    split_column: str
    stamp_column: str


BILLS = Table("bills", BILL_SCHEMA)
BILLS_EXTRACTED = Table("bills_extracted", LANDED_BILL_SCHEMA)
EXTRA_LABELS = Table(
    "extra_labels", build_schema(label=StringType(), type=StringType())
)
MONTH_NAMES = Table(
    "month_names", build_schema(month_name=StringType(), month_number=IntegerType())
)

BILLS_ITEMS = WarehouseTable(
    "bills_items",
    build_schema(LANDED_ITEM_SCHEMA, transform_timestamp=TimestampNTZType()),
    split_column="bill_id",
    stamp_column="transform_timestamp",
)

OUTCOME_DAILY = WarehouseTable(
    "outcome_daily",
    build_schema(OUTCOME_SCHEMA, process_timestamp=TimestampNTZType()),
    split_column="store_id",
    stamp_column="process_timestamp",
)

RECORD_ITEMS = WarehouseTable(
    "record_items",
    build_schema(
        _build_item_schema(StringType()),
        extracted_timestamp=TimestampNTZType(),
        transform_timestamp=TimestampNTZType(),
    ),
    split_column="bill_id",
    stamp_column="transform_timestamp",
)
