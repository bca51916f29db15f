"""A star schema for reporting tools: expense facts with a supplier and a product dimension."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import IntegerType, LongType, StringType, StructType

from tillbook.functions.dates import timestamp_literal
from tillbook.operators.ordered import count_before, with_running
from tillbook.operators.skew import join_per_key
from tillbook.schemas import BILLS_ITEMS, ITEM_SCHEMA, build_schema
from tillbook.sources.folders import (
    list_entries,
    exists,
    write_parquet_atomic,
    read_parquet,
)
from tillbook.sources.scratch import materialize, new_scratch_path
from tillbook.sources.tables import conform_to_schema, read_table


@dataclass(frozen=True)
class Dimension:
    """A dimension with the item columns ``texts`` as natural key and ``key`` as surrogate key."""

    name: str
    key: str
    texts: tuple[str, ...]

    @property
    def schema(self) -> StructType:
        return build_schema(
            **{self.key: LongType()}, **dict.fromkeys(self.texts, StringType())
        )

    @property
    def member(self) -> Column:
        """The natural key as a struct, for use as a null-safe join key."""
        return struct(*self.texts).alias("member")


ISSUERS = Dimension("dim_issuer", "issuer_key", ("issuer",))
PRODUCTS = Dimension("dim_product", "product_key", ("name", "unit"))
DIMENSIONS = (ISSUERS, PRODUCTS)

_FACT_TABLE = "fact_expense"
_FACT_SCHEMA = build_schema(
    StructType(
        [
            field
            for field in ITEM_SCHEMA
            if field.name not in ISSUERS.texts + PRODUCTS.texts
        ]
    ),
    batch=IntegerType(),
    issuer_key=LongType(),
    product_key=LongType(),
)


@dataclass(frozen=True)
class ExpenseMart:
    """Append-only Parquet tables under ``root``. Concurrent loads are not supported.

    Surrogate keys run from 1 to n in each dimension and never change. Natural keys are compared
    exactly, so null, the empty string and ``unknown`` are three distinct members.
    """

    spark: SparkSession
    root: str

    def load(self, items: DataFrame, batch: int) -> None:
        """Append one fact per row of ``items``, unless this ``batch`` is already loaded.

        Dimension members are written before the facts that reference them, so a failed load leaves
        at most some unreferenced members, which a retry reuses.
        """
        path = f"{self.root}/{_FACT_TABLE}/load={batch}"
        if exists(self.spark, path):
            return
        facts = items.withColumn("batch", lit(batch))
        for dimension in DIMENSIONS:
            self._add_members(dimension, items)
            lookup = self.members(dimension).select(dimension.member, dimension.key)
            facts = join_per_key(
                facts.withColumn("member", dimension.member), lookup, ["member"]
            )
            facts = facts.drop("member", *dimension.texts)
        write_parquet_atomic(conform_to_schema(facts, _FACT_SCHEMA), path)

    def members(self, dimension: Dimension) -> DataFrame:
        """Read a dimension table's surrogate and natural keys."""
        return self._read(dimension.name, dimension.schema)

    def facts(self) -> DataFrame:
        """Read the fact table, which has surrogate keys in place of issuer, name and unit."""
        return self._read(_FACT_TABLE, _FACT_SCHEMA)

    def described_facts(self) -> DataFrame:
        """Return the facts joined with their dimension attributes."""
        facts = self.facts()
        for dimension in DIMENSIONS:
            facts = join_per_key(facts, self.members(dimension), [dimension.key])
        dim_columns = [
            name for dimension in DIMENSIONS for name in dimension.schema.names
        ]
        fact_columns = ["type", "amount", "price", "total", "updated_at"]
        return facts.select(
            "batch", "bill_id", "store_id", "date", *dim_columns, *fact_columns
        )

    def _add_members(self, dimension: Dimension, items: DataFrame) -> None:
        """Append new members, assigning surrogate keys in natural key order.

        The numbering is range-partitioned across tasks.
        """
        existing = self.members(dimension)
        incoming = items.select(*dimension.texts).distinct().select(dimension.member)
        new = materialize(
            incoming.join(existing.select(dimension.member), "member", "left_anti")
        )
        if new.isEmpty():
            return
        first_key = existing.count() + 1
        ranked = with_running(
            new.select("member.*"), [], dimension.texts, earlier=count_before()
        )
        members = ranked.withColumn(dimension.key, col("earlier") + first_key)
        path = f"{self.root}/{dimension.name}/first_key={first_key}"
        write_parquet_atomic(conform_to_schema(members, dimension.schema), path)

    def _read(self, table: str, schema: StructType) -> DataFrame:
        table_path = f"{self.root}/{table}"
        partitions = [
            f"{table_path}/{entry}" for entry in list_entries(self.spark, table_path)
        ]
        return read_parquet(self.spark, schema, *partitions)


def expense_star_schema_load(
    spark: SparkSession,
    data_dir: str,
    second_batch_from: datetime = datetime(2021, 1, 1),
) -> DataFrame:
    """Load the item table into a new star schema in two batches and return denormalized facts."""
    items = read_table(spark, data_dir, BILLS_ITEMS)
    is_first_batch = col(BILLS_ITEMS.stamp_column) < timestamp_literal(
        second_batch_from
    )
    mart = ExpenseMart(spark, new_scratch_path(spark, "mart"))
    mart.load(items.filter(is_first_batch), batch=1)
    mart.load(items.filter(~is_first_batch), batch=2)
    return mart.described_facts()
