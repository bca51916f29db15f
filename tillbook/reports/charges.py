"""Allocation of a bill's tax, service, transport and discount to its items, exact to the cent."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    col,
    get,
    greatest,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from tillbook.functions.money import cents, integer_divide
from tillbook.operators.bills import is_eligible
from tillbook.operators.items import line_fields, line_total, with_item_lines
from tillbook.operators.parsing import with_pushdown_barrier
from tillbook.schemas import BILLS
from tillbook.sources.tables import read_table, repartition_for_parallelism

# Wide enough for any amount in cents; the product of two amounts can overflow 64 bits.
_WIDE_INTEGER = "decimal(19, 0)"


def allocate_charges(bills: DataFrame) -> DataFrame:
    """Return one row per item of each eligible bill, with its share of the net charges in cents.

    Charges are prorated by positive item totals, or split equally if there are none. Leftover
    cents are assigned by the largest remainder method, with ties going to earlier lines, so the
    shares sum exactly. The calculation uses arrays within each bill's row to avoid a shuffle.
    """
    gross_charges = (
        cents("service_price") + cents("transport_price") + cents("vat_price")
    )
    net_charge = col("charge")
    weight_sum = col("weight_sum")

    def build_allocation(weight: Column, position: Column) -> Column:
        weighted_charge = F.abs(net_charge).cast(_WIDE_INTEGER) * weight
        return struct(
            (-(weighted_charge % weight_sum)).alias("priority"),
            position.alias("position"),
            integer_divide(weighted_charge, weight_sum).alias("whole_cents"),
        )

    derived_columns = {
        "charge": when(col("total_only"), 0).otherwise(
            gross_charges - cents("discount_price")
        ),
        "totals": transform("lines", lambda line: cents(line_total(line))),
        "least_weight": when(array_max("totals") > 0, 0).otherwise(1),
        "weights": transform("totals", lambda total: greatest(total, "least_weight")),
        "weight_sum": _array_sum("weights"),
        "claims": sort_array(transform("weights", build_allocation)),
        "leftover": F.abs(net_charge) - _array_sum("claims.whole_cents"),
    }
    allocated = with_item_lines(bills.filter(is_eligible()))
    for name, expr in derived_columns.items():
        allocated = with_pushdown_barrier(allocated, name, expr)

    position = col("claim.position")
    fields = line_fields(get("lines", position))
    share = col("claim.whole_cents") + (col("turn") < col("leftover")).cast("long")
    return allocated.select("*", posexplode("claims").alias("turn", "claim")).select(
        col("id").alias("bill_id"),
        (position + 1).alias("line_no"),
        fields["name"].alias("name"),
        fields["type"].alias("type"),
        get("totals", position).alias("total_cents"),
        when(net_charge < 0, -share).otherwise(share).alias("charge_cents"),
    )


def _array_sum(column: str) -> Column:
    return aggregate(column, lit(0).cast("long"), lambda acc, value: acc + value)


def bill_charges_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each bill's charges to its items, for calculating full item costs."""
    return allocate_charges(
        repartition_for_parallelism(read_table(spark, data_dir, BILLS))
    )
