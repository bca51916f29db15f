"""Export of bills as a double-entry journal in monthly CSV files for store bookkeepers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    date_format,
    format_string,
    inline,
    lit,
    struct,
    transform,
    when,
)
from pyspark.sql.types import DateType, DoubleType, LongType, StringType

from tillbook.functions.money import to_money, zero_if_null
from tillbook.operators.bills import is_eligible
from tillbook.operators.items import (
    DEFAULT_RULES,
    ItemRules,
    line_fields,
    with_calendar_date,
    with_item_lines,
)
from tillbook.operators.parsing import with_pushdown_barrier
from tillbook.schemas import BILLS, MONTH_NAMES, build_schema
from tillbook.sources.folders import drafting
from tillbook.sources.rule_tables import read_item_rules
from tillbook.sources.scratch import new_scratch_path
from tillbook.sources.tables import (
    read_table,
    repartition_for_parallelism,
    get_table_path,
)

POSTING_SCHEMA = build_schema(
    bill_id=LongType(),
    account=StringType(),
    store_id=LongType(),
    date=DateType(),
    issuer=StringType(),
    amount=DoubleType(),
)

UNDATED_PARTITION = "undated"

# Spreadsheet-compatible CSV, with quotes escaped by doubling. Spark's defaults would escape with
# backslashes, trim surrounding whitespace and rewrite line breaks inside values.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def build_journal_postings(
    bills: DataFrame, rules: ItemRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per eligible bill and account with a non-zero amount; debits are positive.

    The accounts are the expense types of the items, ``service``, ``transport``, ``vat``,
    ``discount`` and ``paid``. Any imbalance is posted to ``difference``. Total-only bills have no
    separate charge postings, as the total includes them. Bills without a parseable date are kept.
    Each bill is balanced within its own row to avoid a shuffle.
    """

    def build_item_posting(line: Column) -> Column:
        fields = line_fields(line, rules.expense_labels)
        return struct(fields["type"].alias("account"), fields["total"].alias("amount"))

    def build_expense_posting(account: Column) -> Column:
        account_postings = F.filter(
            "itemised", lambda posting: posting["account"] == account
        )
        return _build_posting(account, _sum_postings(account_postings))

    def get_charge(column: str) -> Column:
        return when(col("total_only"), 0).otherwise(zero_if_null(column))

    header_amounts = {
        "service": get_charge("service_price"),
        "transport": get_charge("transport_price"),
        "vat": get_charge("vat_price"),
        "discount": -get_charge("discount_price"),
        "paid": -zero_if_null("total_price"),
    }
    entry = concat(
        transform(array_distinct("itemised.account"), build_expense_posting),
        array(
            *[
                _build_posting(lit(account), amount)
                for account, amount in header_amounts.items()
            ]
        ),
    )
    balanced_entry = array_append(
        "entry", _build_posting(lit("difference"), -_sum_postings("entry"))
    )

    bills_with_dates = with_calendar_date(bills.filter(is_eligible()), rules)
    parsed_bills = with_item_lines(bills_with_dates, rules.on_malformed)
    parsed_bills = with_pushdown_barrier(
        parsed_bills, "itemised", transform("lines", build_item_posting)
    )
    postings = with_pushdown_barrier(parsed_bills, "entry", entry).select(
        col("id").alias("bill_id"),
        zero_if_null("store_id").alias("store_id"),
        "date",
        coalesce("issuer", lit("")).alias("issuer"),
        inline(balanced_entry),
    )
    return postings.filter("amount != 0").select(*POSTING_SCHEMA.names)


def _build_posting(account: Column, amount: Column) -> Column:
    return struct(account.alias("account"), to_money(amount).alias("amount"))


def _sum_postings(postings: Column | str) -> Column:
    return aggregate(postings, lit(0.0), lambda acc, posting: acc + posting["amount"])


def export_journal(postings: DataFrame, path: str) -> None:
    """Write the new folder ``path``, all or nothing, with ``month=2021-06`` or ``month=undated``.

    A small month becomes one file, and a large one is split over tasks. Within a file the rows
    follow store, date and bill. Amounts have two decimals and never an exponent.
    """
    month = coalesce(date_format("date", "yyyy-MM"), lit(UNDATED_PARTITION))
    rebalanced = postings.withColumn("month", month).hint("rebalance", "month")
    sorted_postings = rebalanced.sortWithinPartitions(
        "month", "store_id", "date", "bill_id", "account"
    )
    formatted = sorted_postings.withColumn("amount", format_string("%.2f", "amount"))
    with drafting(postings.sparkSession, path) as staging_path:
        formatted.write.partitionBy("month").options(**_CSV_OPTIONS, quoteAll=True).csv(
            staging_path
        )


def read_journal(spark: SparkSession, path: str) -> DataFrame:
    """Read postings from an export or one of its month partitions, failing on malformed records."""
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, mode="FAILFAST", recursiveFileLookup=True
    )
    # Without this option, the parser treats a NUL before a quote as an escape and drops it.
    postings = reader.schema(POSTING_SCHEMA).csv(path, charToEscapeQuoteEscaping='"')
    return postings.fillna({"issuer": ""})


def accounting_journal_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all analysed bills as a balanced journal in monthly CSV files, and read it back."""
    rules = read_item_rules(
        spark, month_names_path=get_table_path(data_dir, MONTH_NAMES.name)
    )
    path = new_scratch_path(spark, "journal")
    export_journal(
        build_journal_postings(
            repartition_for_parallelism(read_table(spark, data_dir, BILLS)), rules
        ),
        path,
    )
    return read_journal(spark, path)
