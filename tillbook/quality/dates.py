"""Audit how the ETL parses bill dates and recover additional dates with lenient parsing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tillbook.functions.dates import (
    bill_date,
    date_from_parts,
    split_date_parts,
    parse_day_month_year,
    gregorian_text,
)
from tillbook.operators.items import filter_has_date_text
from tillbook.schemas import BILLS, MONTH_NAMES
from tillbook.sources.tables import read_table


def clean_dates(bills: DataFrame) -> DataFrame:
    """Return the normalized date string and parsed date (null if invalid) for bills with date text."""
    date_text = gregorian_text(col("date")).alias("date_text")
    normalized_dates = filter_has_date_text(bills).select("id", date_text)
    return normalized_dates.withColumn("date", parse_day_month_year(col("date_text")))


def repair_dates(bills: DataFrame, month_names: DataFrame) -> DataFrame:
    """Parse each bill's date leniently and report whether it matches the date parsed by the ETL.

    Accepts Thai digits, slash and space separators, year-first order, any month in ``month_names``
    and any Buddhist year.
    """
    raw_date, parts = col("date"), col("parts")
    parsed_dates = bills.select(
        "id",
        bill_date(raw_date).alias("loaded_date"),
        split_date_parts(raw_date).alias("parts"),
    )
    repaired_date = col("repaired_date")
    status = (
        when(repaired_date.isNull(), "unreadable")
        .when(repaired_date == col("loaded_date"), "same")
        .otherwise("repaired")
    )
    return (
        parsed_dates.join(month_names, parts[1] == col("month_name"), "left")
        .withColumn("repaired_date", date_from_parts(parts, col("month_number")))
        .select("id", repaired_date, status.alias("status"))
    )


def bill_dates_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized date string and parsed date for each bill the ETL retains."""
    return clean_dates(read_table(spark, data_dir, BILLS))


def bill_dates_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover bill dates that the ETL's fixed string replacements leave unparsed or incorrect."""
    month_names = read_table(spark, data_dir, MONTH_NAMES)
    return repair_dates(read_table(spark, data_dir, BILLS), month_names)
