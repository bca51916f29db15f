"""Group spelling variants of supplier names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, length, when

from tillbook.functions.spelling import (
    normalize_nfc,
    single_edit_keys,
    lower_without_whitespace,
)
from tillbook.functions.text import weighted_mode, fingerprint
from tillbook.operators.bills import UNKNOWN_ISSUER
from tillbook.operators.components import build_edges_by_shared_key, with_component
from tillbook.operators.skew import join_per_key
from tillbook.schemas import BILLS
from tillbook.sources.scratch import add_row_ids
from tillbook.sources.tables import read_table


def group_issuer_spellings(bills: DataFrame, min_fuzzy_length: int = 8) -> DataFrame:
    """Return one row per issuer spelling, with its group's most frequent spelling as canonical.

    Spellings match if they differ only in Unicode form, case and whitespace. They also match if
    they are one edit apart, unless either is so short that an edit could produce another name.
    Edges are built from shared keys, which avoids pairwise comparisons.
    """
    normalized_name = col("form")
    counts = (
        bills.dropna(subset="issuer").groupBy("issuer").agg(count("*").alias("bills"))
    )
    normalized_issuers = add_row_ids(
        counts.withColumn("form", lower_without_whitespace(normalize_nfc("issuer"))),
        "node",
    )
    spellings = normalized_issuers.filter(~normalized_name.isin("", UNKNOWN_ISSUER))
    match_keys = when(
        length(normalized_name) >= min_fuzzy_length, single_edit_keys(normalized_name)
    ).otherwise(array(fingerprint(normalized_name)))
    edges = build_edges_by_shared_key(
        spellings.select("node", explode(match_keys).alias("key"))
    )
    members = with_component(spellings, edges)
    groups = members.groupBy("component").agg(
        weighted_mode("issuer", "bills").alias("standard_issuer"),
        count("*").alias("group_spellings"),
        F.sum("bills").alias("group_bills"),
    )
    return join_per_key(members, groups, ["component"]).select(
        "issuer", "bills", "standard_issuer", "group_spellings", "group_bills"
    )


def issuer_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the spellings of each supplier's name and choose a canonical one."""
    return group_issuer_spellings(read_table(spark, data_dir, BILLS))
