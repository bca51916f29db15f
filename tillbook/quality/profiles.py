"""Profiles of the bill table's columns and of the JSON inside ``items``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    explode,
    from_json,
    inline,
    isnull,
    length,
    lit,
    map_keys,
    octet_length,
    posexplode,
    regexp_replace,
    reverse,
    sha2,
    size,
    struct,
    substr,
    when,
)
from pyspark.sql.types import (
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    TimestampNTZType,
)

from tillbook.functions.money import zero_if_null
from tillbook.operators.parsing import with_pushdown_barrier, with_json_array
from tillbook.schemas import BILLS, BILLS_EXTRACTED
from tillbook.sources.tables import read_table, repartition_for_parallelism

# Strings over this many bytes are compared by their digest. The digest is one byte longer than
# the limit, so it cannot collide with an unhashed string.
_MAX_SHORT_TEXT_LENGTH = 63

_CELL_FIELD_TYPES = {
    "whole": "long",
    "fraction": "double",
    "moment": "timestamp_ntz",
    "text": "string",
    "length": "long",
}

# The closing quote is optional to avoid rescanning a truncated string from each quote inside it.
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+"?)'
_STRING_MARKER = "s"

# Maps a value's first character to its JSON type once strings are marked; others are numbers.
_JSON_TYPES = {
    _STRING_MARKER: "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute null counts, exact distinct counts, string lengths and numeric ranges in one scan.

    Pre-aggregating by column and value distributes each column's work across all tasks.
    """
    cells = df.select(inline(array(*[_encode_cell(field) for field in df.schema])))
    value_counts = cells.groupBy(*cells.columns).agg(count("*").alias("cells"))
    numeric_value = coalesce("fraction", col("whole").cast("double"))
    profile = value_counts.groupBy("column_name").agg(
        F.sum(when(col("is_null"), col("cells"))).alias("null_rows"),
        count_if(~col("is_null")).alias("distinct_values"),
        F.sum(when(col("length") == 0, col("cells"))).alias("empty_rows"),
        F.max("length").alias("max_length"),
        F.min(numeric_value).alias("min_value"),
        F.max(numeric_value).alias("max_value"),
    )
    column_names = df.sparkSession.range(1).select(
        explode(lit(df.columns)).alias("column_name")
    )
    is_string = col("column_name").isin(
        [name for name, dtype in df.dtypes if dtype == "string"]
    )
    return column_names.join(profile, "column_name", "left").withColumns(
        {
            "null_rows": zero_if_null("null_rows"),
            "distinct_values": zero_if_null("distinct_values"),
            "empty_rows": when(is_string, zero_if_null("empty_rows")),
        }
    )


def _encode_cell(field: StructField) -> Column:
    """Encode a value as a struct common to all columns, avoiding a costly cast to string."""
    cell = col(field.name)
    match field.dataType:
        case IntegralType():
            values = {"whole": cell}
        case FractionalType():
            values = {"fraction": cell}
        case TimestampNTZType():
            values = {"moment": cell}
        case StringType():
            digest = when(octet_length(cell) > _MAX_SHORT_TEXT_LENGTH, sha2(cell, 256))
            values = {"text": digest.otherwise(cell), "length": length(cell)}
        case _:
            values = {"text": cell}
    typed_fields = [
        values.get(name, lit(None)).cast(dtype).alias(name)
        for name, dtype in _CELL_FIELD_TYPES.items()
    ]
    return struct(
        lit(field.name).alias("column_name"),
        cell.isNull().alias("is_null"),
        *typed_fields,
    )


def profile_json_keys(landed_bills: DataFrame) -> DataFrame:
    """Return counts and first/last seen timestamps for each key and JSON type in the item objects.

    Spark can only read mixed-type JSON values as strings, making ``1`` and ``"1"`` identical. To
    distinguish them, every JSON string, including keys, is prefixed with a marker before parsing.
    """
    marked_json = regexp_replace("items", _JSON_STRING, f'"{_STRING_MARKER}$1')
    elements = with_json_array(landed_bills, "elements", marked_json, "string").select(
        "id", "updated_at", explode("elements").alias("element")
    )
    objects = with_pushdown_barrier(
        elements.filter(col("element").startswith("{")),
        "object",
        from_json("element", "map<string, string>"),
    )
    # Finding each key's last occurrence is quadratic, so only do it for objects with duplicate keys.
    keys = map_keys("object")
    reversed_keys = when(size(array_distinct(keys)) < size(keys), reverse(keys))
    entries = objects.withColumn("keys_backwards", reversed_keys).select(
        "id", "updated_at", "keys_backwards", posexplode("object")
    )
    last_position = size("keys_backwards") - array_position(
        "keys_backwards", col("key")
    )
    bill_stats = (
        entries.filter(isnull("keys_backwards") | (col("pos") == last_position))
        .groupBy("key", _infer_json_type(col("value")).alias("json_type"), "id")
        .agg(
            count("*").alias("objects"),
            F.min("updated_at").alias("first_seen"),
            F.max("updated_at").alias("last_seen"),
        )
    )
    return bill_stats.groupBy(substr("key", lit(2)).alias("json_key"), "json_type").agg(
        F.sum("objects").alias("objects"),
        count("*").alias("bills"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def _infer_json_type(marked_value: Column) -> Column:
    json_type = when(marked_value.isNull(), "null")
    for prefix, type_name in _JSON_TYPES.items():
        json_type = json_type.when(marked_value.startswith(prefix), type_name)
    return json_type.otherwise("number")


def bills_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the application's bill table."""
    return profile_columns(
        repartition_for_parallelism(read_table(spark, data_dir, BILLS))
    )


def item_json_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and value types in the landed item JSON to detect schema drift."""
    return profile_json_keys(
        repartition_for_parallelism(read_table(spark, data_dir, BILLS_EXTRACTED))
    )
