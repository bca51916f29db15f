"""Strict parsing of text columns, evaluated only once per row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    from_json,
    get,
    lit,
    map_contains_key,
    size,
    when,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}

# Last key of the JSON envelope. Any string works as long as it never occurs in a bill.
_END_SENTINEL = "end-7f3c9a1e"


def with_json_array(
    df: DataFrame, name: str, text: Column, element_type: str
) -> DataFrame:
    """Parse ``text`` as a JSON array of ``element_type`` into column ``name``; null if invalid.

    On its own, ``from_json`` ignores trailing content and returns partial results for malformed
    input. Wrapping the text in an envelope detects both: only a well-formed array leaves the
    envelope with exactly one value and its two original keys.
    """
    envelope = from_json(
        concat(lit('{"body":{"values":['), text, lit(f'],"{_END_SENTINEL}":null}}}}')),
        f"body map<string, array<array<{element_type}>>>, error string",
        _STRICT_JSON_OPTIONS,
    )
    body = col(name)["body"]
    is_valid = (
        col(name)["error"].isNull()
        & (size(body) == 2)
        & map_contains_key(body, _END_SENTINEL)
    )
    return with_pushdown_barrier(df, name, envelope).withColumn(
        name, when(is_valid & (size(body["values"]) == 1), get(body["values"], 0))
    )


def with_pushdown_barrier(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column so that downstream filters reuse it instead of recomputing it.

    Predicate pushdown inlines a projected expression into every filter, but does not inline the
    output of a generator.
    """
    return df.withColumn(name, explode(array(expr)))
