"""Synthetic texts and helpers for building small test tables."""

from collections import Counter
from collections.abc import Iterable
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.llm import tables

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    " \t\r\x0b\x0c",
    "one",
    "One two",
    "ONE  two",
    "a b c d",
    "a b c d e",
    "  spaces   in    runs ",
    "same line\nsame line\nsame line \n\nsame line",
    "Ünïcödé 😀 字 ก\u00a0x\u2003y\x00z",
    "▁marker▁▁inside <s></s>",
    "12 + 34 = 46 # | $",
    "x" * 5000,
    " " * 300 + "end",
]


def generate_prose(
    seed: int, n_words: int, syllables: str = "ka lo mi ne ru sa ti vo be du"
) -> str:
    """Generate sentences of random pseudowords, with a newline after about one in three."""
    rng = Random(seed)
    parts = syllables.split()
    words = []
    for position in range(1, n_words + 1):
        word = "".join(rng.choices(parts, k=rng.randint(1, 4)))
        separator = rng.choice([". ", ". ", ".\n"]) if position % 9 == 0 else " "
        words.append(word + separator)
    return "".join(words).rstrip()


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return edge-case rows plus a very long text, a duplicate row, a duplicate ID and a null ID."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_prose(1, 200_000)]))
    return [
        *rows,
        (100, generate_prose(2, 80)),
        (100, generate_prose(2, 80)),
        (100, generate_prose(3, 70)),
        (None, "no id"),
    ]


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str, *extra_columns: str
) -> DataFrame:
    """Build a DataFrame from ``rows``, adding dummy ``extra_columns`` to test name collisions."""
    table = _to_arrow_table(rows, StructType.fromDDL(schema))
    return spark.createDataFrame(table).withColumns(
        {name: lit("extra") for name in extra_columns}
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    return make_df(spark, rows, "doc_id long, text string", *extra_columns)


def write_data_dir(folder: Path, **rows_by_table: list[tuple]) -> str:
    """Write all text tables to a data directory; unspecified tables are written empty."""
    for table in (tables.DOCUMENTS, tables.LABELS, tables.PAGES, tables.CONVERSATIONS):
        arrow_table = _to_arrow_table(rows_by_table.get(table.name, []), table.schema)
        pq.write_table(arrow_table, folder / f"{table.name}.parquet")
    return str(folder)


def stored(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns from a table in ``data_dir`` without Spark."""
    table = pq.read_table(
        Path(data_dir, f"{table_name}.parquet"), columns=list(columns)
    )
    return list(zip(*table.to_pydict().values()))


def bag(rows: Iterable[Iterable]) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows
    )


def _to_arrow_table(rows: Iterable[tuple], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))
