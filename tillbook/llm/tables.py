"""Schemas and reader for the text tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType

from tillbook.schemas import Table, build_schema
from tillbook.sources.tables import conform_to_schema, get_table_path

DOCUMENTS = Table(
    "documents",
    build_schema(
        doc_id=LongType(),
        text=StringType(),
        lang=StringType(),
        source=StringType(),
        n_chars=LongType(),
    ),
)
LABELS = Table("labels", build_schema(doc_id=LongType(), quality=LongType()))
PAGES = Table(
    "pages", build_schema(page_id=LongType(), url=StringType(), html=StringType())
)
CONVERSATIONS = Table(
    "conversations",
    build_schema(
        conv_id=LongType(), turn=LongType(), role=StringType(), text=StringType()
    ),
)


def read(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read ``table`` and conform it to its declared schema, dropping any extra columns."""
    return conform_to_schema(
        spark.read.parquet(get_table_path(data_dir, table.name)), table.schema
    )
