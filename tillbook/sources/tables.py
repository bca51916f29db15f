"""Parquet table readers with support for schema evolution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from tillbook.schemas import LANDED_BILL_SCHEMA, Table
from tillbook.sources.folders import read_parquet

# Landing files from 2020: no issuer column, 32-bit amounts, and dates instead of timestamps.
LEGACY_LANDING_TABLE = "bills_extracted_legacy"

# Column names used for the extract timestamp across landing schema versions.
_EXTRACT_TIMESTAMP_COLUMNS = ("extract_timestamp", "extracted_timestamp")

# Minimum Parquet input size that justifies a separate task, and the typical row group size.
_BYTES_PER_TASK = 2**18
_ROW_GROUP_BYTES = 2**24


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of the Parquet file or directory for table ``name`` in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table from ``data_dir`` using its declared schema."""
    return read_parquet(spark, table.schema, get_table_path(data_dir, table.name))


def read_with_merged_schema(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the Parquet files under ``path``, merging their schemas."""
    return spark.read.options(mergeSchema=True, recursiveFileLookup=True).parquet(path)


def get_scan_size_bytes(scan_df: DataFrame) -> int:
    """Return the total size of the input files of ``scan_df``, based on Spark's file listing."""
    return (
        scan_df._jdf.queryExecution()
        .analyzed()
        .collectLeaves()
        .head()
        .stats()
        .sizeInBytes()
    )


def repartition_for_parallelism(scan_df: DataFrame) -> DataFrame:
    """Repartition a scan if it has so few input splits that most cores would be idle.

    Parquet splits only at row group boundaries, so a nightly extract would be parsed on one core.
    Shuffling a bill is much cheaper than parsing it. Large inputs are returned unchanged.
    """
    size_bytes = get_scan_size_bytes(scan_df)
    num_splits = max(len(scan_df._jdf.inputFiles()), size_bytes // _ROW_GROUP_BYTES, 1)
    num_tasks = min(
        scan_df.sparkSession.sparkContext.defaultParallelism,
        size_bytes // _BYTES_PER_TASK,
    )
    return scan_df.repartition(num_tasks) if num_tasks > 3 * num_splits else scan_df


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns by name to match ``schema``, filling missing columns with null."""
    source_types = {field.name: field.dataType for field in df.schema}
    cast_columns = {
        field.name: (col(field.name) if field.name in source_types else lit(None)).cast(
            field.dataType
        )
        for field in schema
        if source_types.get(field.name) != field.dataType
    }
    return df.withColumns(cast_columns).selectExpr(*schema.names)


def read_landed(
    spark: SparkSession, path: str, absent_issuer: str | None = None
) -> DataFrame:
    """Read a landing directory in any single layout and conform it to the current schema.

    ``absent_issuer`` is used as the issuer for all rows if no file has that column.
    """
    landed_df = read_with_merged_schema(spark, path)
    timestamp_columns = [
        name for name in _EXTRACT_TIMESTAMP_COLUMNS if name in landed_df.columns
    ]
    if not timestamp_columns:
        raise ValueError(f"{path} holds no landed bills: no file has an extract time")
    derived_columns = {"extract_timestamp": coalesce(*timestamp_columns)}
    if "issuer" not in landed_df.columns:
        derived_columns["issuer"] = lit(absent_issuer)
    return conform_to_schema(landed_df.withColumns(derived_columns), LANDED_BILL_SCHEMA)
