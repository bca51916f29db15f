"""Helpers for running vectorized Python UDFs over text columns in bounded memory."""

import io
import zipfile
from collections.abc import Callable, Iterator, Mapping
from importlib import import_module
from pathlib import Path
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tillbook.sources.folders import qualify_path, write_file
from tillbook.sources.scratch import new_scratch_path

SLICE_BYTES = 2**20

# Lower than Spark's 64 MB default: each Python worker and its executor hold several times this.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8_000_000

_shipped_packages: WeakKeyDictionary[SparkContext, set[str]] = WeakKeyDictionary()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the executors and cap the Arrow batch size unless already configured."""
    ship_package(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def ship_package(spark: SparkSession, name: str = "tillbook") -> None:
    """Ship a package once per SparkContext, so it need not be installed on the executors."""
    package_dir = Path(import_module(name).__file__).parent
    shipped = _shipped_packages.setdefault(spark.sparkContext, set())
    if name in shipped or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = qualify_path(spark, f"{new_scratch_path(spark, 'package')}.zip")
    write_file(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    shipped.add(name)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def text_or_empty(text: Column | str) -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8(text), lit(""))


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of at most ``max_bytes``; a larger text gets its own slice."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        offset = end_offsets[start - 1] if start else 0
        stop = max(
            start + 1,
            int(np.searchsorted(end_offsets, offset + max_bytes, side="right")),
        )
        yield slice(start, stop)
        start = stop


def make_unique_column_name(df: DataFrame, prefix: str) -> str:
    """Return a column name starting with ``prefix`` that does not collide with any in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while prefix in existing_names:
        prefix += "_"
    return prefix


def with_text_results(
    df: DataFrame,
    text: str,
    compute: Callable[[pa.StringArray], Mapping[str, object]],
    schema_ddl: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``compute`` to slices of the text column and add the columns in ``schema_ddl``.

    Only the text column and the results are transferred between the JVM and Python. Result columns
    overwrite input columns of the same name.
    """
    prepare_workers(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    fields = list(to_arrow_type(schema))

    def to_struct_array(values: Mapping[str, object]) -> pa.StructArray:
        arrays = [pa.array(values[field.name], field.type) for field in fields]
        return pa.StructArray.from_arrays(arrays, fields=fields)

    @arrow_udf(schema)
    def text_results(texts: pa.Array) -> pa.Array:
        batches = (
            texts[row_slice].cast(pa.string())
            for row_slice in iter_slices(texts, max_bytes)
        )
        return pa.concat_arrays([to_struct_array(compute(batch)) for batch in batches])

    # Mark the UDF nondeterministic so the optimizer won't re-evaluate it for filters on its result.
    result_col = make_unique_column_name(df, "result")
    result_df = df.withColumn(
        result_col, text_results.asNondeterministic()(text_or_empty(text))
    )
    return result_df.withColumns(
        {name: col(result_col)[name] for name in schema.names}
    ).drop(result_col)
