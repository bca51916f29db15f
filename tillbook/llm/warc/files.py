"""Stream archive files inside tasks, so that no task loads a whole file into memory.

Spark lists the files. Tasks open them through Arrow, which supports HDFS, S3, GCS and shared disks.
"""

import gzip
import io
import posixpath
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from tillbook.llm.tasks import prepare_workers

_GZIP_MAGIC = b"\x1f\x8b"
_BUFFER_BYTES = 2**20
_BATCH_BYTES = 2**22


def list_archives(spark: SparkSession, path: str) -> DataFrame:
    """List the files under ``path`` in an ``archive`` column, in partitions of similar size."""
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return listing.select(col("path").alias("archive"))


def map_archives(
    files: DataFrame, process_file: Callable[..., Iterable[dict]], schema: pa.Schema
) -> DataFrame:
    """Call ``process_file`` with each file's columns and emit its rows in size-bounded batches."""
    prepare_workers(files.sparkSession)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for file in batch.to_struct_array():
                for row in process_file(**file.as_py()):
                    rows.append(row)
                    buffered_bytes += sum(
                        len(value)
                        for value in row.values()
                        if isinstance(value, str | bytes)
                    )
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return files.mapInArrow(process_partition, from_arrow_schema(schema))


@contextmanager
def reading(path: str) -> Iterator[BinaryIO]:
    """Open a file for reading, decompressing it if it is single- or multi-member gzip."""
    file_system, fs_path = _resolve_filesystem(path)
    with file_system.open_input_file(fs_path) as raw:
        is_gzip = raw.read(2) == _GZIP_MAGIC
        raw.seek(0)
        yield io.BufferedReader(
            gzip.GzipFile(fileobj=raw) if is_gzip else raw, _BUFFER_BYTES
        )


@contextmanager
def writing(path: str) -> Iterator[BinaryIO]:
    """Write to ``path`` via a temporary file, so a failed task leaves no partial file there."""
    file_system, fs_path = _resolve_filesystem(path)
    temp_path = posixpath.join(posixpath.dirname(fs_path), f"_draft-{uuid.uuid4().hex}")
    with file_system.open_output_stream(temp_path, None, _BUFFER_BYTES) as stream:
        yield stream
    file_system.move(temp_path, fs_path)


def read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so an invalid length cannot over-allocate memory."""
    chunks = []
    while length > 0 and (chunk := stream.read(min(length, _BUFFER_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(path, safe=":/@"))
