"""SentencePiece encoding via a sharded lookup table of distinct chunks, and decoding.

Pieces never cross the boundary between chunks (words with their boundary marker). A text's token
ids are therefore the concatenated ids of its chunks, and each distinct chunk in the corpus only
needs to be segmented once:

1. Each block of rows deduplicates its chunks and sends them as requests to their shards.
2. Each shard segments the chunks missing from its lookup table and responds with token ids.
3. Each block is matched with its responses and assembles the ids in chunk order. The block is
   either shuffled too, or stays in its partition and reads its responses from storage.

A frequent word is shuffled only once per block, which avoids hot keys. All data is shuffled as
compressed arrays, since one row per word would be ten times the size of the text.
"""

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count, pairwise
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8, sha2, size, xxhash64
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from tillbook.llm import tables
from tillbook.llm.arrays import (
    Chunks,
    to_binary_array,
    counts_to_bounds,
    get_bytes_and_bounds,
    hash_ranges,
    sum_ranges,
)
from tillbook.llm.piece_model import PieceModel
from tillbook.llm.tasks import (
    prepare_workers,
    get_shuffle_partitions,
    iter_slices,
    with_text_results,
)
from tillbook.sources.folders import qualify_path
from tillbook.sources.scratch import new_scratch_path, short_lived_shuffles

BLOCK_BYTES = 2**23

# A shard resets its lookup table once it exceeds this size, so a chunk may be segmented again.
TABLE_BYTES = 2**26

_CHUNK_LISTS = pa.schema(
    {"shard": pa.int32(), "block": pa.int64(), "packed": pa.binary()}
)
_CHUNK_LISTS_DDL = "shard int, block long, packed binary"


def encode(
    docs: DataFrame,
    model: PieceModel,
    text: str = "text",
    with_ends: bool = True,
    block_bytes: int = BLOCK_BYTES,
    in_place: bool = False,
) -> DataFrame:
    """Add ``ids``, the token ids of each full text, matching the sentencepiece library exactly.

    ``with_ends`` adds the BOS and EOS ids; a null or empty text gets no other ids. All rows are
    preserved, including duplicates, and an existing ``ids`` column is overwritten. Empty input
    gives empty output. ``docs`` is evaluated twice and must be deterministic. The lookup table has
    one shard per shuffle partition.

    With ``in_place``, input rows are not shuffled. The lookup responses are computed eagerly and
    written to the shared checkpoint directory, which tasks must be able to open through Arrow.
    """
    model.require_separable()
    prepare_workers(docs.sparkSession)
    n_shards = get_shuffle_partitions(docs.sparkSession)
    df = docs.withColumn(text, make_valid_utf8(text)).drop("ids")
    # Sort deterministically so that both passes, and any task retry, produce the same blocks.
    hash_cols = [df[position].cast("string") for position in range(len(df.columns))]
    df = df.sortWithinPartitions(
        xxhash64(*hash_cols, *[col.isNull() for col in hash_cols])
    )
    iter_blocks = partial(_iter_blocks, text=text, block_bytes=block_bytes)

    def emit_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, batch in iter_blocks(batches):
            yield _build_requests(
                block, model.chunks(_get_texts(batch, text)), n_shards
            )

    def serialize_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, batch in iter_blocks(batches):
            yield pa.record_batch({"block": [block], "packed": [_pack_rows(batch)]})

    def add_ids(blocks: pa.Table, responses: pa.Table) -> pa.Table:
        if len(blocks) != 1:
            raise ValueError(
                "the rows differed between two readings; store them before encoding"
            )
        batch = pa.ipc.open_stream(blocks["packed"][0].as_buffer()).read_next_batch()
        ids = _assemble_token_ids(
            model.chunks(_get_texts(batch, text)), responses, model, n_shards, with_ends
        )
        return pa.table(batch.append_column("ids", ids))

    def add_ids_in_place(
        batches: Iterable[pa.RecordBatch], folder: str
    ) -> Iterator[pa.RecordBatch]:
        for block, batch in iter_blocks(batches):
            chunks = model.chunks(_get_texts(batch, text))
            responses = _read_responses(folder, block, chunks, model, n_shards)
            ids = _assemble_token_ids(chunks, responses, model, n_shards, with_ends)
            yield batch.append_column("ids", ids)

    requests = df.mapInArrow(emit_requests, _CHUNK_LISTS_DDL).repartitionById(
        n_shards, "shard"
    )
    responses = requests.mapInArrow(
        partial(_encode_requests, model=model), _CHUNK_LISTS_DDL
    )
    schema = StructType([*df.schema, StructField("ids", ArrayType(IntegerType()))])
    if in_place:
        return df.mapInArrow(
            partial(add_ids_in_place, folder=_write_responses(responses)), schema
        )
    blocks = df.mapInArrow(serialize_blocks, "block long, packed binary")
    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(add_ids, schema)
    )


def decode_ids(ids: Column | str, model: PieceModel) -> Column:
    """Decode ``ids`` to text with sentencepiece. Null or empty arrays decode to ``""``."""
    prepare_workers(SparkSession.active())

    @arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        decode_row = model.processor.decode
        return pa.array(
            (decode_row(row) if len(row) else "" for row in _rows(id_lists)),
            pa.string(),
        )

    return decode(ids)


def with_token_counts(
    docs: DataFrame, model: PieceModel, text: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the :func:`encode` id count including BOS and EOS, without a shuffle."""
    model.require_separable()

    def count_tokens(texts: pa.StringArray) -> dict[str, np.ndarray]:
        chunks = model.chunks(texts)
        tokens_per_chunk = model.segment(chunks.distinct).value_lengths().to_numpy()
        return {
            "n_tokens": sum_ranges(tokens_per_chunk[chunks.codes], chunks.bounds) + 2
        }

    return with_text_results(docs, text, count_tokens, "n_tokens long", BLOCK_BYTES)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its ids and decoded text."""

    @arrow_udf("string")
    def ids_sha256(id_lists: pa.Array) -> pa.Array:
        return pa.array(
            [hashlib.sha256(row.astype("<u4")).hexdigest() for row in _rows(id_lists)]
        )

    model = PieceModel.load()
    docs = tables.read(spark, data_dir, tables.DOCUMENTS).select("doc_id", "text")
    return encode(docs, model, in_place=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        ids_sha256("ids").alias("ids_sha256"),
        sha2(decode_ids("ids", model), 256).alias("decoded_sha256"),
    )


def _rows(id_lists: pa.ListArray) -> Iterator[np.ndarray]:
    ids = id_lists.values.to_numpy()
    return (ids[start:stop] for start, stop in pairwise(id_lists.offsets.to_pylist()))


def _get_texts(batch: pa.RecordBatch, text: str) -> pa.StringArray:
    return batch[text].fill_null("").cast(pa.string())


def _iter_blocks(
    batches: Iterable[pa.RecordBatch], text: str, block_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield a partition's blocks with ids hashed from the partition id, block index and texts."""
    counter = count()
    for batch in batches:
        texts = _get_texts(batch, text)
        for row_slice in iter_slices(texts, block_bytes):
            digest = hashlib.sha256(
                f"{TaskContext.get().partitionId()} {next(counter)} ".encode()
            )
            for buffer in get_bytes_and_bounds(texts[row_slice]):
                digest.update(buffer)
            yield int.from_bytes(digest.digest()[:8], signed=True), batch[row_slice]


def _sort_by_shard(chunks: Chunks, n_shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the distinct chunks by shard, and the sorted shard ids."""
    data, bounds = get_bytes_and_bounds(chunks.distinct)
    shard_ids = (hash_ranges(data, bounds[:-1], bounds[1:]) % n_shards).astype(
        np.min_scalar_type(n_shards)
    )
    order = np.argsort(shard_ids, kind="stable")
    return order, shard_ids[order]


def _build_requests(block: int, chunks: Chunks, n_shards: int) -> pa.RecordBatch:
    order, shard_ids = _sort_by_shard(chunks, n_shards)
    target_shards, counts = np.unique(shard_ids, return_counts=True)
    packed = _pack(chunks.distinct.take(order), counts)
    return pa.record_batch(
        [target_shards.tolist(), [block] * len(target_shards), packed], _CHUNK_LISTS
    )


def _encode_requests(
    batches: Iterable[pa.RecordBatch], model: PieceModel
) -> Iterator[pa.RecordBatch]:
    """Replace the chunks in one shard's requests with their token ids, caching the results."""
    cached_chunks = ids = empty = pa.array([], pa.binary())
    for batch in batches:
        for row_slice in iter_slices(batch["packed"], BLOCK_BYTES // 2):
            if cached_chunks.nbytes + ids.nbytes > TABLE_BYTES:
                cached_chunks = ids = empty
            requests = batch[row_slice]
            requested_chunks, counts = _unpack(requests["packed"])
            encoded = pa.concat_arrays(
                [cached_chunks, requested_chunks]
            ).dictionary_encode()
            new_ids = model.segment(encoded.dictionary[len(cached_chunks) :])
            downcast_ids = new_ids.values.to_numpy().astype(_get_id_dtype(model))
            ids = pa.concat_arrays(
                [ids, to_binary_array(downcast_ids, new_ids.offsets.to_numpy())]
            )
            packed = _pack(ids.take(encoded.indices[len(cached_chunks) :]), counts)
            cached_chunks = encoded.dictionary
            yield pa.record_batch(
                [requests["shard"], requests["block"], packed], _CHUNK_LISTS
            )


def _write_responses(responses: DataFrame) -> str:
    """Write the responses to a new shared directory, partitioned by block, and return its path."""
    spark = responses.sparkSession
    folder = qualify_path(spark, new_scratch_path(spark, "answers"))
    with short_lived_shuffles(spark):
        responses.repartition("block").write.partitionBy("block").parquet(
            folder, compression="none"
        )
    return folder


def _read_responses(
    folder: str, block: int, chunks: Chunks, model: PieceModel, n_shards: int
) -> pa.Table:
    """Read a block's stored responses, falling back to encoding its chunks locally.

    Responses are missing if the block has no chunks, or if Spark has since partitioned the input
    differently, which can happen when executors are added or removed.
    """
    file_system, path = FileSystem.from_uri(
        quote(f"{folder}/block={block}", safe=":/@")
    )
    try:
        return pq.read_table(
            path, filesystem=file_system, partitioning=None, use_threads=False
        )
    except FileNotFoundError:
        local_responses = _encode_requests(
            [_build_requests(block, chunks, n_shards)], model
        )
        return pa.Table.from_batches(local_responses, _CHUNK_LISTS)


def _assemble_token_ids(
    chunks: Chunks,
    responses: pa.Table,
    model: PieceModel,
    n_shards: int,
    with_ends: bool,
) -> pa.ListArray:
    lookup_table, _ = _unpack(responses.sort_by("shard")["packed"])
    order, _ = _sort_by_shard(chunks, n_shards)
    lookup_indices = np.empty(len(order), np.int32)
    lookup_indices[order] = np.arange(len(order))
    data, byte_bounds = get_bytes_and_bounds(
        lookup_table.take(lookup_indices[chunks.codes])
    )
    ids = data.view(_get_id_dtype(model))
    bounds = byte_bounds[chunks.bounds] // ids.itemsize
    if with_ends:
        special_ids = [model.processor.bos_id(), model.processor.eos_id()]
        ids = np.insert(
            ids, np.repeat(bounds, 2)[1:-1], special_ids * (len(bounds) - 1)
        )
        bounds += 2 * np.arange(len(bounds))
    return pa.ListArray.from_arrays(bounds.astype(np.int32), ids.astype(np.int32))


def _get_id_dtype(model: PieceModel) -> np.dtype:
    return np.min_scalar_type(model.processor.get_piece_size())


def _pack(values: pa.BinaryArray, counts: np.ndarray) -> list[bytes]:
    """Compress ``values`` in groups sized by ``counts``, each laid out as count, lengths, data."""
    data, bounds = get_bytes_and_bounds(values)
    compressor = zstandard.ZstdCompressor()
    packed = []
    for start, stop in pairwise(counts_to_bounds(counts)):
        header = np.append(stop - start, np.diff(bounds[start : stop + 1])).astype(
            "<u4"
        )
        packed.append(
            compressor.compress(b"".join([header, data[bounds[start] : bounds[stop]]]))
        )
    return packed


def _unpack(packed: pa.Array | pa.ChunkedArray) -> tuple[pa.BinaryArray, np.ndarray]:
    decompressor = zstandard.ZstdDecompressor()
    groups = []
    for payload in map(decompressor.decompress, packed.to_pylist()):
        lengths = np.frombuffer(
            payload, "<u4", int.from_bytes(payload[:4], "little"), offset=4
        )
        data = np.frombuffer(payload, np.uint8, offset=4 + lengths.nbytes)
        groups.append(to_binary_array(data, counts_to_bounds(lengths)))
    return pa.chunked_array(groups, pa.binary()).combine_chunks(), np.array(
        [*map(len, groups)]
    )


def _pack_rows(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3))
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()
