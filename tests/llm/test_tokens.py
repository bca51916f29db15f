"""Test that encoding via the chunk lookup table matches SentencePiece on whole texts."""

import hashlib
import struct
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import array, explode, lit

from tests.llm.texts import (
    bag,
    documents,
    make_edge_case_documents,
    generate_prose,
    stored,
)
from tillbook.llm import tokens
from tillbook.llm.piece_model import PieceModel


def encode_with_sentencepiece(pieces, text):
    return pieces.processor.encode(text or "", add_bos=True, add_eos=True)


parametrize_in_place = pytest.mark.parametrize("in_place", [False, True])


@parametrize_in_place
def test_encode_and_decode_match_sentencepiece_on_edge_cases(spark, pieces, in_place):
    rows = make_edge_case_documents()
    docs = documents(spark, rows, "ids", "block", "packed", "shard")
    encoded_df = tokens.encode(docs, pieces, in_place=in_place)
    actual_df = encoded_df.select(
        "doc_id", "text", "block", "ids", tokens.decode_ids("ids", pieces)
    )
    expected = [
        (doc_id, text, "extra", encode_with_sentencepiece(pieces, text))
        for doc_id, text in rows
    ]
    assert bag(actual_df.collect()) == bag(
        (*row, pieces.processor.decode(row[3])) for row in expected
    )


@parametrize_in_place
def test_encodes_random_texts_in_multiple_blocks_after_shuffle(spark, pieces, in_place):
    rng = Random(0)
    parts = [
        " ",
        " ",
        "  ",
        "▁",
        "\n",
        "\r",
        "\t",
        "the",
        "ing",
        "é",
        "😀",
        "字",
        "1",
        ".",
        "<s>",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(2000)]
    docs = documents(spark, enumerate(texts)).repartition(3)
    encoded_df = tokens.encode(
        docs, pieces, with_ends=False, block_bytes=1000, in_place=in_place
    )
    actual_df = encoded_df.select("text", "ids")
    assert bag(actual_df.collect()) == bag(zip(texts, pieces.processor.encode(texts)))


@parametrize_in_place
@pytest.mark.parametrize("rows", [[], [(None, None), (1, ""), (1, ""), (1, None)]])
def test_encodes_corpus_with_no_words(spark, pieces, rows, in_place):
    encoded_df = tokens.encode(documents(spark, rows), pieces, in_place=in_place)
    expected = [
        (doc_id, text, encode_with_sentencepiece(pieces, text)) for doc_id, text in rows
    ]
    assert bag(encoded_df.select("doc_id", "text", "ids").collect()) == bag(expected)


def test_in_place_encoding_shares_chunk_table_across_partitions(spark, pieces):
    n_segmented = spark.sparkContext.accumulator(0)

    class CountingModel(PieceModel):
        def segment(self, chunks):
            n_segmented.add(len(chunks))
            return super().segment(chunks)

    texts = [generate_prose(seed, 500) for seed in range(12)]
    docs = documents(spark, enumerate(texts)).repartition(3)
    model = CountingModel(pieces.content)
    assert len(
        tokens.encode(docs, model, block_bytes=5000, in_place=True).collect()
    ) == len(texts)
    assert n_segmented.value == len(pieces.chunks(pa.array(texts)).distinct)


def test_handles_batch_size_change_after_chunk_table_is_built(
    spark, pieces, configure, tmp_path
):
    rows = [(seed, generate_prose(seed, 50)) for seed in range(12)]
    documents(spark, rows).repartition(4).write.parquet(f"{tmp_path}/docs")
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    encoded_df = tokens.encode(
        spark.read.parquet(f"{tmp_path}/docs"), pieces, in_place=True
    )
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "1"})
    expected = [
        (doc_id, encode_with_sentencepiece(pieces, text)) for doc_id, text in rows
    ]
    assert bag(encoded_df.select("doc_id", "ids").collect()) == bag(expected)


def test_shard_segments_each_chunk_once_across_blocks(pieces, monkeypatch):
    segmented_chunks = []
    original_segment = PieceModel.segment

    def spy_segment(model, chunks):
        segmented_chunks.extend(chunks.to_pylist())
        return original_segment(model, chunks)

    monkeypatch.setattr(PieceModel, "segment", spy_segment)
    texts = [generate_prose(seed, 500) for seed in range(5)]
    requests = [
        tokens._build_requests(0, pieces.chunks(pa.array([text])), 1) for text in texts
    ]
    responses = list(tokens._encode_requests(requests, pieces))
    assert sorted(segmented_chunks) == sorted(
        pieces.chunks(pa.array(texts)).distinct.to_pylist()
    )

    monkeypatch.setattr(tokens, "TABLE_BYTES", 0)
    assert list(tokens._encode_requests(requests, pieces)) == responses


def test_token_counts_match_sentencepiece(spark, pieces):
    rows = make_edge_case_documents()
    counts_df = tokens.with_token_counts(
        documents(spark, rows, "N_TOKENS", "result"), pieces
    )
    expected = [
        (doc_id, len(encode_with_sentencepiece(pieces, text)), "extra")
        for doc_id, text in rows
    ]
    assert bag(counts_df.select("doc_id", "n_tokens", "result").collect()) == bag(
        expected
    )


def test_handles_empty_input_and_null_or_empty_ids(spark, pieces):
    assert tokens.encode(documents(spark, []), pieces).collect() == []
    empty_ids = explode(array(lit(None), array()).cast("array<array<int>>")).alias(
        "ids"
    )
    decoded_df = (
        spark.range(1).select(empty_ids).select(tokens.decode_ids("ids", pieces))
    )
    assert decoded_df.collect() == [("",), ("",)]


def test_rejects_model_with_pieces_crossing_word_boundaries(pieces, monkeypatch):
    monkeypatch.setattr(PieceModel, "text_pieces", lambda _: [" of the"])
    with pytest.raises(ValueError, match="from one word into the next"):
        pieces.require_separable()


def test_token_digests_plan_has_no_shuffle(spark, small_dir):
    plan = (
        tokens.token_digests(spark, small_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "FileScan" in plan and "Exchange" not in plan


def test_token_digests_match_reference_on_small_dataset(spark, pieces, small_dir):
    expected = []
    for doc_id, text in stored(small_dir, "documents", "doc_id", "text"):
        ids = encode_with_sentencepiece(pieces, text)
        contents = (
            struct.pack(f"<{len(ids)}I", *ids),
            pieces.processor.decode(ids).encode(),
        )
        expected.append(
            (doc_id, len(ids), *(hashlib.sha256(c).hexdigest() for c in contents))
        )
    assert bag(tokens.token_digests(spark, small_dir).collect()) == bag(expected)
