"""Tests that bucket boundaries are optimal and batches hold each token once, within budget."""

from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pytest

from tests.llm.texts import bag, make_df, stored
from tillbook.llm.packing import (
    BatchShape,
    document_batches,
    fill_batches,
    optimal_boundaries,
    plan_batches,
)

SHAPE = BatchShape(max_length=50, n_buckets=4, batch_tokens=120)
LENGTHS_SCHEMA = "doc_id long, n_tokens long"


def padding(histogram, boundaries):
    return sum(
        n * (min(b for b in boundaries if b >= size) - size) for size, n in histogram
    )


def brute_force_min_padding(histogram, n_buckets):
    *shorter_lengths, max_length = sorted(size for size, _ in histogram)
    candidates = combinations(shorter_lengths, min(n_buckets - 1, len(shorter_lengths)))
    return min(
        padding(histogram, [*boundaries, max_length]) for boundaries in candidates
    )


def assert_full_batches(plan, shape):
    batches = defaultdict(list)
    for row in plan:
        batches[row.batch_id].append(row)
    assert sorted(batches) == list(range(len(batches)))
    partial_batch_counts = Counter()
    for rows in batches.values():
        (length,) = {row.bucket_length for row in rows}
        assert sorted(row.slot for row in rows) == list(range(len(rows)))
        assert all(0 <= row.padding == length - row.n_tokens for row in rows)
        assert len(rows) * length <= shape.batch_tokens
        partial_batch_counts[length] += len(rows) < shape.batch_tokens // length
    assert (
        len(partial_batch_counts) <= shape.n_buckets
        and max(partial_batch_counts.values()) <= 1
    )


@pytest.mark.parametrize("n_buckets", [1, 2, 3, 5, 20])
def test_bucket_boundaries_minimize_padding(n_buckets):
    for seed in range(40):
        rng = Random(seed)
        lengths = sorted(rng.sample(range(1, 60), rng.randint(1, 12)))
        counts = [rng.choice([1, 1, 2, 50]) for _ in lengths]
        boundaries = optimal_boundaries(np.array(lengths), np.array(counts), n_buckets)
        histogram = list(zip(lengths, counts))
        assert len(boundaries) <= n_buckets
        assert padding(histogram, boundaries) == brute_force_min_padding(
            histogram, n_buckets
        )


def test_plan_covers_edge_case_rows_with_minimal_padding(spark):
    rng = Random(1)
    rows = [
        (doc_id, rng.choice([7, 7, 7, rng.randint(1, 20)])) for doc_id in range(300)
    ]
    rows += [
        (300, 50),
        (301, 51),
        (302, 5003),
        (None, 9),
        (303, 8),
        (303, 8),
        (303, 60),
    ]
    docs = make_df(
        spark,
        [*rows, (1, None), (2, 0), (3, -4)],
        LENGTHS_SCHEMA,
        "rank",
        "slot",
        "_block",
    )
    plan = plan_batches(docs, SHAPE).collect()

    expected = [
        (i, start, min(50, n - start)) for i, n in rows for start in range(0, n, 50)
    ]
    assert bag(row[:3] for row in plan) == bag(expected)
    assert_full_batches(plan, SHAPE)
    histogram = Counter(row.n_tokens for row in plan).items()
    assert sum(row.padding for row in plan) == brute_force_min_padding(
        histogram, SHAPE.n_buckets
    )
    assert bag(plan_batches(docs.repartition(5), SHAPE).collect()) == bag(plan)


def test_fill_batches_preserves_all_token_ids(spark):
    rows = [
        (1, list(range(130))),
        (2, [5]),
        (2, [5]),
        (None, [6, 7]),
        (3, []),
        (4, None),
    ]
    docs = make_df(spark, rows, "doc_id long, ids array<int>", "row", "n_tokens")
    sequences = fill_batches(docs, SHAPE).collect()
    expected = [
        (i, start, ids[start : start + 50])
        for i, ids in rows[:-1]
        for start in range(0, len(ids), 50)
    ]
    assert bag((row.doc_id, row.token_start, row.ids) for row in sequences) == bag(
        expected
    )
    assert_full_batches(sequences, SHAPE)


def test_empty_input_returns_no_batches(spark):
    assert plan_batches(make_df(spark, [], LENGTHS_SCHEMA)).collect() == []


def test_rejects_token_budget_below_max_length():
    with pytest.raises(ValueError):
        BatchShape(max_length=100, batch_tokens=99)


def test_document_batches_preserve_token_counts(spark, pieces, small_dir):
    plan = document_batches(spark, small_dir).collect()
    token_counts = Counter()
    for row in plan:
        token_counts[row.doc_id] += row.n_tokens
    texts = stored(small_dir, "documents", "doc_id", "text")
    assert token_counts == {
        doc_id: len(pieces.processor.encode(text)) + 2 for doc_id, text in texts
    }
    assert_full_batches(plan, BatchShape())


def test_document_batches_match_tokenizer_output(spark, pieces, small_dir):
    batches_df = document_batches(spark, small_dir)
    actual = defaultdict(list)
    for doc_id, _, ids in sorted(
        batches_df.select("doc_id", "token_start", "ids").collect()
    ):
        actual[doc_id] += ids
    texts = stored(small_dir, "documents", "doc_id", "text")
    encode = pieces.processor.encode
    assert actual == {
        doc_id: encode(text, add_bos=True, add_eos=True) for doc_id, text in texts
    }
