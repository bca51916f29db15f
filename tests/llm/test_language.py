"""Tests for the forward algorithm over all segmentations, and language ID on held-out texts."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.texts import (
    bag,
    documents,
    make_df,
    make_edge_case_documents,
    generate_prose,
    stored,
)
from tillbook.llm.arrays import split_chunks
from tillbook.llm.language.identify import (
    document_languages,
    fit_languages,
    with_language,
)
from tillbook.llm.language.lattice import PART_BYTES, Lattice, Vocabulary

LABELLED_SCHEMA = "lang string, text string"

# Syllables for synthetic languages. The first two use the same letters.
SYLLABLES = {"aa": "ka lo mi ne ru", "bb": "ak ol im en ur", "th": "กา โล มี เน รู"}

VOCABULARY = Vocabulary([" a", "ab", "ba", "aba", "bb", "é", "aé", "abababab"])
CHUNKS = [
    text.encode() for text in (" ababab", "a", "bbbb", "aéé", "zq", "abababab", "")
]


def enumerate_segmentations(chunk):
    if not chunk:
        yield []
    for piece_id, piece in enumerate(VOCABULARY.pieces):
        if chunk.startswith(piece):
            yield from (
                [piece_id, *tail]
                for tail in enumerate_segmentations(chunk[len(piece) :])
            )


@pytest.fixture(scope="module")
def model(spark, pieces):
    rows = [
        (lang, generate_prose(seed, 300, syllables))
        for lang, syllables in SYLLABLES.items()
        for seed in range(5)
    ]
    return fit_languages(
        make_df(spark, [*rows, (None, "x"), ("aa", None)], LABELLED_SCHEMA), pieces
    )


def test_likelihoods_and_expected_counts_match_brute_force():
    log_p = np.log(np.random.default_rng(0).random((len(VOCABULARY.pieces), 3)))
    lattice = Lattice(pa.array(CHUNKS), VOCABULARY)
    weights = np.arange(1, len(CHUNKS) + 1)
    likelihoods, counts = [], Counter()
    for chunk, weight in zip(CHUNKS, weights):
        paths = [
            (path, np.exp(log_p[path].sum(axis=0)))
            for path in enumerate_segmentations(chunk)
        ]
        likelihoods.append(sum(p for _, p in paths))
        for path, p in paths:
            for piece_id in path:
                counts[piece_id] += weight * p[0] / likelihoods[-1][0]
    assert lattice.log_likelihoods(log_p) == pytest.approx(np.log(likelihoods))
    expected = [counts[piece_id] for piece_id in range(len(log_p))]
    assert lattice.expected_counts(log_p[:, 0].copy(), weights) == pytest.approx(
        expected
    )


@pytest.mark.parametrize("letters", ["กาโลมีเนรู", "的一是不了人", "abé,thing"])
def test_splitting_text_without_spaces_preserves_likelihood(pieces, letters):
    rng = np.random.default_rng(0)
    vocabulary = Vocabulary(pieces.text_pieces())
    log_p = np.log(rng.random(len(vocabulary.pieces)))
    text = pa.array(["".join(rng.choice(list(letters), 1500))])
    unsplit = split_chunks(text)
    parts = split_chunks(text, vocabulary.cut_long_chunks)
    assert max(map(len, parts.distinct.to_pylist())) < 2 * PART_BYTES
    (expected,) = Lattice(unsplit.distinct, vocabulary).log_likelihoods(log_p)
    actual = (
        Lattice(parts.distinct, vocabulary).log_likelihoods(log_p)[parts.codes].sum()
    )
    assert actual == pytest.approx(expected, abs=1e-6)


def test_chunk_without_safe_boundary_is_split_at_fixed_size():
    parts = split_chunks(pa.array(["a" + "b" * 600]), VOCABULARY.cut_long_chunks)
    assert [*map(len, parts.distinct.take(parts.codes).to_pylist())] == [240, 240, 122]


def test_classifies_short_unseen_texts_case_insensitively(spark, model):
    rows = [
        (lang, generate_prose(seed, 5, SYLLABLES[lang]))
        for lang in SYLLABLES
        for seed in range(9, 60)
    ]
    rows += [(lang, text.upper()) for lang, text in rows]
    predictions = with_language(make_df(spark, rows, LABELLED_SCHEMA), model).collect()
    assert all(
        row.lang_pred == row.lang and 0.9 < row.score <= 1 for row in predictions
    )


def test_prediction_uses_full_text(spark, model):
    text = f"{generate_prose(1, 20_000, SYLLABLES['aa'])} {generate_prose(2, 60_000, SYLLABLES['bb'])}"
    assert with_language(documents(spark, [(1, text)]), model).first().lang_pred == "bb"


def test_handles_edge_case_rows(spark, model):
    rows = [*make_edge_case_documents(), (5, "ก" * 500_000)]
    predictions = with_language(
        documents(spark, rows, "Score", "lang_pred"), model
    ).collect()
    assert bag(row[:2] for row in predictions) == bag(rows)
    for row in predictions:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and 1 / 3 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_breaks_ties_alphabetically(spark, pieces):
    docs = make_df(
        spark,
        [("y", "same text"), ("x", "same text")],
        LABELLED_SCHEMA,
        "language",
        "count",
    )
    prediction = with_language(docs, fit_languages(docs, pieces, iterations=1)).first()
    assert prediction.lang_pred == "x" and math.isclose(prediction.score, 0.5)
    with pytest.raises(ValueError, match="more than 1 languages"):
        fit_languages(docs, pieces, max_languages=1)


def test_predicts_undetermined_without_training_labels(spark, pieces):
    empty_df = make_df(spark, [], LABELLED_SCHEMA)
    empty_model = fit_languages(empty_df, pieces)
    assert with_language(empty_df, empty_model).collect() == []
    assert with_language(documents(spark, [(1, "hi")]), empty_model).first()[2:] == (
        "und",
        0,
    )


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    labels = dict(stored(sample_dir, "documents", "doc_id", "lang"))
    predictions = document_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.98
    )
