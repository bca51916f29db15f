"""Tests for the corpus pipeline stages. The documents and email address are synthetic."""

import pytest

import corpus_pipeline
from tests.llm.texts import (
    bag,
    make_df,
    make_edge_case_documents,
    generate_prose,
    write_data_dir,
)
from tillbook.llm import tables

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = ("score", "lang_pred", "kept", "row", "spans", "ids", "n_tokens")


def test_pipeline_applies_all_stages(spark, pieces, tmp_path):
    clean_text = generate_prose(1, 300)
    long_text = generate_prose(2, 9000, "ak ol im en ur as it ov eb ud")
    pii_text = generate_prose(3, 100) + " write to kim@mail.example today."
    texts = {
        1: clean_text,
        2: long_text,
        3: pii_text,
        4: " ".join(map(str, range(100))),
        5: None,
        6: generate_prose(4, 20),
        7: " | ".join(generate_prose(5, 200).split()),
        8: clean_text,
        9: clean_text + " kalo",
    }
    rows = [
        (i, text, "bb" if text == long_text else "aa", "web", None)
        for i, text in texts.items()
    ]
    batches_df = corpus_pipeline.run(
        spark, write_data_dir(tmp_path, documents=[*rows, rows[0]])
    )

    tokens_by_doc = {}
    for row in batches_df.orderBy("token_start").collect():
        tokens_by_doc.setdefault(row.doc_id, []).extend(row.ids)
    decoded = {
        doc_id: pieces.processor.decode(tokens)
        for doc_id, tokens in tokens_by_doc.items()
    }
    assert decoded == {
        1: clean_text,
        2: long_text,
        3: pii_text.replace("kim@mail.example", "[EMAIL]"),
    }


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", [*range(5, 14), 15, 16, 17, 100, 100, 100, None]),
        ("quality_rules", [17, 100, 100, 100]),
        ("near_duplicates", [*range(7), *range(8, 18), 100, 100, None]),
        ("personal_data", [*range(18), 100, 100, 100, None]),
    ],
)
def test_stage_handles_edge_cases_and_returns_document_schema(
    spark, tmp_path, name, kept
):
    rows = [
        (doc_id, text, doc_id and "aa" or None, None, None)
        for doc_id, text in make_edge_case_documents()
    ]
    stage = dict(corpus_pipeline.STAGES)[name]
    result_df = stage(
        spark,
        make_df(spark, rows, DOCUMENTS_SCHEMA, *CONFLICTING_COLUMNS),
        write_data_dir(tmp_path),
    )
    assert result_df.schema.simpleString() == tables.DOCUMENTS.schema.simpleString()
    assert bag(result_df.select("doc_id").collect()) == bag(
        (doc_id,) for doc_id in kept
    )


def test_packing_preserves_token_count_for_edge_case_rows(spark, pieces, tmp_path):
    rows = make_edge_case_documents()
    docs = make_df(spark, rows, DOCUMENTS_SCHEMA, *CONFLICTING_COLUMNS)
    batches_df = corpus_pipeline.pack_into_batches(
        spark, docs, write_data_dir(tmp_path)
    )
    expected = sum(len(pieces.processor.encode(text or "")) + 2 for _, text in rows)
    assert batches_df.selectExpr("sum(size(ids))").first()[0] == expected


def test_language_filter_keeps_texts_with_letters_when_unlabelled(spark, tmp_path):
    docs = make_df(spark, [(1, "word"), (2, "123"), (3, None)], DOCUMENTS_SCHEMA)
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, docs, write_data_dir(tmp_path)
    )
    assert [row.doc_id for row in filtered_df.collect()] == [1]


def test_interrupted_run_resumes_from_last_checkpoint(spark, tmp_path, monkeypatch):
    def make_filter(condition):
        return lambda spark, docs, data_dir: docs.filter(condition)

    data_dir = write_data_dir(tmp_path, documents=[(1,), (2,), (3,)])
    output = str(tmp_path / "output")
    failing_stage = make_filter("assert_true(doc_id < 0) IS NULL")
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("a", make_filter("doc_id > 1")), ("b", failing_stage)],
    )
    with pytest.raises(Exception, match="is not true"):
        corpus_pipeline.run_with_checkpoints(spark, data_dir, output)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("a", failing_stage), ("b", make_filter("doc_id < 3"))],
    )
    resumed_df = corpus_pipeline.run_with_checkpoints(spark, data_dir, output)
    assert [row.doc_id for row in resumed_df.collect()] == [2]


def test_empty_input_returns_no_batches(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_data_dir(tmp_path)).collect() == []
