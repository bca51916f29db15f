"""Five-stage pipeline that turns raw documents into training batches.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_FOLDER OUTPUT

Each stage writes a subdirectory of ``OUTPUT``, and ``OUTPUT/packing`` holds the batches. When
restarted, an interrupted run resumes after the last completed stage.

Each stage takes a session, the previous stage's output, and the data directory. All but the last
return exactly the columns of the documents table. Empty input produces empty output.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length

from tillbook.llm import tables
from tillbook.llm.jaccard.join import drop_near_duplicates
from tillbook.llm.language.identify import fit_languages, with_language
from tillbook.llm.packing import fill_batches
from tillbook.llm.piece_model import PieceModel
from tillbook.llm.pii.detector import fit_detector, redact
from tillbook.llm.pii.examples import generate_synthetic_examples
from tillbook.llm.quality.rules import fit_line_labeller, with_quality
from tillbook.llm.tokens import encode
from tillbook.session import build_session
from tillbook.sources.folders import exists, write_parquet_atomic
from tillbook.sources.scratch import materialize, short_lived_shuffles
from tillbook.sources.tables import conform_to_schema

MIN_LANGUAGE_SCORE = 0.65


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labels and keep confidently classified documents.

    Drops texts that are null or contain no letters, and fills missing labels with the prediction.
    If no document is labelled, there is no training data, so every text with a letter is kept.
    """
    docs = _conform_documents(docs)
    model = fit_languages(docs, PieceModel.load())
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    confident_df = with_language(docs, model).filter(col("score") >= MIN_LANGUAGE_SCORE)
    return _conform_documents(
        confident_df.withColumn("lang", coalesce("lang", "lang_pred"))
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive or mostly boilerplate."""
    docs = _conform_documents(docs)
    labeller = fit_line_labeller(docs, tables.read(spark, sf_dir, tables.LABELS))
    return _conform_documents(with_quality(docs, labeller).filter("kept"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id. Texts without words are kept."""
    return drop_near_duplicates(_conform_documents(docs))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with a placeholder for its type. Keeps all rows and preserves nulls."""
    redacted_df = redact(
        _conform_documents(docs), fit_detector(generate_synthetic_examples(spark))
    )
    return redacted_df.withColumn("n_chars", length("text").cast("long"))


def pack_into_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence with token ids and batch. Null text counts as empty."""
    return fill_batches(
        encode(_conform_documents(docs).select("doc_id", "text"), PieceModel.load())
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", redact_personal_data),
    ("packing", pack_into_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each result in the shared directory."""
    docs = tables.read(spark, sf_dir, tables.DOCUMENTS)
    with short_lived_shuffles(spark):
        for _, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir))
    return docs


def run_with_checkpoints(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Like :func:`run`, but checkpoint each result to ``output`` and skip completed stages.

    Each stage's directory is written atomically. Use a new ``output`` for different input.
    """
    docs = tables.read(spark, sf_dir, tables.DOCUMENTS)
    with short_lived_shuffles(spark):
        for name, stage in STAGES:
            path = f"{output.rstrip('/')}/{name}"
            if not exists(spark, path):
                write_parquet_atomic(stage(spark, docs, sf_dir), path)
            docs = spark.read.parquet(path)
    return docs


def _conform_documents(df: DataFrame) -> DataFrame:
    return conform_to_schema(df, tables.DOCUMENTS.schema)


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run_with_checkpoints(build_session("corpus-pipeline"), *sys.argv[1:])
