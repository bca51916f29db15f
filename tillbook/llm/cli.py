"""Run one training-data operator on stored rows, and write its result to a new folder."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillbook.llm.chat import format_conversations
from tillbook.llm.fingerprints import find_new_sentences, with_fingerprints
from tillbook.llm.jaccard.join import drop_near_duplicates
from tillbook.llm.jaccard.shingles import Similarity
from tillbook.llm.language.identify import fit_languages, with_language
from tillbook.llm.packing import BatchShape, fill_batches
from tillbook.llm.piece_model import PieceModel
from tillbook.llm.pii.detector import fit_detector, redact
from tillbook.llm.pii.examples import generate_synthetic_examples
from tillbook.llm.quality.rules import (
    PRIOR_CRF,
    QualityRules,
    fit_line_labeller,
    with_quality,
)
from tillbook.llm.tokens import encode
from tillbook.llm.urls import Rule, classify_urls, count_page_words
from tillbook.llm.warc.convert import convert_arc
from tillbook.session import build_session
from tillbook.sources.folders import drafting

Operator = Callable[[DataFrame, Namespace], DataFrame]


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: ``sys.argv[1:]``) and run the selected command."""
    options = _build_parser().parse_args(argv)
    options.action(build_session(options.command), options)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillbook.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, operator: Operator, summary: str, **defaults: float
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=_run_operator, operator=operator)
        subparser.add_argument(
            "--input", required=True, help="a Parquet file or folder"
        )
        subparser.add_argument("--output", required=True, help="a new Parquet folder")
        for setting, value in defaults.items():
            flag = f"--{setting.replace('_', '-')}"
            subparser.add_argument(
                flag, type=type(value), default=value, help=f"default: {value}"
            )
        return subparser

    languages_parser = add_command(
        "languages", _identify_languages, "name the language of each text"
    )
    languages_parser.add_argument(
        "--labelled", help="Parquet rows of lang and text (default: the input)"
    )
    quality_parser = add_command(
        "quality",
        _score_quality,
        "judge the quality of each text",
        **vars(QualityRules()),
    )
    quality_parser.add_argument("--labelled", help="Parquet rows of doc_id and quality")
    add_command(
        "deduplicate",
        _deduplicate,
        "keep one of each group of copies",
        **vars(Similarity()),
    )
    redact_parser = add_command(
        "redact", _redact, "replace personal data by the name of its kind"
    )
    redact_parser.add_argument(
        "--labelled", help="Parquet rows of text and its true spans"
    )
    encode_parser = add_command("encode", _encode, "add the token ids of each text")
    for subparser in (languages_parser, encode_parser):
        subparser.add_argument("--tokenizer", help="a SentencePiece model file")
    add_command(
        "pack", _pack, "place encoded documents in batches", **vars(BatchShape())
    )
    fingerprint_parser = add_command(
        "fingerprint", _fingerprint, "build the Merkle tree of each text"
    )
    fingerprint_parser.add_argument(
        "--since", help="an earlier result; write only the sentences that it lacks"
    )
    urls_parser = add_command(
        "urls", _classify_urls, "allow or block each page by its address"
    )
    urls_parser.add_argument("--labelled", help="Parquet rows of url and blocked")
    urls_parser.add_argument(
        "--rule",
        type=Rule.parse,
        action="append",
        default=[],
        help="such as block:example.com/de/",
    )
    add_command("chats", _format_chats, "format conversations, with a loss mask")

    convert_parser = subparsers.add_parser(
        "convert-arc", help="convert ARC files to WARC"
    )
    convert_parser.set_defaults(action=_run_conversion)
    convert_parser.add_argument("--input", required=True, help="a folder of ARC files")
    convert_parser.add_argument(
        "--output", required=True, help="a new folder for the WARC files"
    )
    convert_parser.add_argument(
        "--skip-damage", action="store_true", help="go on after broken records"
    )
    return parser


def _run_operator(spark: SparkSession, options: Namespace) -> None:
    with drafting(spark, options.output) as staging_path:
        options.operator(spark.read.parquet(options.input), options).write.parquet(
            staging_path
        )


def _run_conversion(spark: SparkSession, options: Namespace) -> None:
    report_df = convert_arc(
        spark, options.input, options.output, skip_damage=options.skip_damage
    )
    report_df.groupBy().sum().show()


def _read_labelled(df: DataFrame, options: Namespace) -> DataFrame:
    return df.sparkSession.read.parquet(options.labelled)


def _identify_languages(docs: DataFrame, options: Namespace) -> DataFrame:
    training_df = _read_labelled(docs, options) if options.labelled else docs
    return with_language(
        docs, fit_languages(training_df, PieceModel.load(options.tokenizer))
    )


def _score_quality(docs: DataFrame, options: Namespace) -> DataFrame:
    crf = (
        fit_line_labeller(docs, _read_labelled(docs, options))
        if options.labelled
        else PRIOR_CRF
    )
    rules = QualityRules(
        options.min_words, options.max_repeat_percent, options.min_content_share
    )
    return with_quality(docs, crf, rules)


def _deduplicate(docs: DataFrame, options: Namespace) -> DataFrame:
    return drop_near_duplicates(
        docs, Similarity(width=options.width, percent=options.percent)
    )


def _redact(docs: DataFrame, options: Namespace) -> DataFrame:
    training_df = (
        _read_labelled(docs, options)
        if options.labelled
        else generate_synthetic_examples(docs.sparkSession)
    )
    return redact(docs, fit_detector(training_df))


def _encode(docs: DataFrame, options: Namespace) -> DataFrame:
    return encode(docs, PieceModel.load(options.tokenizer))


def _pack(docs: DataFrame, options: Namespace) -> DataFrame:
    shape = BatchShape(options.max_length, options.n_buckets, options.batch_tokens)
    return fill_batches(docs, shape)


def _fingerprint(docs: DataFrame, options: Namespace) -> DataFrame:
    fingerprints_df = with_fingerprints(docs).select("doc_id", "fingerprint", "tree")
    if options.since:
        return find_new_sentences(
            docs.sparkSession.read.parquet(options.since), fingerprints_df
        )
    return fingerprints_df


def _classify_urls(pages: DataFrame, options: Namespace) -> DataFrame:
    labelled_df = _read_labelled(pages, options) if options.labelled else None
    return classify_urls(
        pages.drop("html"), count_page_words(pages), options.rule, labelled_df
    )


def _format_chats(turns: DataFrame, options: Namespace) -> DataFrame:
    return format_conversations(turns)
