"""Tests for running each operator through the CLI. All texts, addresses and chats are synthetic."""

import pytest

from tests.llm.test_warc import HEADERS, make_filedesc_record, record
from tests.llm.texts import generate_prose, stored, write_data_dir
from tillbook.llm import cli
from tillbook.llm.warc.records import read_warc


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a command on a table in ``tmp_path`` and reads its output."""

    def run_command(
        command: str, source: str, target: str, *columns: str
    ) -> list[tuple]:
        paths = [
            f"--input={tmp_path}/{source}.parquet",
            f"--output={tmp_path}/{target}.parquet",
        ]
        cli.main([*command.split(), *paths])
        return sorted(stored(tmp_path, target, *columns))

    return run_command


def test_commands_can_be_chained(run, pieces, tmp_path):
    text = generate_prose(1, 30) + " kim@mail.example"
    write_data_dir(tmp_path, documents=[(1, text, "aa")])
    assert run("languages", "documents", "named", "lang_pred") == [("aa",)]
    assert run("quality --min-words 20", "named", "judged", "kept") == [(True,)]
    ((redacted,),) = run("redact", "judged", "redacted", "text")
    assert redacted == generate_prose(1, 30) + " [EMAIL]"
    ((ids,),) = run("encode", "redacted", "encoded", "ids")
    assert pieces.processor.decode(ids) == redacted
    packed = run("pack --max-length 32", "encoded", "packed", "token_start", "ids")
    assert packed == [
        (start, ids[start : start + 32]) for start in range(0, len(ids), 32)
    ]


def test_deduplicate_similarity_is_configurable(run, tmp_path):
    write_data_dir(tmp_path, documents=[(1, "a b c"), (2, "c b d"), (3, "x y z")])
    deduplicated = run(
        "deduplicate --width 1 --percent 50", "documents", "distinct", "doc_id"
    )
    assert deduplicated == [(1,), (3,)]


def test_stored_fingerprints_locate_later_edits(run, tmp_path):
    write_data_dir(tmp_path, documents=[(1, "One. Two."), (2, "Same.")])
    run("fingerprint", "documents", "trees", "doc_id")
    write_data_dir(tmp_path, documents=[(1, "One. Second."), (2, "Same.")])
    command = f"fingerprint --since {tmp_path}/trees.parquet"
    assert run(command, "documents", "edits", "doc_id", "paragraph", "number") == [
        (1, 0, 1)
    ]


def test_parses_url_rules_from_arguments(run, tmp_path):
    write_data_dir(
        tmp_path,
        pages=[(1, "http://a.example/de/x", "x"), (2, "http://a.example/", "y")],
    )
    verdicts = run(
        "urls --rule block:Example/de/", "pages", "judged", "page_id", "rule", "verdict"
    )
    assert verdicts == [(1, "example/de/", "block"), (2, None, "allow")]
    with pytest.raises(SystemExit):
        run("urls --rule deny:example", "pages", "other")


def test_does_not_overwrite_existing_output(run, tmp_path):
    write_data_dir(
        tmp_path, conversations=[(1, 0, "user", "hi"), (1, 1, "assistant", "hello")]
    )
    assert run("chats", "conversations", "formatted", "conv_id", "n_turns") == [(1, 2)]
    with pytest.raises(FileExistsError):
        run("chats", "conversations", "formatted")


def test_converts_arc_to_warc(spark, tmp_path):
    (tmp_path / "old").mkdir()
    arc_record = record(1, "http://a.example/", HEADERS + b"page")
    (tmp_path / "old" / "crawl.arc").write_bytes(make_filedesc_record(1) + arc_record)
    cli.main(["convert-arc", f"--input={tmp_path}/old", f"--output={tmp_path}/new"])
    assert read_warc(spark, f"{tmp_path}/new").count() == 3
