"""Test that converting ARC v1 and v2 files to WARC preserves content. All crawls are synthetic."""

import base64
import gzip
import hashlib
import io
import zlib
from datetime import datetime
from random import Random

import pytest
from pyspark.errors import PythonException

from tillbook.llm.warc.arc import ArcError, iter_arc_records
from tillbook.llm.warc.convert import convert_arc
from tillbook.llm.warc.records import WarcError, read_warc, iter_warc_records

HEADERS = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"

# A payload that mimics ARC and WARC record headers.
ADVERSARIAL_PAYLOAD = b"\n\nhttp://fake.example/ 1.2.3.4 19990101000000 text/html 5\n\r\n\r\nWARC/1.1\r\n\xff\0"


def record(version, url, block, date="19961104142103", kind="text/html"):
    v2_fields = (
        " 200 fac069150613fe55599cc7fa88aa089d - 209 old.arc" if version == 2 else ""
    )
    return (
        f"{url} 192.0.2.1 {date} {kind}{v2_fields} {len(block)}\n".encode()
        + block
        + b"\n"
    )


def make_filedesc_record(version):
    return record(version, "filedesc://old.arc", b"%d 0 Crawler\nURL ...\n" % version)


def parse_arc(content, **options):
    return list(iter_arc_records(io.BytesIO(content), **options))


def test_parses_mixed_version_stream_by_declared_length():
    content = b"".join(
        make_filedesc_record(version)
        + record(
            version,
            "http://a.example/two words 7",
            ADVERSARIAL_PAYLOAD,
            kind="text/html; charset=x",
        )
        + record(version, "dns:a.example", b"", date="199611041421")
        for version in (1, 2)
    )
    records = parse_arc(content)
    assert [
        (rec.url, rec.block) for rec in records if "filedesc" not in rec.url
    ] == 2 * [
        ("http://a.example/two words 7", ADVERSARIAL_PAYLOAD),
        ("dns:a.example", b""),
    ]
    assert records[1].content_type == records[4].content_type == "text/html; charset=x"
    assert records[2].date == datetime(1996, 11, 4, 14, 21)
    assert all(content.startswith(rec.url.encode(), rec.offset) for rec in records)


# Each of these files is corrupted on purpose.
@pytest.mark.parametrize(
    "content",
    [
        record(1, "http://a.example/", b"no description"),
        make_filedesc_record(3),
        make_filedesc_record(2) + record(1, "http://a.example/", b"wrong version"),
        make_filedesc_record(1)
        + record(1, "http://a.example/", b"bad date", date="19961399000000"),
        make_filedesc_record(1) + record(1, "http://a.example/", b"cut short")[:-4],
        make_filedesc_record(1)
        + b"http://a.example/ 192.0.2.1 19961104142103 text/html 99999999999999\n",
    ],
)
def test_rejects_corrupt_arc(content):
    with pytest.raises(ArcError):
        parse_arc(content)


def test_rejects_warc_record_with_wrong_content_length():
    with pytest.raises(WarcError):
        list(
            iter_warc_records(
                io.BytesIO(b"WARC/1.0\r\nContent-Length: 2\r\n\r\nabc\r\n\r\n")
            )
        )


def test_conversion_is_deterministic_and_deduplicates_with_revisit_records(
    spark, tmp_path
):
    large_payload = Random(0).randbytes(5_000_000)
    source = tmp_path / "old crawl"
    v1_records = [
        record(
            1,
            "http://a.example/late",
            HEADERS + ADVERSARIAL_PAYLOAD,
            date="20010101000000",
        ),
        record(1, "http://a.example/large file", HEADERS + large_payload),
        record(1, "ftp://a.example/notes", ADVERSARIAL_PAYLOAD, kind="no-type"),
        *[record(1, "http://a.example/tiny", HEADERS + b"x")] * 2,
    ]
    v2_records = [
        record(2, "http://b.example/early", HEADERS + ADVERSARIAL_PAYLOAD)
    ] * 2
    (source / "more").mkdir(parents=True)
    (source / "1.arc").write_bytes(b"".join([make_filedesc_record(1), *v1_records]))
    (source / "more/2.arc.gz").write_bytes(
        b"".join(map(gzip.compress, [make_filedesc_record(2), *v2_records]))
    )

    for target in ("warc", "again"):
        report = convert_arc(
            spark, str(source), str(tmp_path / target), min_revisit_bytes=2
        )
    assert sorted(report.select("n_records", "n_revisits").collect()) == [
        (3, 1),
        (6, 1),
    ]
    for file in (tmp_path / "warc").iterdir():
        assert file.read_bytes() == (tmp_path / "again" / file.name).read_bytes()
        first_member = zlib.decompressobj(31).decompress(file.read_bytes())
        assert (
            first_member.count(b"WARC-Type: ") == first_member.count(b": warcinfo") == 1
        )

    records = read_warc(spark, str(tmp_path / "warc")).collect()
    assert all(row.is_intact for row in records)
    assert len({row.record_id for row in records}) == len(records) == 11
    captures = [
        row for row in records if row.record_type not in ("warcinfo", "metadata")
    ]
    assert sorted((row.url, row.record_type, row.payload) for row in captures) == [
        ("ftp://a.example/notes", "resource", ADVERSARIAL_PAYLOAD),
        ("http://a.example/large%20file", "response", large_payload),
        ("http://a.example/late", "revisit", b""),
        *[("http://a.example/tiny", "response", b"x")] * 2,
        ("http://b.example/early", "response", ADVERSARIAL_PAYLOAD),
        ("http://b.example/early", "revisit", b""),
    ]
    records_by_id = {row.record_id: row for row in records}
    sha1 = (
        "sha1:" + base64.b32encode(hashlib.sha1(ADVERSARIAL_PAYLOAD).digest()).decode()
    )
    for revisit in (row for row in records if row.record_type == "revisit"):
        original = records_by_id[revisit.refers_to]
        assert (original.payload, original.date) == (
            ADVERSARIAL_PAYLOAD,
            "1996-11-04T14:21:03Z",
        )
        assert revisit.payload_digest == original.payload_digest == sha1
        assert revisit.http_headers == HEADERS.decode()
    with pytest.raises(FileExistsError):
        convert_arc(spark, str(source), str(tmp_path / "warc"))


def test_corrupt_input_writes_no_output_unless_skip_damage_is_set(spark, tmp_path):
    # Corrupted on purpose: an invalid header line and a truncated final record.
    valid_record = record(1, "http://a.example/", HEADERS + b"whole page")
    source = tmp_path / "broken.arc"
    target = tmp_path / "warc"
    source.write_bytes(
        make_filedesc_record(1) + valid_record + b"stray line\n" + valid_record[:-5]
    )
    with pytest.raises(PythonException, match="broken.arc: no header line"):
        convert_arc(spark, str(source), str(target))
    assert not target.exists()
    report = convert_arc(spark, str(source), str(target), skip_damage=True).first()
    assert (report.n_records, report.n_truncated, report.skipped_bytes) == (3, 1, 11)


def test_empty_source_directory_produces_no_records(spark, tmp_path):
    (tmp_path / "arc").mkdir()
    assert (
        convert_arc(spark, str(tmp_path / "arc"), str(tmp_path / "warc")).collect()
        == []
    )
    assert read_warc(spark, str(tmp_path / "warc")).collect() == []
