"""Convert a collection of ARC files to WARC, deduplicating payloads.

The files are read twice. The first pass extracts each capture's digest so that Spark can find
duplicate payloads. The second pass streams each ARC file into one WARC file. Only metadata and
digests are shuffled, never payloads.
"""

import posixpath
import re
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, struct

from tillbook.llm.tasks import get_shuffle_partitions
from tillbook.llm.warc.arc import (
    FILE_DESCRIPTION,
    ArcError,
    ArcRecord,
    iter_arc_records,
)
from tillbook.llm.warc.files import list_archives, map_archives, reading, writing
from tillbook.llm.warc.records import (
    HTTP_RESPONSE,
    digest,
    serialize_record,
    split_http,
)
from tillbook.operators.skew import join_per_key
from tillbook.sources.folders import drafting, make_folder, qualify_path
from tillbook.sources.scratch import materialize

# The standard WARC profile URI for revisit records with an identical payload.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_WARCINFO_BLOCK = b"software: tillbook\r\nformat: WARC File Format 1.1\r\ndescription: converted from ARC\r\n"
_NO_IP_ADDRESS = ("-", "0.0.0.0")
_UNSAFE_FIELD_CHARS = re.compile(r"[\x00-\x20\x7f<>]")

_CAPTURE_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_id": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "http_headers": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)
_REPORT_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "warc_name": pa.string(),
        **dict.fromkeys(
            ["n_records", "n_revisits", "n_truncated", "skipped_bytes"], pa.int64()
        ),
    }
)


def convert_arc(
    spark: SparkSession,
    source: str,
    target: str,
    min_revisit_bytes: int = 0,
    order_by: Sequence[Column | str] = ("date",),
    skip_damage: bool = False,
    compression_level: int = 1,
) -> DataFrame:
    """Atomically convert the ARC files under ``source`` into the new directory ``target``.

    A file description becomes a ``warcinfo`` and a ``metadata`` record, an HTTP capture becomes a
    ``response``, and any other capture becomes a ``resource``. Responses with the same payload of
    at least ``min_revisit_bytes`` (including empty payloads) are deduplicated: the first is kept
    and the rest become ``revisit`` records that refer to it. ``order_by`` sorts them using
    expressions over ``url``, ``date`` and ``http_headers``; ties are broken by file and offset.

    Record IDs are derived from file names and content, so a retried task writes the same bytes.
    A corrupt file raises an error unless ``skip_damage`` is set. Returns one row per file with
    counts of records, revisits, truncated records and skipped bytes, or no rows for empty input.
    """
    files = list_archives(spark, source)
    with drafting(spark, qualify_path(spark, target)) as staging_dir:
        make_folder(spark, staging_dir)
        converter = _Converter(
            qualify_path(spark, source), staging_dir, skip_damage, compression_level
        )
        captures = map_archives(files, converter.captures, _CAPTURE_SCHEMA)
        dedup_candidates = captures.filter(col("payload_bytes") >= min_revisit_bytes)
        files_with_revisits = files.join(
            _find_revisits(dedup_candidates, order_by), "archive", "left"
        )
        repartitioned = files_with_revisits.repartition(get_shuffle_partitions(spark))
        return materialize(
            map_archives(repartitioned, converter.convert, _REPORT_SCHEMA)
        )


def _find_revisits(captures: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Collect the duplicate captures in each ``archive``, with references to their originals.

    Each list is bounded by the number of captures in a single file.
    """
    sort_key = struct(*order_by).alias("order")
    capture = struct(sort_key, "archive", "offset", "record_id", "url", "date").alias(
        "capture"
    )
    payload_key = ["payload_digest", "payload_bytes"]
    keyed_captures = materialize(captures.select(*payload_key, capture))
    originals = keyed_captures.groupBy(*payload_key).agg(
        F.min("capture").alias("first"), count("*").alias("n")
    )
    duplicates = join_per_key(
        keyed_captures, originals.filter("n > 1"), payload_key
    ).filter("capture != first")
    revisit = struct("capture.offset", "first.record_id", "first.url", "first.date")
    return duplicates.groupBy("capture.archive").agg(
        collect_list(revisit).alias("revisits")
    )


@dataclass(frozen=True)
class _Converter:
    """Per-file logic for both passes: extracting capture metadata and writing the WARC file."""

    source: str
    target: str
    skip_damage: bool
    compression_level: int

    def captures(self, archive: str) -> Iterator[dict]:
        for record, fields in self._records(archive):
            if fields["WARC-Type"] == "response" and not record.truncated:
                headers, payload = split_http(record.block)
                yield {
                    "archive": archive,
                    "offset": record.offset,
                    "record_id": fields["WARC-Record-ID"],
                    "url": fields["WARC-Target-URI"],
                    "date": fields["WARC-Date"],
                    "http_headers": headers.decode("latin-1"),
                    "payload_bytes": len(payload),
                    "payload_digest": fields["WARC-Payload-Digest"],
                }

    def convert(self, archive: str, revisits: list[dict] | None) -> Iterator[dict]:
        originals_by_offset = {revisit["offset"]: revisit for revisit in revisits or ()}
        warc_name = f"{quote(self._name(archive), safe='')}.warc.gz"
        warcinfo_id = _make_record_id(warc_name)
        counts = dict.fromkeys(["n_records", "n_truncated", "skipped_bytes"], 0)
        with writing(f"{self.target}/{warc_name}") as stream:
            for record, fields in self._records(archive):
                if not counts["n_records"]:
                    warcinfo = _build_warcinfo_fields(
                        warc_name, warcinfo_id, fields["WARC-Date"]
                    )
                    stream.write(
                        serialize_record(
                            warcinfo, _WARCINFO_BLOCK, self.compression_level
                        )
                    )
                block, fields["WARC-Warcinfo-ID"] = record.block, warcinfo_id
                if original := originals_by_offset.get(record.offset):
                    block, fields = split_http(block)[
                        0
                    ], fields | _build_revisit_fields(original)
                stream.write(serialize_record(fields, block, self.compression_level))
                counts["n_records"] += 1
                counts["n_truncated"] += record.truncated
                counts["skipped_bytes"] += record.skipped_bytes
        yield {
            "archive": archive,
            "warc_name": warc_name,
            "n_revisits": len(originals_by_offset),
            **counts,
        }

    def _name(self, archive: str) -> str:
        """Return the file's relative path, which is stable if the collection is moved."""
        return archive.removeprefix(self.source).lstrip("/") or posixpath.basename(
            archive
        )

    def _records(self, archive: str) -> Iterator[tuple[ArcRecord, dict[str, str]]]:
        relative_path = self._name(archive)
        try:
            with reading(archive) as stream:
                for record in iter_arc_records(stream, self.skip_damage):
                    yield record, _build_record_fields(record, relative_path)
        except ArcError as error:
            raise ArcError(f"{archive}: {error}") from None


def _make_record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _build_record_fields(record: ArcRecord, file_name: str) -> dict[str, str]:
    url = _UNSAFE_FIELD_CHARS.sub(lambda match: quote(match[0]), record.url)
    content_type = _UNSAFE_FIELD_CHARS.sub("", record.content_type)
    payload = record.block
    if url.startswith(FILE_DESCRIPTION):
        record_type = "metadata"
    elif record.block.startswith(b"HTTP/"):
        record_type = "response"
        content_type = HTTP_RESPONSE
        payload = split_http(record.block)[1]
    else:
        record_type = "resource"
    date = f"{record.date.isoformat()}Z"
    payload_digest = digest(payload)
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": _make_record_id(
            f"{file_name} {record.offset} {url} {date} {payload_digest}"
        ),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "Content-Type": (
            content_type if "/" in content_type else "application/octet-stream"
        ),
    }
    if record_type != "metadata":
        fields["WARC-Payload-Digest"] = payload_digest
    if record.ip_address not in _NO_IP_ADDRESS:
        fields["WARC-IP-Address"] = record.ip_address
    if record.truncated:
        fields["WARC-Truncated"] = "unspecified"
    return fields


def _build_warcinfo_fields(warc_name: str, record_id: str, date: str) -> dict[str, str]:
    return {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Filename": warc_name,
        "Content-Type": "application/warc-fields",
    }


def _build_revisit_fields(original: dict) -> dict[str, str]:
    return {
        "WARC-Type": "revisit",
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["date"],
    }
