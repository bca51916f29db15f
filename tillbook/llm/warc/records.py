"""Serialize and parse WARC 1.1 records, and read WARC files into a DataFrame."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillbook.llm.warc.files import list_archives, map_archives, read_up_to, reading

HTTP_RESPONSE = "application/http;msgtype=response"

_END_OF_HTTP_HEADERS = re.compile(rb"\n\r?\n")
_END_OF_RECORD = b"\r\n\r\n"
_GZIP_WBITS = 31

# WARC header fields exposed as columns.
_FIELD_TO_COLUMN = {
    "warc-type": "record_type",
    "warc-record-id": "record_id",
    "warc-date": "date",
    "warc-target-uri": "url",
    "content-type": "content_type",
    "warc-payload-digest": "payload_digest",
    "warc-refers-to": "refers_to",
}
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        **dict.fromkeys(_FIELD_TO_COLUMN.values(), pa.string()),
        "http_headers": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
        "is_intact": pa.bool_(),
    }
)


class WarcError(ValueError):
    """Raised when a file does not follow the WARC format."""


def digest(content: bytes) -> str:
    """Return the Base32 SHA-1 digest with the ``sha1:`` prefix used in WARC fields."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP message into its headers (including the trailing blank line) and payload."""
    match = _END_OF_HTTP_HEADERS.search(block)
    header_end = match.end() if match else len(block)
    return block[:header_end], block[header_end:]


def serialize_record(
    fields: Mapping[str, str], block: bytes, compression_level: int
) -> bytes:
    """Serialize a record as a separate gzip member, so that readers can seek to it."""
    fields = {
        **fields,
        "WARC-Block-Digest": digest(block),
        "Content-Length": len(block),
    }
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    record = b"".join([f"WARC/1.1\r\n{header}\r\n".encode(), block, _END_OF_RECORD])
    return zlib.compress(record, compression_level, _GZIP_WBITS)


def iter_warc_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields (with lowercase names) and content block."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise WarcError(f"a record starts with {line[:20]!r}")
        fields, name = {}, None
        while line := stream.readline().decode("utf-8", "replace").rstrip("\r\n"):
            if name and line[0] in " \t":
                fields[name] += " " + line.strip()
            else:
                name, _, value = line.partition(":")
                fields[name := name.lower()] = value.strip()
        block = read_up_to(stream, int(fields.get("content-length", 0)))
        if stream.read(len(_END_OF_RECORD)) != _END_OF_RECORD:
            raise WarcError(
                f"record {fields.get('warc-record-id')} is not of its declared length"
            )
        yield fields, block


def read_warc(spark: SparkSession, path: str, with_payloads: bool = True) -> DataFrame:
    """Read the WARC files under ``path`` into a DataFrame with one row per record.

    ``payload`` and ``payload_bytes`` describe the payload stored in the record itself, which is
    empty for a revisit. ``is_intact`` is true if the declared SHA-1 digests match the content.
    """

    def read_records(archive: str) -> Iterator[dict]:
        with reading(archive) as stream:
            for fields, block in iter_warc_records(stream):
                is_http = fields.get("content-type", "").startswith("application/http")
                headers, payload = split_http(block) if is_http else (b"", block)
                digest_inputs = {"warc-block-digest": block}
                if fields.get("warc-type") != "revisit":
                    digest_inputs["warc-payload-digest"] = payload
                yield {
                    "archive": archive,
                    **{
                        column: fields.get(field)
                        for field, column in _FIELD_TO_COLUMN.items()
                    },
                    "http_headers": headers.decode("latin-1"),
                    "payload_bytes": len(payload),
                    "payload": payload if with_payloads else None,
                    "is_intact": all(
                        fields[field] == digest(content)
                        for field, content in digest_inputs.items()
                        if fields.get(field, "").startswith("sha1:")
                    ),
                }

    return map_archives(list_archives(spark, path), read_records, _RECORD_SCHEMA)
