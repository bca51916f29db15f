"""Parser for ARC file format versions 1 and 2.

A record consists of a header line and a content block of the declared length. The first record of
a file has a ``filedesc:`` URL, and its block starts with the format version of subsequent headers.
"""

import re
from collections.abc import Iterator
from datetime import datetime
from typing import BinaryIO, NamedTuple

from tillbook.llm.warc.files import read_up_to

FILE_DESCRIPTION = "filedesc:"

_MAX_LINE_BYTES = 2**24

# Headers in both versions start with URL, IP address and date. Old crawlers left spaces in URLs.
_IP_AND_DATE = re.compile(r" ([0-9A-Fa-f.:]{2,45}|-) ([0-9]{12}(?:[0-9]{2}){0,2}) ")

# Fields after the date: content type and length. Version 2 adds result code, checksum, redirect
# location, offset and file name between them.
_HEADER_SUFFIX_BY_VERSION = {
    1: re.compile(r"(?P<type>.*) (?P<length>[0-9]{1,18})"),
    2: re.compile(
        r"(?P<type>.*) (?:[0-9]+|-) \S+ \S+ [0-9]+ \S+ (?P<length>[0-9]{1,18})"
    ),
}


class ArcError(ValueError):
    """Raised when a file does not follow the ARC format."""


class ArcRecord(NamedTuple):
    """An ARC record starting at byte ``offset`` of the decompressed file.

    ``truncated`` is true if the file ended mid-record. ``skipped_bytes`` counts the unparseable
    bytes between this record and the next.
    """

    offset: int
    url: str
    ip_address: str
    date: datetime
    content_type: str
    block: bytes
    truncated: bool
    skipped_bytes: int = 0


def iter_arc_records(
    stream: BinaryIO, skip_damage: bool = False
) -> Iterator[ArcRecord]:
    """Yield the records of one or more concatenated ARC files.

    Raises ``ArcError`` on a malformed header line or truncated block. With ``skip_damage``, parsing
    resumes at the next valid header line, and a truncated block is returned as is.
    """
    version, offset, previous = None, 0, None
    while line := stream.readline(_MAX_LINE_BYTES):
        start, offset = offset, offset + len(line)
        if line.isspace():
            continue
        header = _parse_header(line.decode("utf-8", "replace").rstrip("\r\n"), version)
        if not header:
            if not (skip_damage and previous):
                raise ArcError(f"no header line at byte {start}")
            previous = previous._replace(
                skipped_bytes=previous.skipped_bytes + len(line)
            )
            continue
        if previous:
            yield previous
        *fields, length = header
        block = read_up_to(stream, length)
        previous = ArcRecord(start, *fields, block, len(block) < length)
        offset += len(block)
        if previous.truncated and not skip_damage:
            raise ArcError(
                f"the record at byte {start} has {len(block)} of {length} bytes"
            )
        if previous.url.startswith(FILE_DESCRIPTION):
            version = _parse_version(block)
    if previous:
        yield previous


def _parse_version(version_block: bytes) -> int:
    version = version_block.split(b" ", 1)[0]
    if version not in (b"1", b"2"):
        raise ArcError(f"unknown version {version[:20]!r}")
    return int(version)


def _parse_header(
    line: str, version: int | None
) -> tuple[str, str, datetime, str, int] | None:
    match = _IP_AND_DATE.search(line)
    versions = (
        (2, 1) if line.startswith(FILE_DESCRIPTION) else (version,) if version else ()
    )
    for candidate_version in versions if match else ():
        if suffix := _HEADER_SUFFIX_BY_VERSION[candidate_version].fullmatch(
            line, match.end()
        ):
            timestamp = match[2].ljust(14, "0")
            try:
                date = datetime.fromisoformat(f"{timestamp[:8]}T{timestamp[8:14]}")
            except ValueError:
                return None
            return (
                line[: match.start()],
                match[1],
                date,
                suffix["type"],
                int(suffix["length"]),
            )
    return None
