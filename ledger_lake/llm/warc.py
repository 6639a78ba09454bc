"""Read WARC archives (ISO 28500), uncompressed or gzipped per record, tolerating corrupt data."""

import re
import zlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledger_lake.sources import files

_PLAIN_START = b"WARC/"
_GZIP_START = b"\x1f\x8b\x08"
_CONTENT_LENGTH = re.compile(rb"\r\nContent-Length:[ \t]*(\d{1,18})", re.IGNORECASE)
_TARGET_URI = re.compile(rb"\r\nWARC-Target-URI:[ \t]*([^\r\n]*)", re.IGNORECASE)
_BLANK_LINE = b"\r\n\r\n"
_MAX_HEADER_BYTES = 1 << 16
_INFLATE_CHUNK_BYTES = 1 << 13


def read_archives(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively read a directory's WARC files as ``archive`` (relative path) and ``content``.

    Each task holds one file in memory. By convention, WARC files are at most about 1 GB.
    """
    fs, path = files.resolve_path(spark, directory)
    depth = fs.makeQualified(path).depth()
    options = {"pathGlobFilter": "*.{warc,warc.gz}", "recursiveFileLookup": "true"}
    archives = spark.read.options(**options).load(
        files.escape_glob(directory), "binaryFile"
    )
    relative_path = F.regexp_replace(
        "path", f"^[^/]*(//[^/]*)?(/[^/]+){{{depth}}}/", ""
    )
    return archives.select(relative_path.alias("archive"), "content")


def split_records(content: bytes) -> Iterator[tuple[int, int, str | None]]:
    """Yield the start offset, end offset and target URI of each record, covering every byte.

    Records are yielded in order. A corrupt byte range, up to the next valid record, is yielded as
    one record without a URI, as is an empty archive.
    """
    previous_end = 0
    for start, end, header in _iter_valid_records(content, _is_uncompressed(content)):
        if start > previous_end:
            yield previous_end, start, None
        uri_match = _TARGET_URI.search(header)
        yield start, end, uri_match[1].decode(errors="replace") if uri_match else None
        previous_end = end
    if previous_end < len(content) or not content:
        yield previous_end, len(content), None


def _is_uncompressed(content: bytes) -> bool:
    """Detect an uncompressed archive from its magic bytes, then its trailer, then its records."""
    if content.startswith((_PLAIN_START, _GZIP_START)):
        return content.startswith(_PLAIN_START)
    if content.endswith(_BLANK_LINE):
        return True
    members = _iter_valid_records(content, is_plain=False)
    return not any(header.startswith(_PLAIN_START) for _, _, header in members)


def _iter_valid_records(
    content: bytes, is_plain: bool
) -> Iterator[tuple[int, int, bytes]]:
    """Yield the start offset, end offset and header of each valid record."""
    magic_bytes, read_record = (
        (_PLAIN_START, _read_uncompressed)
        if is_plain
        else (_GZIP_START, _read_compressed)
    )
    search_from = 0
    while (start := content.find(magic_bytes, search_from)) >= 0:
        if record := read_record(content, start):
            yield start, *record
        search_from = record[0] if record else start + 1


def _read_uncompressed(content: bytes, start: int) -> tuple[int, bytes] | None:
    """Return the end offset and header of the plain record at ``start``, or None if invalid."""
    header_end = content.find(_BLANK_LINE, start, start + _MAX_HEADER_BYTES)
    if not (
        length_match := _CONTENT_LENGTH.search(content, start, max(header_end, start))
    ):
        return None
    body_end = header_end + len(_BLANK_LINE) + int(length_match[1])
    if not content.startswith(_BLANK_LINE, body_end):
        return None
    return body_end + len(_BLANK_LINE), content[start:header_end]


def _read_compressed(content: bytes, start: int) -> tuple[int, bytes] | None:
    """Return the end offset and header of the gzip member at ``start``, or None if invalid."""
    decompressor = zlib.decompressobj(wbits=zlib.MAX_WBITS | 16)
    header_buffer = b""
    for offset in range(start, len(content), _INFLATE_CHUNK_BYTES):
        chunk = content[offset : offset + _INFLATE_CHUNK_BYTES]
        try:
            header_buffer += decompressor.decompress(chunk)[
                : _MAX_HEADER_BYTES - len(header_buffer)
            ]
        except zlib.error:
            return None
        if decompressor.eof:
            end = offset + len(chunk) - len(decompressor.unused_data)
            return end, header_buffer.partition(_BLANK_LINE)[0]
    return None
