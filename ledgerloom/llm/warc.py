"""Parse web archive (WARC, ISO 28500) records, and read and write them as DataFrames of one binary `record` per row."""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from ledgerloom.llm.corpus import apply_text_settings

_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_HEADER_CONTINUATION = re.compile(r"\r?\n[ \t]+")
_BATCH_BYTES = 4 << 20
_GZIP_MAGIC = re.compile(rb"\x1f\x8b\x08")
_GZIP_WBITS = zlib.MAX_WBITS | 16


class Message(NamedTuple):
    """A start line, header fields and a body. Represents either a WARC record or the HTTP response it contains."""

    first_line: str
    fields: list[tuple[str, str]]
    body: bytes

    @classmethod
    def parse(cls, raw: bytes) -> "Message":
        header, *body = _BLANK_LINE.split(raw, maxsplit=1)
        first_line, *lines = _HEADER_CONTINUATION.sub(
            " ", header.decode(errors="replace")
        ).split("\n")
        fields = [
            (name.strip(), value.strip())
            for name, colon, value in (x.partition(":") for x in lines)
            if colon
        ]
        return cls(first_line.strip(), fields, b"".join(body))

    def get(self, name: str) -> str | None:
        """Return the first value of a header field, matching its name case-insensitively."""
        name = name.lower()
        return next(
            (value for field, value in self.fields if field.lower() == name), None
        )

    def declared_length(self) -> int | None:
        length = self.get("Content-Length") or ""
        return int(length) if re.fullmatch(r"[0-9]{1,10}", length) else None

    def to_bytes(self) -> bytes:
        lines = [
            self.first_line,
            *(f"{name}: {value}" for name, value in self.fields),
            "",
            "",
        ]
        return "\r\n".join(lines).encode() + self.body


def digest(content: bytes) -> str:
    """Compute a digest in the conventional WARC format: base32-encoded SHA-1."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def verify_digest(expected: str | None, content: bytes) -> bool | None:
    """Check a base32 or hex digest against the content. Return None if it is missing or its algorithm is unknown."""
    algorithm, _, value = (expected or "").lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, content).digest()
    return value == actual.hex() or value.rstrip("=") == base64.b32encode(
        actual
    ).decode().lower().rstrip("=")


class _GzipMemberReader(io.RawIOBase):
    """A stream that decompresses consecutive gzip members from `start`, which tracks the current member's offset."""

    def __init__(self, data: memoryview, start: int):
        self._stored = data
        self._position = start
        self.start = start
        self._member = zlib.decompressobj(_GZIP_WBITS)

    @property
    def is_finished(self) -> bool:
        return self._member.eof and self._position == len(self._stored)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        decompressed = b""
        while not decompressed and not self.is_finished:
            if self._member.eof:
                self.start, self._member = self._position, zlib.decompressobj(
                    _GZIP_WBITS
                )
            chunk = self._stored[
                self._position : self._position + io.DEFAULT_BUFFER_SIZE
            ]
            decompressed = self._member.decompress(chunk, len(buffer))
            self._position += len(chunk) - len(
                self._member.unused_data or self._member.unconsumed_tail
            )
            if not (chunk or decompressed or self._member.eof):
                raise EOFError("the last gzip member is cut short")
        buffer[: len(decompressed)] = decompressed
        return len(decompressed)


def _read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to `length` bytes in chunks, so a corrupt length cannot trigger an oversized allocation."""
    chunks = []
    while length and (chunk := stream.read(min(length, _BATCH_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def split_records(stream: BinaryIO) -> Iterator[bytes]:
    """Split an archive into records using their Content-Length. Any data between records is yielded separately."""
    lines = []
    try:
        while line := stream.readline():
            if line.startswith(b"WARC/") and lines:
                yield b"".join(lines)
                lines = []
            if lines or line.strip():
                lines.append(line)
            if lines and not line.strip() and lines[0].startswith(b"WARC/"):
                header = b"".join(lines)
                yield header + _read_up_to(
                    stream, Message.parse(header).declared_length() or 0
                )
                lines = []
    except (EOFError, gzip.BadGzipFile, zlib.error):
        lines.append(b"")
    if lines:
        yield b"".join(lines)


def iter_file_records(data: memoryview) -> Iterator[bytes]:
    """Apply `split_records` to a plain or gzipped file's bytes. After a corrupt gzip member, resume at the next one."""
    match = _GZIP_MAGIC.match(data)
    if not match:
        yield from split_records(io.BufferedReader(pa.BufferReader(data)))
    while match:
        reader = _GzipMemberReader(data, match.start())
        yield from split_records(io.BufferedReader(reader))
        match = (
            None if reader.is_finished else _GZIP_MAGIC.search(data, reader.start + 1)
        )


def _split_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            records, size = [], 0
            for record in iter_file_records(memoryview(content.as_buffer())):
                records.append(record)
                size += len(record)
                if size >= _BATCH_BYTES:
                    yield pa.record_batch(
                        {"path": [path] * len(records), "record": records}
                    )
                    records, size = [], 0
            if records:
                yield pa.record_batch(
                    {"path": [path] * len(records), "record": records}
                )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped archives under a path into a DataFrame with `path` and `record` columns.

    Each task holds one raw file in memory, which Spark limits to 2 GB. Data outside any record and each corrupt section
    of a compressed file produce a row with an invalid record. Subsequent gzip members are still read.
    """
    files = apply_text_settings(spark.read.format("binaryFile").load(path))
    return files.select("path", "content").mapInArrow(
        _split_files, "path string, record binary"
    )


def _gzip_without_trailing_zero(record: bytes) -> bytes:
    """Compress a record as a gzip member, omitting the trailing zero byte that Spark writes as the row separator.

    A member ends with the most significant byte of its uncompressed size. At 16 MB and above that byte may be nonzero,
    in which case an empty member is appended.
    """
    member = zlib.compress(record + b"\r\n\r\n", wbits=_GZIP_WBITS)
    return (member + zlib.compress(b"", wbits=_GZIP_WBITS) if member[-1] else member)[
        :-1
    ]


def write_warc(records: DataFrame, path: str, compress: bool = True) -> None:
    """Write each non-null `record` to a new folder, with one archive per partition, named as Spark part files.

    Each record is a separate gzip member, as the standard recommends, so other tools can seek to a record and
    corruption in one record does not affect the others.
    """

    @arrow_udf("binary")
    def gzip_records(batch: pa.Array) -> pa.Array:
        return pa.array(
            map(_gzip_without_trailing_zero, batch.to_pylist()), pa.binary()
        )

    record = col("record").cast("binary")
    content, separator = (
        (gzip_records(record), "\0") if compress else (record, "\r\n\r\n")
    )
    apply_text_settings(records).filter(record.isNotNull()).select(
        content.cast("string")
    ).write.text(path, lineSep=separator)
