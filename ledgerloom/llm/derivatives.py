"""Derive metadata and plain-text records from WARC response records without a shuffle."""

import json
import re
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom.llm.corpus import apply_text_settings
from ledgerloom.llm.warc import Message, digest, verify_digest
from ledgerloom.llm.web_pages import Page, decode_text, decode_http_body, parse_page

DERIVED_COLUMNS = (
    "warc_type string, record_id string, refers_to string, target_uri string, warc_date string, content_length long, "
    "block_digest string, source_payload_digest string, source_intact boolean, problem string, record binary"
)

_STATUS_LINE = re.compile(r"HTTP/\S+ +([0-9]{3})")


def _make_record_id(name: str) -> str:
    """Build a deterministic record id from `name`, so that task retries write identical records."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"


def _extract_page(response: Message) -> Page | None:
    """Extract the page from an HTTP response, or return None for non-text content. Raise ValueError if unreadable."""
    if not _STATUS_LINE.match(response.first_line):
        raise ValueError("not an HTTP response")
    content_type = (response.get("Content-Type") or "text/html").lower()
    if "html" not in content_type and not content_type.startswith("text/"):
        return None
    text = decode_text(decode_http_body(response), content_type)
    return parse_page(text) if "html" in content_type else Page(None, text, [])


class _Capture:
    """A parsed WARC response record that generates its metadata and conversion records."""

    def __init__(self, record: Message, length: int):
        self.record, block = record, record.body[:length]
        self.response = Message.parse(block)
        self.source_id = record.get("WARC-Record-ID") or _make_record_id(
            digest(record.to_bytes())
        )
        self.target_uri = record.get("WARC-Target-URI")
        self.date = record.get("WARC-Date")

        digest_inputs = {
            "WARC-Block-Digest": block,
            "WARC-Payload-Digest": self.response.body,
        }
        self.block_digest, self.payload_digest = (
            record.get(header) or digest(data) for header, data in digest_inputs.items()
        )
        digest_checks = {
            verify_digest(record.get(header), data)
            for header, data in digest_inputs.items()
        } - {None}
        self.is_intact = all(digest_checks) if digest_checks else None

        self.page = None
        self.problem = "the record is cut short" if len(block) < length else None
        try:
            self.page = _extract_page(self.response)
        except ValueError as error:
            self.problem = self.problem or str(error)

    def derived_rows(self) -> Iterator[dict]:
        status_match = _STATUS_LINE.match(self.response.first_line)
        conversion_id = self.page and self._derived_id("conversion")
        metadata = {
            "warc_headers": self.record.fields,
            "http_status": status_match and int(status_match[1]),
            "http_headers": self.response.fields if status_match else [],
            "block_digest": self.block_digest,
            "payload_digest": self.payload_digest,
            "payload_length": len(self.response.body),
            "title": self.page and self.page.title,
            "links": self.page.links if self.page else [],
            "conversion_record_id": conversion_id,
        }
        yield self._row(
            "metadata", "application/json", json.dumps(metadata), conversion_id
        )
        if self.page:
            yield self._row("conversion", "text/plain; charset=utf-8", self.page.text)

    def _derived_id(self, warc_type: str) -> str:
        return _make_record_id(f"{self.source_id}#{warc_type}")

    def _row(
        self,
        warc_type: str,
        content_type: str,
        content: str,
        concurrent_id: str | None = None,
    ) -> dict:
        block = content.encode(errors="replace")
        record_id = self._derived_id(warc_type)
        headers = {
            "WARC-Type": warc_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": self.date,
            "WARC-Target-URI": self.target_uri,
            "WARC-Refers-To": self.source_id,
            "WARC-Concurrent-To": concurrent_id,
            "WARC-Source-Payload-Digest": self.payload_digest,
            "WARC-Block-Digest": digest(block),
            "Content-Type": content_type,
            "Content-Length": str(len(block)),
        }
        return {
            "warc_type": warc_type,
            "record_id": record_id,
            "refers_to": self.source_id,
            "target_uri": self.target_uri,
            "warc_date": self.date,
            "content_length": len(block),
            "block_digest": headers["WARC-Block-Digest"],
            "source_payload_digest": self.payload_digest,
            "source_intact": self.is_intact,
            "problem": self.problem,
            "record": Message(
                "WARC/1.1", [header for header in headers.items() if header[1]], block
            ).to_bytes(),
        }


def _derive_from_record(raw: bytes | None) -> Iterator[dict]:
    record = Message.parse(raw or b"")
    length = record.declared_length()
    if not record.first_line.startswith("WARC/") or length is None:
        yield {
            "refers_to": record.get("WARC-Record-ID"),
            "problem": "not a WARC record",
        }
    elif (record.get("WARC-Type") or "").lower() == "response":
        yield from _Capture(record, length).derived_rows()


def derive_records(records: DataFrame) -> DataFrame:
    """Derive a metadata record for each response in the binary `record` column, plus a conversion record for text.

    Both reference the response by id and copy its target URI, date and payload digest. The metadata is JSON containing
    all of the response's WARC and HTTP headers in order, its digests, title and links, and the conversion record id.
    The conversion record contains the page's plain text. The output schema is `DERIVED_COLUMNS`: `record` is ready for
    `write_warc`, and `source_intact` indicates whether the response's digests are valid, or is null if it has none.

    Other record types are skipped. A null or malformed record produces a single error row with `problem` set. A
    truncated or unreadable response produces whatever could be derived, also with `problem` set. Missing ids and
    digests are computed from the content. Duplicate rows produce identical records, and other columns are ignored.
    """
    schema = to_arrow_schema(StructType.fromDDL(DERIVED_COLUMNS))

    def derive_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [
                    row
                    for raw in batch[0].to_pylist()
                    for row in _derive_from_record(raw)
                ],
                schema,
            )

    return (
        apply_text_settings(records)
        .select(records["record"].cast("binary"))
        .mapInArrow(derive_batches, DERIVED_COLUMNS)
    )
