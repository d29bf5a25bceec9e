"""All web captures in these tests, including the corrupted ones, are synthetic."""

import gzip
import hashlib
import json
import random
import time
import tracemalloc
import zlib

from ledgerloom.llm.derivatives import derive_records
from ledgerloom.llm.warc import (
    Message,
    digest,
    verify_digest,
    read_warc,
    iter_file_records,
    write_warc,
)
from ledgerloom.llm.web_pages import parse_page
from ledgerloom.operators.rows import literal_table
from tests.llm.texts import with_clashing_columns

PAGE = (
    '<!DOCTYPE html><html><head><title>Caf&eacute;\n news</title><script>var t="</p>";</script><style>p{}</style>'
    '</head><body><!-- <a href="/hidden"> --><h1>Größe</h1><p>1 < 2 &amp; <b>bo</b>ld\ntext<br>'
    '<A title="a>b" HREF="/x?a=1&amp;b">link</a></p><a href=/y>more'
)


def response(name: str, body: bytes, *headers: tuple[str, str], **fields: str) -> bytes:
    block = Message("HTTP/1.1 200 OK", list(headers), body).to_bytes()
    warc_headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<urn:test:{name}>",
        "WARC-Date": "2020-02-02T02:02:02Z",
        "WARC-Target-URI": f"http://site.test/{name}",
        "WARC-Payload-Digest": digest(body),
        "Content-Length": str(len(block)),
    } | {field.replace("_", "-"): value for field, value in fields.items()}
    return Message(
        "WARC/1.0", [field for field in warc_headers.items() if field[1]], block
    ).to_bytes()


def derive(spark, *records: bytes | None):
    return derive_records(
        with_clashing_columns(literal_table(spark, zip(records), "record binary"))
    )


def test_parse_page_extracts_title_visible_text_and_links():
    assert parse_page(PAGE) == (
        "Café news",
        "Größe\n1 < 2 & bold text\nlink\nmore",
        ["/x?a=1&b", "/y"],
    )


def test_parses_malformed_html_in_linear_time():
    start_time = time.process_time()
    for fragment in (
        "<a ",
        "<p x='",
        "<!--",
        "<script>",
        "<title>",
        "<",
        "<a =  ",
        "</script ",
    ):
        parse_page(fragment * 100_000)
    assert time.process_time() - start_time < 5


def test_verifies_base32_and_hex_digests():
    assert digest(b"") == "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
    digests = [
        digest(b"a"),
        f"SHA-256:{hashlib.sha256(b'a').hexdigest()}",
        digest(b"b"),
        "crc:1",
        None,
    ]
    assert [verify_digest(value, b"a") for value in digests] == [
        True,
        True,
        False,
        None,
        None,
    ]


def test_derived_records_are_linked_to_their_source(spark):
    headers = [("Content-Type", "text/html"), ("Set-Cookie", "a"), ("Set-Cookie", "b")]
    source = response("page", PAGE.encode(), *headers, WARC_IP_Address="192.0.2.1")
    rows = derive(spark, source).collect()
    metadata, conversion = (Message.parse(row.record) for row in rows)
    for row, record in zip(rows, (metadata, conversion)):
        assert record.get("WARC-Refers-To") == row.refers_to == "<urn:test:page>"
        assert (record.get("WARC-Target-URI"), record.get("WARC-Date")) == (
            "http://site.test/page",
            row.warc_date,
        )
        assert (
            record.get("WARC-Block-Digest") == row.block_digest == digest(record.body)
        )
        assert record.declared_length() == row.content_length == len(record.body)
        assert (row.source_payload_digest, row.source_intact, row.problem) == (
            digest(PAGE.encode()),
            True,
            None,
        )
    payload = json.loads(metadata.body)
    assert list(map(tuple, payload["warc_headers"])) == Message.parse(source).fields
    assert list(map(tuple, payload["http_headers"])) == headers
    assert (
        payload["conversion_record_id"]
        == conversion.get("WARC-Record-ID")
        != metadata.get("WARC-Record-ID")
    )
    assert (payload["http_status"], payload["title"]) == (200, "Café news")
    assert conversion.body.decode() == parse_page(PAGE).text


def test_decodes_transfer_content_and_character_encodings(spark):
    compressed = gzip.compress(b"<p>packed</p>")
    chunked = b"4\r\n%s\r\n%x\r\n%s\r\n0\r\n\r\n" % (
        compressed[:4],
        len(compressed) - 4,
        compressed[4:],
    )
    records = [
        response(
            "a", chunked, ("Transfer-Encoding", "chunked"), ("Content-Encoding", "gzip")
        ),
        response(
            "b",
            "né <b>".encode("latin-1"),
            ("content-type", "text/plain; charset=ISO-8859-1"),
        ),
        response("c", "<meta charset='cp1251'>да".encode("cp1251")),
        response("d", b"bad \xff", ("Content-Type", "text/html; charset=unheard-of")),
        response("e", b""),
        response("f", b"<p>word " * 200_000),
    ]
    conversions = (
        derive(spark, *records)
        .filter("warc_type = 'conversion'")
        .orderBy("refers_to")
        .collect()
    )
    texts = [Message.parse(row.record).body.decode() for row in conversions]
    assert texts == [
        "packed",
        "né <b>",
        "да",
        "bad �",
        "",
        "\n".join(["word"] * 200_000),
    ]


def test_reports_malformed_and_unsupported_records(spark):
    def collect_statuses(record: bytes | None) -> list[tuple]:
        return (
            derive(spark, record)
            .select("warc_type", "source_intact", "problem")
            .collect()
        )

    assert (
        collect_statuses(None)
        == collect_statuses(b"\xff junk")
        == [(None, None, "not a WARC record")]
    )
    assert (
        collect_statuses(response("a", b"x", WARC_Type="request"))
        == derive(spark).collect()
        == []
    )
    assert collect_statuses(
        response("b", b"GIF89a", ("Content-Type", "image/gif"))
    ) == [("metadata", True, None)]
    assert collect_statuses(response("c", b"some text")[:-2])[1] == (
        "conversion",
        False,
        "the record is cut short",
    )
    assert collect_statuses(response("d", b"xyz", ("Content-Encoding", "br"))) == [
        ("metadata", True, "cannot undo content encoding br")
    ]
    minimal_record = response("e", b"x", WARC_Record_ID="", WARC_Payload_Digest="")
    duplicates_df = derive(spark, minimal_record, minimal_record)
    assert (duplicates_df.count(), duplicates_df.distinct().count()) == (4, 2)
    assert duplicates_df.select("source_payload_digest", "source_intact").first() == (
        digest(b"x"),
        None,
    )


def test_warc_round_trip_preserves_records(spark, tmp_path):
    records = [response(str(n), b"text\r\n\r\nWARC/1.0\r\n\xff" * n) for n in range(5)]
    members = [gzip.compress(record + b"\r\n\r\n") for record in records]
    (tmp_path / "whole.warc.gz").write_bytes(b"".join(members))
    (tmp_path / "broken.warc.gz").write_bytes(b"".join(members[:2]) + members[2][:15])
    (tmp_path / "plain.warc").write_bytes(
        b"\r\n\r\n".join([records[0], b"stray", *records[1:]])
    )

    def read_records(name: str) -> list[bytes]:
        return [row.record for row in read_warc(spark, str(tmp_path / name)).collect()]

    assert read_records("whole.warc.gz") == records
    assert read_records("broken.warc.gz") == [*records[:2], b""]
    assert read_records("plain.warc") == [records[0], b"stray\r\n\r\n", *records[1:]]
    write_warc(
        read_warc(spark, str(tmp_path / "whole.warc.gz")), str(tmp_path / "copy")
    )
    assert read_records("copy") == records
    derived_df = derive_records(read_warc(spark, str(tmp_path / "plain.warc")))
    write_warc(derived_df, str(tmp_path / "derived"))
    assert read_records("derived") == [
        row.record for row in derived_df.collect() if row.record
    ]


def test_writes_one_gzip_member_per_record(spark, tmp_path):
    records = [
        response("small", b"\0\xff\n"),
        response("large", b"x" * (17 << 20)),
        response("empty", b""),
    ]
    df = spark.createDataFrame(zip([*records, None]), "record binary").coalesce(1)
    write_warc(df, str(tmp_path / "packed"))
    write_warc(df, str(tmp_path / "plain"), compress=False)
    remaining = next(tmp_path.glob("packed/part-*")).read_bytes()
    members = []
    while remaining:
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        members.append(decompressor.decompress(remaining))
        assert decompressor.eof
        remaining = decompressor.unused_data
    assert list(filter(None, members)) == [record + b"\r\n\r\n" for record in records]
    assert next(tmp_path.glob("plain/part-*")).read_bytes() == b"".join(members)
    assert [
        row.record for row in read_warc(spark, str(tmp_path / "packed")).collect()
    ] == records


def test_corrupt_gzip_member_does_not_affect_other_records():
    records = [
        response(str(n), random.Random(n).randbytes(30_000).hex().encode())
        for n in range(4)
    ]
    first, second, *rest = (gzip.compress(record + b"\r\n\r\n") for record in records)
    for corrupted in (
        second[:2],
        second[:500],
        second[:-3],
        second[40:],
        second[:900] + bytes(50) + second[950:],
    ):
        actual = list(
            iter_file_records(memoryview(b"".join([first, corrupted, *rest])))
        )
        assert (actual[0], actual[-2:]) == (records[0], records[2:])
        assert set(actual) - set(records)


def test_records_can_span_or_share_gzip_members():
    records = [response(str(n), random.Random(n).randbytes(20_000)) for n in range(4)]
    archive = b"".join(record + b"\r\n\r\n" for record in records)
    for step in (777, len(archive)):
        compressed = b"".join(
            gzip.compress(archive[start : start + step])
            for start in range(0, len(archive), step)
        )
        assert list(iter_file_records(memoryview(compressed))) == records
    assert list(iter_file_records(memoryview(b""))) == []


def test_oversized_content_length_does_not_preallocate_memory():
    record = response("a", b"short", Content_Length="9999999999")
    tracemalloc.start()
    try:
        assert list(iter_file_records(memoryview(record))) == [record]
        assert tracemalloc.get_traced_memory()[1] < 20 << 20
    finally:
        tracemalloc.stop()
