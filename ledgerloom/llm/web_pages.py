"""Decode HTTP responses and extract their readable text, title and links. All regexes run in linear time on any input."""

import html
import io
import re
import zlib
from typing import NamedTuple

from ledgerloom.llm.warc import Message

# Payloads that decompress beyond this size are reported instead of converted, as they are likely decompression bombs.
MAX_INFLATED_BYTES = 256 << 20

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_BLOCK_TAGS = (
    "p|br|li|div|h[1-6]|ul|ol|dl|dt|dd|tr|td|th|table|article|aside|blockquote|body|footer|form|header|hr|main|nav|pre"
    "|section"
)
_NON_CONTENT = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|(script|style|template)(?=[\s/>]).*?(?:</\1\s*>|\Z))",
    re.I | re.S,
)
_TITLE = re.compile(
    rf"<title(?=[\s>]){_ATTRIBUTES}>?(.*?)(?:</title\s*>|\Z)", re.I | re.S
)
_BLOCK = re.compile(rf"</?(?:{_BLOCK_TAGS})(?=[\s/>]){_ATTRIBUTES}>?", re.I)
_TAG = re.compile(rf"<[A-Za-z/!?]{_ATTRIBUTES}>?")
_ANCHOR = re.compile(rf"<[Aa](\s{_ATTRIBUTES})")
_HREF = re.compile(r"""\shref\s*+=\s*+(?:"([^"]*)|'([^']*)|(\S+))""", re.I)
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.I)


class Page(NamedTuple):
    title: str | None
    text: str
    links: list[str]


def _decode_chunked(body: bytes) -> bytes:
    """Decode chunked transfer encoding, if present. Some crawlers store the decoded body but keep the header."""
    stream, chunks = io.BytesIO(body), []
    while chunk_header := re.fullmatch(
        rb"([0-9A-Fa-f]{1,8})(?:;[^\n]*)? *\r?\n", stream.readline()
    ):
        chunks.append(stream.read(int(chunk_header[1], 16)))
        stream.readline()
    return b"".join(chunks) if chunks else body


def decode_http_body(response: Message) -> bytes:
    """Decode the body's transfer and content encodings. Raises ValueError if decoding fails."""
    is_chunked = "chunked" in (response.get("Transfer-Encoding") or "").lower()
    body = _decode_chunked(response.body) if is_chunked else response.body
    encoding = (response.get("Content-Encoding") or "identity").lower()
    if encoding == "identity":
        return body
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 32)
    try:
        decompressed = decompressor.decompress(body, MAX_INFLATED_BYTES)
    except zlib.error as error:
        raise ValueError(f"cannot undo content encoding {encoding}") from error
    if not decompressor.eof:
        raise ValueError("the compressed payload is cut short or too large")
    return decompressed


def decode_text(body: bytes, content_type: str) -> str:
    """Decode using the Content-Type charset, falling back to one declared at the start of the page, then UTF-8."""
    charset_match = _CHARSET.search(content_type) or _CHARSET.search(
        body[:1024].decode("latin-1")
    )
    try:
        text = body.decode(
            charset_match[1] if charset_match else "utf-8", errors="replace"
        )
    except (LookupError, UnicodeError):
        text = body.decode(errors="replace")
    return text.removeprefix("\ufeff")


def _normalize_text(markup: str) -> str:
    return " ".join(html.unescape(markup).split())


def parse_page(markup: str) -> Page:
    """Parse an HTML page. The text has one line per block element and excludes scripts, styles, comments and title."""
    visible_html = _NON_CONTENT.sub("", markup).replace("\n", " ")
    title_match = _TITLE.search(visible_html)
    href_matches = filter(None, map(_HREF.search, _ANCHOR.findall(visible_html)))
    lines = _TAG.sub("", _BLOCK.sub("\n", _TITLE.sub("", visible_html))).split("\n")
    return Page(
        title=_normalize_text(title_match[1]) if title_match else None,
        text="\n".join(filter(None, map(_normalize_text, filter(None, lines)))),
        links=[html.unescape(match[match.lastindex]) for match in href_matches],
    )
