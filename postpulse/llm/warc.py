"""Derived WARC records: metadata and plain text for archived web responses.

Each response gives a metadata record with its source headers, digests and links,
and a conversion record with its text.  Both refer to the response by its
identifier.  Identifiers of derived records follow from it, so that a repeated run
writes the same records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame

SCHEMA = (
    "record_id string, warc_type string, refers_to string, target_uri string, warc_date string, "
    "content_type string, block_digest string, content binary, record binary"
)
BLOCK_TAGS = frozenset(
    "address article aside blockquote br dd div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 "
    "h5 h6 header hr li main nav ol p pre section table tbody td tfoot th thead title tr ul".split()
)
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript)\b.*?(?:</\1\s*>|\Z)|</?([a-z][a-z0-9]*)[^>]*>|<[!?][^>]*>",
    re.S | re.I,
)
TITLE = re.compile(r"<title[^>]*>(.*?)</title", re.S | re.I)
LINK = re.compile(r"""<a\s[^>]*?href\s*=\s*["']([^"'>]*)""", re.I)
CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.I)


class Response(NamedTuple):
    """An HTTP response as archived: status line, headers in order, body as sent."""

    status: str
    headers: list[tuple[str, str]]
    payload: bytes

    def header(self, name: str) -> str:
        return next((v for k, v in self.headers if k.lower() == name), "")


def digest(data: bytes) -> str:
    """A labelled SHA-1 digest in base 32, as WARC headers have it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def parse_response(block: bytes) -> Response:
    head, _, payload = block.partition(b"\r\n\r\n")
    status, *lines = head.decode("latin-1").split("\r\n")
    pairs = (line.partition(":") for line in lines if ":" in line)
    return Response(status, [(k.strip(), v.strip()) for k, _, v in pairs], payload)


def body_text(response: Response) -> str | None:
    """The decoded body of an HTML or plain-text response; None for other types and broken bodies."""
    kind, body = response.header("content-type"), response.payload
    if kind and not re.match(r"text/(html|plain)|application/xhtml", kind.strip(), re.I):
        return None
    try:
        if "chunked" in response.header("transfer-encoding").lower():
            parts, rest = [], body
            while (size := int(rest.partition(b"\r\n")[0].split(b";")[0], 16)) > 0:
                rest = rest.partition(b"\r\n")[2]
                parts.append(rest[:size])
                rest = rest[size + 2 :]
            body = b"".join(parts)
        encoding = response.header("content-encoding").lower()
        if encoding in ("gzip", "x-gzip"):
            body = gzip.decompress(body)
        elif encoding == "deflate":
            body = zlib.decompress(body)
    except (ValueError, OSError, EOFError, zlib.error):
        return None
    charset = CHARSET.search(kind)
    try:
        text = body.decode(charset[1] if charset else "utf-8", "replace")
        return text.encode("utf-8", "replace").decode()
    except (LookupError, UnicodeError):  # an unknown charset, or one that can't replace broken bytes
        return body.decode("utf-8", "replace")


def plain_text(page: str) -> str:
    """Text of an HTML page, one line for each block, without markup, scripts and styles."""
    def gap(tag: re.Match) -> str:
        return "\n" if (tag[2] or "").lower() in BLOCK_TAGS else ""

    lines = html.unescape(MARKUP.sub(gap, page)).split("\n")
    return "\n".join(line for line in (" ".join(x.split()) for x in lines) if line)


def one_line(text: str) -> str:
    return " ".join(html.unescape(text).split())


def metadata_fields(block: bytes, response: Response, page: str | None, conversion: str | None) -> bytes:
    fields = [("source-status", response.status)]
    fields += [(f"source-header-{k.lower()}", v) for k, v in response.headers]
    fields += [("source-block-digest", digest(block)), ("source-payload-digest", digest(response.payload))]
    if page is not None:
        fields += [("conversion", f"<{conversion}>")]
        fields += [("title", one_line(t)) for t in TITLE.findall(page)[:1]]
        fields += [("outlink", one_line(x)) for x in dict.fromkeys(LINK.findall(page))]
    return "".join(f"{k}: {v}\r\n" for k, v in fields).encode()


def warc_record(headers: list[tuple[str, str | None]], content: bytes) -> bytes:
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers if v is not None)
    return f"WARC/1.1\r\n{lines}Content-Length: {len(content)}\r\n\r\n".encode() + content + b"\r\n\r\n"


def derive(record_id: str, target_uri: str | None, warc_date: str | None, block: bytes) -> Iterator[tuple]:
    """The derived records of one response, as rows of ``SCHEMA``."""
    response = parse_response(block)
    page = body_text(response)
    ids = {kind: uuid.uuid5(uuid.NAMESPACE_URL, f"{record_id} {kind}").urn for kind in ("metadata", "conversion")}
    parts = [("metadata", "application/warc-fields", metadata_fields(block, response, page, ids["conversion"]))]
    if page is not None:
        plain = response.header("content-type").lower().startswith("text/plain")
        parts.append(("conversion", "text/plain; charset=utf-8", (page if plain else plain_text(page)).encode()))
    for kind, content_type, content in parts:
        own = digest(content)
        headers = [
            ("WARC-Type", kind), ("WARC-Record-ID", f"<{ids[kind]}>"), ("WARC-Refers-To", f"<{record_id}>"),
            ("WARC-Target-URI", target_uri), ("WARC-Date", warc_date), ("WARC-Block-Digest", own),
            ("Content-Type", content_type),
        ]
        yield ids[kind], kind, record_id, target_uri, warc_date, content_type, own, content, warc_record(headers, content)


def derived_records(responses: DataFrame) -> DataFrame:
    """Metadata and conversion records of archived responses.

    ``responses`` has ``record_id``, ``target_uri``, ``warc_date`` (text) and ``block``,
    the HTTP response as bytes.  Returns a metadata record for every response and
    a conversion record for those with HTML or plain text, in columns and as
    bytes ready to write (``record``).  Rows without ``record_id`` or ``block`` give
    nothing, since nothing could refer to them; repeated rows give repeated
    records.  Responses that can't be decoded have metadata only.  Other columns
    are left out.
    """
    rows = responses.select("record_id", "target_uri", "warc_date", "block").dropna(subset=["record_id", "block"])

    def convert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [c.split()[0] for c in SCHEMA.split(", ")]
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.iloc[start : start + 256].itertuples(index=False)
                yield pd.DataFrame([d for r in part for d in derive(*r[:3], bytes(r.block))], columns=columns)

    return rows.mapInPandas(convert, SCHEMA)
