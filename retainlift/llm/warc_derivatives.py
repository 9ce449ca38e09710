"""Derived records of web archives: metadata and plain text for each stored response.

A derived record names the response it was made from, and carries over its
address, date and payload digest, so that text, metadata and source can be
joined again later.
"""

from __future__ import annotations

import base64
import hashlib
import html
import json
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

RECORDS = ("record_id string, warc_type string, refers_to string, target_uri string, warc_date string, "
           "content_type string, content_length long, block_digest string, source_digest string, "
           "source_headers map<string,string>, block string")

# What a reader doesn't see, by what ends it.  A head isn't listed: its end tag may
# be missing, and of what can stand in one only these hold text.
_HIDDEN = re.compile(r"<(?:(!--)|(script|style|noscript|template|title)\b)", re.I)
_HIDDEN_ENDS = {"!--": re.compile("-->")} | {
    name: re.compile(rf"</{name}\s*>", re.I) for name in ("script", "style", "noscript", "template", "title")}
_TO_PAGE_END = ("!--", "script", "style")
_BREAK = re.compile(r"</?(?:p|div|br|li|ul|ol|h[1-6]|tr|table|nav|article|section|header|footer|blockquote|pre|hr)\b[^>]*>", re.I)
_TAG = re.compile(r"<[!/?a-z][^>]*>", re.I)
_TITLE = re.compile(r"<title\b[^>]*>(.*?)</title", re.I | re.S)
_LINK = re.compile(r"<a\b[^>]*?\shref\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.I)


def digest(data: bytes) -> str:
    """A digest as web archives write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def http_parts(response: bytes) -> tuple[str, dict[str, str], bytes]:
    """Status line, headers (names in lower case, repeats joined by commas) and body."""
    head, _, body = response.partition(b"\r\n\r\n")
    status, *lines = head.decode("latin-1").split("\r\n")
    headers: dict[str, str] = {}
    for name, colon, value in (line.partition(":") for line in lines):
        if colon:
            name = name.strip().lower()
            headers[name] = f"{headers[name]}, {value.strip()}" if name in headers else value.strip()
    return status, headers, body


def _unchunked(body: bytes) -> bytes:
    """The data of a chunked body; a body that isn't in chunks is returned as it is."""
    parts, at = [], 0
    while at < len(body):
        line_end = body.find(b"\r\n", at)
        size = re.fullmatch(rb"\s*([0-9a-fA-F]+)\s*(?:;.*)?", body[at:line_end] if line_end >= 0 else b"", re.S)
        if not size:
            # a cut in the line of a later chunk's size ends the data
            return b"".join(parts) if parts else body
        length, at = int(size[1], 16), line_end + 2
        if not length:
            break
        parts.append(body[at:at + length])
        at += length + 2
    return b"".join(parts)


def _inflated(body: bytes, kinds: tuple[int, ...]) -> bytes:
    """Decompressed data, all members of it, up to where it is cut off or damaged.

    ``kinds`` are the window sizes of zlib to try; a body that none fits is
    returned as it is.
    """
    for kind in kinds:
        parts, rest = [], body
        while rest:
            stream = zlib.decompressobj(kind)
            try:
                parts.append(stream.decompress(rest))
            except zlib.error:
                break
            rest = stream.unused_data
        if any(parts):
            return b"".join(parts)
    return body


def content(headers: dict[str, str], body: bytes) -> bytes | None:
    """The body without chunks and compression, as the headers name them; None for an unknown coding.

    Archives often store a body decoded but keep its headers, so a body that is
    not in the named form counts as decoded.
    """
    codings = [c.strip().lower() for name in ("content-encoding", "transfer-encoding")
               for c in headers.get(name, "").split(",")]
    for coding in reversed(codings):
        if coding == "chunked":
            body = _unchunked(body)
        elif coding in ("gzip", "x-gzip"):
            body = _inflated(body, (31,))
        elif coding == "deflate":
            # meant to be in zlib's format, but some servers send the bare data
            body = _inflated(body, (15, -15))
        elif coding not in ("", "identity"):
            return None
    return body


def without_hidden(page: str) -> str:
    """A page without comments and the elements that a reader doesn't see.

    Comments, scripts and styles without an end go on to the end of the page.
    Of other elements without one only the tag counts, so no text after it is lost.
    """
    shown, start, at, endless = [], 0, 0, set()
    while found := _HIDDEN.search(page, at):
        name = (found[1] or found[2]).lower()
        end = None if name in endless else _HIDDEN_ENDS[name].search(page, found.end())
        at = end.end() if end else len(page) if name in _TO_PAGE_END else found.end()
        if end or name in _TO_PAGE_END:
            shown.append(page[start:found.start()])
            start = at
        else:
            endless.add(name)
    return " ".join([*shown, page[start:]])


def plain_text(page: str) -> str:
    """What a reader sees of an HTML page: a line for each block, without empty ones."""
    text = html.unescape(_TAG.sub("", _BREAK.sub("\n", without_hidden(page))))
    lines = (" ".join(line.split()) for line in text.split("\n"))
    return "\n".join(line for line in lines if line)


def decoded_body(headers: dict[str, str], body: bytes) -> str:
    found = _CHARSET.search(headers.get("content-type", "")) or _CHARSET.search(body[:1024].decode("latin-1"))
    try:
        return body.decode(found[1] if found else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def derived_records(record_id: str, target_uri: str, warc_date: str, response: bytes) -> Iterator[dict]:
    """The metadata and the conversion record of one response."""
    status, headers, body = http_parts(response)
    plain = content(headers, body)
    page = decoded_body(headers, plain or b"")
    is_text = plain is not None and headers.get("content-type", "text/html").split(";")[0].strip().lower() in (
        "text/html", "application/xhtml+xml", "text/plain", "")
    title = _TITLE.search(page) if is_text else None
    metadata = {"status": status, "headers": headers, "payload_length": len(body),
                "title": " ".join(html.unescape(title[1]).split()) if title else None,
                "links": [html.unescape(a or b or c) for a, b, c in _LINK.findall(page)] if is_text else []}
    text = plain_text(page) if is_text else ""
    for kind, content_type, block in (("metadata", "application/json", json.dumps(metadata, ensure_ascii=False)),
                                      ("conversion", "text/plain", text)):
        data = block.encode("utf-8", "replace")
        yield {"record_id": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_id} {kind}')}>", "warc_type": kind,
               "refers_to": record_id, "target_uri": target_uri, "warc_date": warc_date, "content_type": content_type,
               "content_length": len(data), "block_digest": digest(data), "source_digest": digest(body),
               "source_headers": headers, "block": data.decode()}


def build_derivatives(responses: DataFrame) -> DataFrame:
    """Two linked records, ``metadata`` and ``conversion``, for each response record.

    ``responses`` needs ``record_id``, ``target_uri``, ``warc_date`` (strings)
    and ``block`` (binary: the HTTP response as it was received, status line
    first).  Other columns are ignored.  Text, title and links come from the body
    without chunks, gzip and deflate; ``source_digest`` and ``payload_length``
    are those of the body as it was received.  A null block counts as an empty one;
    responses that are no text, or in another coding, get an empty conversion record.  Record ids
    follow from the source's id, so a repeated run makes the same ones, and a
    repeated response repeats its records.
    """
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in RECORDS.split(", ")]
        for batch in batches:
            yield pd.DataFrame([r for row in batch.itertuples(index=False) for r in derived_records(
                row.record_id, row.target_uri, row.warc_date, row.block or b"")], columns=names)

    return responses.select("record_id", "target_uri", "warc_date", "block").mapInPandas(rows, RECORDS)
