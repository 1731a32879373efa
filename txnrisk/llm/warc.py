"""Derive metadata and plain-text conversion records from WARC responses.

Each response gives a ``metadata`` record with the source's HTTP headers and digests, and a
``conversion`` record with the page's visible text.  Both name the response in ``WARC-Refers-To``.  Record
ids derive from the response's id, so a repeated run writes the same records.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.html_text import html_to_text
from txnrisk.session import ship_package

FIELDS = ("record_id string, warc_type string, refers_to string, target_uri string, warc_date string, "
          "source_payload_digest string, block_digest string, content_type string, content_length long, record string")
CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.I)
Headers = list[tuple[str, str]]


def parse_headers(block: bytes) -> tuple[str, Headers, bytes]:
    """First line, named fields in order, and what follows the blank line."""
    end = re.search(rb"\r?\n\r?\n", block)
    head, body = (block[:end.start()], block[end.end():]) if end else (block, b"")
    first, *lines = re.split(r"\r?\n(?![ \t])", head.decode("utf-8", "replace"))
    return first, [(n.strip(), re.sub(r"\s+", " ", v).strip()) for n, colon, v in (x.partition(":") for x in lines) if colon], body


def field(headers: Headers, name: str) -> str | None:
    return next((v for n, v in headers if n.lower() == name.lower()), None)


def sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _dechunk(body: bytes) -> bytes:
    out, at = [], 0
    while m := re.compile(rb"([0-9A-Fa-f]+)[^\r\n]*\r?\n").match(body, at):
        size = int(m[1], 16)
        if not size:
            break
        out.append(body[m.end():m.end() + size])
        at = m.end() + size + 2
    return b"".join(out) if out else body


def payload_text(headers: Headers, payload: bytes) -> str:
    """The visible text of a response body, after undoing its transfer and content encodings."""
    if "chunked" in (field(headers, "Transfer-Encoding") or "").lower():
        payload = _dechunk(payload)
    if (field(headers, "Content-Encoding") or "").lower() in ("gzip", "x-gzip", "deflate"):
        try:
            payload = zlib.decompressobj(47).decompress(payload)
        except zlib.error:
            pass  # labelled as compressed, but sent as it is
    kind = field(headers, "Content-Type") or "text/html"
    charset = CHARSET.search(kind) or CHARSET.search(payload[:1024].decode("latin-1"))
    try:
        text = payload.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        text = payload.decode("utf-8", "replace")
    return html_to_text(text) if "html" in kind.lower() else text if kind.lower().startswith("text/") else ""


def _record(kind: str, source: Headers, content: bytes, content_type: str, payload_digest: str) -> dict:
    refers_to, uri, date = (field(source, n) for n in ("WARC-Record-ID", "WARC-Target-URI", "WARC-Date"))
    own = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{refers_to} {kind}')}>"
    headers = [("WARC-Type", kind), ("WARC-Record-ID", own), ("WARC-Refers-To", refers_to), ("WARC-Target-URI", uri), ("WARC-Date", date),
               ("WARC-Block-Digest", sha1(content)), ("Content-Type", content_type), ("Content-Length", str(len(content)))]
    head = "".join(f"{n}: {v}\r\n" for n, v in headers if v is not None)
    return {"record_id": own, "warc_type": kind, "refers_to": refers_to, "target_uri": uri, "warc_date": date,
            "source_payload_digest": payload_digest, "block_digest": sha1(content), "content_type": content_type,
            "content_length": len(content), "record": f"WARC/1.0\r\n{head}\r\n{content.decode()}"}


def derive(record: bytes | None) -> list[dict]:
    """The two records of a response; nothing for other record types and for text that is no record."""
    version, source, block = parse_headers(record or b"")
    if not version.startswith("WARC/") or (field(source, "WARC-Type") or "").lower() != "response" or not field(source, "WARC-Record-ID"):
        return []
    length = field(source, "Content-Length") or ""
    status, http, payload = parse_headers(block[:int(length)] if re.fullmatch("[0-9]{1,18}", length) else block)
    digest = field(source, "WARC-Payload-Digest") or sha1(payload)
    told = [("source-status", status), ("source-payload-digest", digest), ("source-block-digest", field(source, "WARC-Block-Digest")),
            *((f"source-header-{n.lower()}", v) for n, v in http)]
    fields = "".join(f"{n}: {v}\r\n" for n, v in told if v is not None).encode()
    return [_record("metadata", source, fields, "application/warc-fields", digest),
            _record("conversion", source, payload_text(http, payload).encode("utf-8", "replace"), "text/plain; charset=utf-8", digest)]


def _derived(batches):
    names = [f.split()[0] for f in FIELDS.split(", ")]
    types = [pa.int64() if n == "content_length" else pa.string() for n in names]
    for batch in batches:
        rows = [r for x in batch.column(0) for r in derive(x.as_py())]
        yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], t) for n, t in zip(names, types)], names)


def derive_records(responses: DataFrame) -> DataFrame:
    """Metadata and conversion records of ``responses(record)``, each a whole WARC record as bytes.

    Null, malformed and other records give no rows; repeated responses give repeated rows.
    """
    ship_package(responses.sparkSession)
    return responses.select(F.col("record").cast("binary")).mapInArrow(_derived, FIELDS)


def write_warc(records: DataFrame, path: str) -> None:
    """Write the ``record`` column as gzipped WARC files, one for each partition."""
    records.select("record").write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path)
