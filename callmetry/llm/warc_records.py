"""Encode and decode WARC 1.1 (ISO 28500) records, each compressed as a separate gzip member."""

import base64
import hashlib
import uuid
import zlib
from collections.abc import Mapping
from dataclasses import dataclass
from urllib.parse import quote

RESPONSE, REVISIT = "response", "revisit"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_BLANK_LINE = b"\r\n\r\n"

# The zlib wbits value that selects the gzip format.
GZIP_WBITS = 31


@dataclass(frozen=True)
class PageRef:
    """The page id and URL that identify a record. Either may be ``None``."""

    page_id: int | None
    url: str | None

    def target(self) -> str:
        """Return the URL percent-encoded for use in a header, or ``about:blank`` if missing."""
        return quote(self.url, _URI_PUNCTUATION) if self.url else "about:blank"

    def record_id(self, digest: str, date: str) -> str:
        """Return a deterministic id, so a revisit can reference the record without reading it."""
        name = f"{self.page_id} {self.target()} {digest} {date}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


@dataclass(frozen=True)
class WarcRecord:
    """A decoded record: its WARC header fields and its HTTP body."""

    fields: Mapping[str, str]
    body: bytes

    def number(self, name: str) -> int | None:
        """Return a header field as an integer, or ``None`` if it is absent."""
        return int(self.fields[name]) if name in self.fields else None


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest of a payload in uppercase base32."""
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()


def encode(
    page: PageRef, payload: bytes, date: str, original: PageRef | None, level: int
) -> bytes:
    """Encode a page as a compressed response record.

    If an ``original`` with the same payload is given, encode a revisit with no body instead.
    """
    digest = payload_digest(payload)
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _serialize_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    fields = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": page.record_id(digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": page.target(),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page.page_id,
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original.record_id(digest, date),
            "WARC-Refers-To-Target-URI": original.target(),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original.page_id,
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return zlib.compress(
        _serialize_headers("WARC/1.1", fields) + block + _BLANK_LINE, level, GZIP_WBITS
    )


def decode(gzip_member: bytes) -> WarcRecord:
    """Decode one compressed record, raising an error if it is corrupt."""
    header, _, rest = zlib.decompress(gzip_member, GZIP_WBITS).partition(_BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    length = int(fields["Content-Length"])
    if not version.startswith("WARC/") or rest[length:] != _BLANK_LINE:
        raise ValueError("not a whole WARC record")
    return WarcRecord(fields, rest[:length].partition(_BLANK_LINE)[2])


def _serialize_headers(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines]).encode() + _BLANK_LINE
