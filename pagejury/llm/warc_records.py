"""Serialize and parse WARC 1.1 records, each compressed as a separate gzip member."""

from __future__ import annotations

import base64
import re
import uuid
import zlib
from collections.abc import Mapping
from typing import NamedTuple
from urllib.parse import quote

# The profile that the WARC standard defines for revisits with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NO_URL = "about:blank"

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")


class Capture(NamedTuple):
    """Metadata for a fetched page; ``digest`` is the hex SHA-1 of its payload."""

    page_id: int | None
    url: str | None
    digest: str

    @property
    def target(self) -> str:
        """The URL, with characters that are unsafe in a header percent-encoded."""
        return _UNSAFE_IN_HEADER.sub(lambda match: quote(match[0]), self.url or NO_URL)

    @property
    def record_id(self) -> str:
        name = f"{self.target} {self.page_id} {self.digest}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


class Record(NamedTuple):
    """A parsed record. Revisits have no payload and set ``refers_to`` to the original's page id."""

    page_id: int | None
    url: str
    record_type: str
    refers_to: int | None
    payload_digest: str
    payload: bytes | None


class RecordWriter(NamedTuple):
    """Serializes records with a fixed ``date`` and compression ``level``."""

    date: str
    level: int

    def warcinfo(self) -> bytes:
        """Build the ``warcinfo`` record written at the start of each file."""
        record_id = f"<{uuid.uuid4().urn}>"
        fields = {
            "WARC-Record-ID": record_id,
            "Content-Type": "application/warc-fields",
        }
        return self._record("warcinfo", fields, b"format: WARC File Format 1.1\r\n")

    def response(self, capture: Capture, payload: bytes) -> bytes:
        return self._record(
            "response",
            _warc_header_fields(capture),
            _build_http_header(len(payload)) + payload,
        )

    def revisit(self, capture: Capture, payload_bytes: int, original: Capture) -> bytes:
        revisit_fields = {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original.record_id,
            "WARC-Refers-To-Target-URI": original.target,
            "WARC-Refers-To-Date": self.date,
            "Refers-To-Page-ID": original.page_id,
        }
        return self._record(
            "revisit",
            _warc_header_fields(capture) | revisit_fields,
            _build_http_header(payload_bytes),
        )

    def _record(
        self, record_type: str, fields: Mapping[str, object], block: bytes
    ) -> bytes:
        fields = {
            "WARC-Type": record_type,
            "WARC-Date": self.date,
            **fields,
            "Content-Length": len(block),
        }
        lines = [
            f"{name}: {value}" for name, value in fields.items() if value is not None
        ]
        header = "\r\n".join(["WARC/1.1", *lines]).encode()
        return zlib.compress(
            header + _BLANK_LINE + block + _BLANK_LINE, self.level, _GZIP_WBITS
        )


def parse_record(gzip_member: bytes) -> Record:
    """Parse a response or revisit. Corrupt data fails gzip's checksum and raises ``zlib.error``."""
    header, _, rest = zlib.decompress(gzip_member, _GZIP_WBITS).partition(_BLANK_LINE)
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    page_id, refers_to = (fields.get(name) for name in ("Page-ID", "Refers-To-Page-ID"))
    _, _, payload = rest[: int(fields["Content-Length"])].partition(_BLANK_LINE)
    return Record(
        page_id and int(page_id),
        fields["WARC-Target-URI"],
        fields["WARC-Type"],
        refers_to and int(refers_to),
        base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex(),
        payload if fields["WARC-Type"] == "response" else None,
    )


def _warc_header_fields(capture: Capture) -> dict[str, object]:
    return {
        "WARC-Record-ID": capture.record_id,
        "WARC-Target-URI": capture.target,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(capture.digest)).decode()}",
        "Page-ID": capture.page_id,
        "Content-Type": "application/http;msgtype=response",
    }


def _build_http_header(payload_bytes: int) -> bytes:
    header_prefix = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8"
    return b"%b\r\nContent-Length: %d%b" % (header_prefix, payload_bytes, _BLANK_LINE)
