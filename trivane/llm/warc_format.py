"""Encode and decode WARC 1.1 web page records and their Zstandard container.

An archive begins with a skippable frame that holds a compression dictionary. Each record is compressed as a separate
frame, so random access by offset requires only the dictionary and that frame.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import BinaryIO
from urllib.parse import quote

import zstandard

RESPONSE, REVISIT = "response", "revisit"
# The magic number of the dictionary's skippable frame and the revisit profile are defined by the WARC specifications.
DICTIONARY_MAGIC = struct.pack("<I", 0x184D2A5D)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PLACEHOLDER_URL = "about:invalid"

_CONTROL_CHARACTERS = re.compile(r"[\x00-\x1f\x7f]")
_BLANK_LINE = b"\r\n\r\n"


@dataclass(frozen=True)
class Capture:
    """The ID, URL and payload SHA-1 of a fetched page."""

    page_id: int | None
    url: str | None
    sha1: bytes

    @property
    def target(self) -> str:
        return _CONTROL_CHARACTERS.sub(
            lambda match: quote(match[0]), self.url or PLACEHOLDER_URL
        )

    @property
    def record_id(self) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{self.target} {self.page_id} {self.sha1.hex()}').urn}>"


def encode_record(
    capture: Capture, payload: bytes, date: str, original: Capture | None = None
) -> bytes:
    """Encode a response record or, given the ``original`` capture of the same payload, a revisit with no payload."""
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    block = http_header.encode() + _BLANK_LINE + (b"" if original else payload)
    fields = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": capture.record_id,
        "WARC-Date": date,
        "WARC-Target-URI": capture.target,
        "WARC-Page-ID": capture.page_id,
        "WARC-Payload-Digest": _format_digest(capture.sha1),
    }
    if original:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = original.record_id
        fields["WARC-Refers-To-Target-URI"] = original.target
        fields["WARC-Refers-To-Date"] = date
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return header.encode() + _BLANK_LINE + block + _BLANK_LINE


def train_dictionary(records: list[bytes], size: int, level: int) -> bytes:
    """Train a Zstandard dictionary on sample records. Return empty bytes if there are too few to train on."""
    try:
        return zstandard.train_dictionary(
            size, records, k=1024, d=8, level=level
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_archive(
    stream: BinaryIO, records: Iterable[bytes], dictionary: bytes, level: int
) -> int:
    """Write the dictionary, if any, followed by one frame per record. Return the record count."""
    if dictionary:
        compressed_dict = zstandard.ZstdCompressor(
            level=level, write_checksum=True
        ).compress(dictionary)
        stream.write(
            DICTIONARY_MAGIC + struct.pack("<I", len(compressed_dict)) + compressed_dict
        )
    compressor = zstandard.ZstdCompressor(
        level=level, dict_data=_load_dictionary(dictionary), write_checksum=True
    )
    count = 0
    for record in records:
        stream.write(compressor.compress(record))
        count += 1
    return count


def read_archive(stream: BinaryIO) -> Iterator[dict]:
    """Yield response and revisit records from a seekable archive. Raise an error on a corrupt record."""
    dictionary = b""
    if stream.read(4) == DICTIONARY_MAGIC:
        dictionary = stream.read(*struct.unpack("<I", stream.read(4)))
        if dictionary.startswith(zstandard.FRAME_HEADER):
            dictionary = zstandard.decompress(dictionary)
    else:
        stream.seek(0)
    reader = io.BufferedReader(
        _ZstdFrameReader(
            stream, zstandard.ZstdDecompressor(dict_data=_load_dictionary(dictionary))
        )
    )
    while version := reader.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {version[:40]!r}")
        fields = {}
        while line := reader.readline().removesuffix(b"\r\n"):
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.removeprefix(" ")
        block = reader.read(int(fields["content-length"]))
        if reader.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise ValueError(
                f"record {fields.get('warc-record-id')} does not have its declared length"
            )
        if fields["warc-type"] in (RESPONSE, REVISIT):
            yield _parse_record(fields, block)


class _ZstdFrameReader(io.RawIOBase):
    """Decompress consecutive frames. Unlike Zstandard's built-in stream reader, this detects truncated frames."""

    def __init__(self, source: BinaryIO, decompressor: zstandard.ZstdDecompressor):
        self._source = source
        self._decompressor = decompressor
        self._frame = None
        self._compressed = b""
        self._content = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not self._content:
            compressed, self._compressed = (
                self._compressed or self._source.read(1 << 16),
                b"",
            )
            if not compressed:
                if self._frame:
                    raise ValueError("the archive ends in the middle of a frame")
                return 0
            self._frame = self._frame or self._decompressor.decompressobj()
            self._content = memoryview(self._frame.decompress(compressed))
            if self._frame.eof:
                self._frame, self._compressed = None, self._frame.unused_data
        size = min(len(buffer), len(self._content))
        buffer[:size], self._content = self._content[:size], self._content[size:]
        return size


def _parse_record(fields: dict[str, str], block: bytes) -> dict:
    payload = (
        block.partition(_BLANK_LINE)[2] if fields["warc-type"] == RESPONSE else None
    )
    expected_digest = fields.get("warc-payload-digest", "")
    if payload is not None and expected_digest.startswith("sha1:"):
        if expected_digest != _format_digest(hashlib.sha1(payload).digest()):
            raise ValueError(
                f"record {fields['warc-record-id']} does not have its declared digest"
            )
    return {
        "page_id": int(fields["warc-page-id"]) if "warc-page-id" in fields else None,
        "url": (
            None
            if fields["warc-target-uri"] == PLACEHOLDER_URL
            else fields["warc-target-uri"]
        ),
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "original_record_id": fields.get("warc-refers-to"),
        "payload": payload,
    }


def _format_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def _load_dictionary(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None
