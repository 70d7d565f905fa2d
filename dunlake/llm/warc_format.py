"""Serialise and parse WARC 1.1 records in the IIPC "Zstandard Compression for WARC Files" format.

A file starts with a skippable frame containing a dictionary. Each record follows in its own frame, which allows
random access by offset. The shared dictionary makes up for the compression ratio lost by using separate frames.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator, Mapping, Sequence
from typing import BinaryIO, NamedTuple

import zstandard

_DICTIONARY_MAGIC = struct.pack("<I", 0x184D2A5D)
_BLANK_LINE = b"\r\n\r\n"
_MIN_SAMPLES = 16
_READ_BYTES = 2**14


class Record(NamedTuple):
    """A WARC record's header ``fields`` and content ``block``. Parsed field names are lower-cased."""

    fields: Mapping[str, object]
    block: bytes

    def serialise(self) -> bytes:
        """Serialise the record to WARC bytes, omitting fields whose value is None."""
        fields = {**self.fields, "Content-Length": len(self.block)}
        return b"".join(
            [serialise_headers("WARC/1.1", fields), self.block, _BLANK_LINE]
        )

    @classmethod
    def parse(cls, data: bytes) -> Record:
        """Parse ``data``, raising ``ValueError`` unless it contains exactly one WARC record."""
        fields, body = split_message(data)
        length = int(fields.get("content-length", -1))
        if not data.startswith(b"WARC/") or body[length:] != _BLANK_LINE:
            raise ValueError("a frame does not hold exactly one WARC record")
        return cls(fields, body[:length])


def serialise_headers(start_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialise WARC or HTTP headers, including the start line and the terminating blank line."""
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE


def split_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC record or HTTP message into its header fields, keyed by lower-case name, and its body."""
    headers, _, body = message.partition(_BLANK_LINE)
    lines = (
        line.partition(":")
        for line in headers.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in lines}, body


def payload_digest(payload: bytes) -> str:
    """Return the SHA-1 digest in upper-case Base32, the encoding used by web archives and their indexes."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def train_dictionary(records: Sequence[bytes], max_bytes: int) -> bytes:
    """Train a Zstandard dictionary of at most ``max_bytes`` on ``records``, which must not be empty."""
    samples = list(records) * -(-_MIN_SAMPLES // len(records))
    return zstandard.train_dictionary(
        max_bytes, samples, k=256, d=8, split_point=1.0
    ).as_bytes()


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build the skippable frame that stores the dictionary at the start of a file."""
    return _DICTIONARY_MAGIC + struct.pack("<I", len(dictionary)) + dictionary


def make_record_compressor(dictionary: bytes, level: int) -> zstandard.ZstdCompressor:
    """Create a compressor whose frames include the content size, checksum and dictionary ID the format requires."""
    return zstandard.ZstdCompressor(
        level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
    )


def read_records(source: BinaryIO) -> Iterator[tuple[int, int, Record]]:
    """Yield ``(offset, length, record)`` for each record frame. Corrupt data raises rather than being skipped."""
    buffer = source.read(8)
    offset = 0
    dictionary = None
    if buffer.startswith(_DICTIONARY_MAGIC):
        offset = len(buffer) + struct.unpack("<I", buffer[4:])[0]
        dictionary_data = source.read(offset - len(buffer))
        if len(buffer) + len(dictionary_data) < offset:
            raise EOFError("the dictionary is cut short")
        if dictionary_data.startswith(zstandard.FRAME_HEADER):
            dictionary_data = zstandard.decompress(dictionary_data)
        buffer = b""
        dictionary = zstandard.ZstdCompressionDict(dictionary_data)
    decompressor = zstandard.ZstdDecompressor(dictionary)
    while buffer := buffer or source.read(_READ_BYTES):
        frame_decoder = decompressor.decompressobj()
        chunks = [frame_decoder.decompress(buffer)]
        length = len(buffer)
        while not frame_decoder.eof:
            if not (buffer := source.read(_READ_BYTES)):
                raise EOFError(f"the frame at offset {offset} is cut short")
            chunks.append(frame_decoder.decompress(buffer))
            length += len(buffer)
        buffer = frame_decoder.unused_data
        length -= len(buffer)
        if data := b"".join(chunks):
            yield offset, length, Record.parse(data)
        offset += length
