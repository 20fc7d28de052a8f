"""WARC record format and Zstandard framing, as specified by the International Internet Preservation Consortium.

An archive consists of an optional skippable frame containing the dictionary, followed by one frame per
record. Other skippable frames may appear between records and are ignored by readers.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping, Sequence

import zstandard

# Zstandard magic numbers: regular frames, the 16 skippable frame types, and the type used for WARC dictionaries.
FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE_HEADER = "<II"

_MANDATORY_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_FIELD = re.compile(r"([!#-'*+.0-9A-Z^-z|~-]+):[ \t]*([^\r\n]*)")
_DATE = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?", re.ASCII)
_BLANK_LINE = b"\r\n\r\n"
_DICTIONARY_BYTES = 1 << 15
_SAMPLE_RECORDS = 256
_SAMPLE_BYTES = 1 << 14
_INPUT_STEP_BYTES = 1 << 12


class CorruptArchiveError(ValueError):
    """Raised when a frame cannot be decoded or a record fails validation."""


def sha1_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting ``fields`` that are None and adding the digest and length of ``block``."""
    fields = {
        **fields,
        "WARC-Block-Digest": sha1_digest(block),
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Validate a record and return its header fields (keyed by lowercase name) and payload."""
    header, _, body = record.partition(_BLANK_LINE)
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    _require(version in ("WARC/1.0", "WARC/1.1"), "no WARC version line")
    fields: dict[str, str] = {}
    for line in lines:
        field_match = _FIELD.fullmatch(line)
        _require(field_match, "malformed header line")
        name = field_match[1].lower()
        _require(
            name not in fields or name not in _MANDATORY_FIELDS, f"repeated {name}"
        )
        fields.setdefault(name, field_match[2].rstrip(" \t"))
    for name in _MANDATORY_FIELDS:
        _require(fields.get(name), f"missing {name}")
    _require(_DATE.fullmatch(fields["warc-date"]), "malformed warc-date")
    _require(
        re.fullmatch("[0-9]{1,18}", fields["content-length"]),
        "malformed content-length",
    )

    length = int(fields["content-length"])
    _require(body[length:] == _BLANK_LINE, "content-length does not match the block")
    block = body[:length]
    is_http = fields.get("content-type", "").lower().startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    _require(
        _digest_matches(fields.get("warc-block-digest", ""), block),
        "wrong block digest",
    )
    if (
        fields["warc-type"] != "revisit"
        and not {"warc-truncated", "warc-segment-number"} & fields.keys()
    ):
        _require(
            _digest_matches(fields.get("warc-payload-digest", ""), payload),
            "wrong payload digest",
        )
    return fields, payload


def compress_archive(records: Sequence[bytes]) -> bytes:
    """Compress ``records`` into an archive, using a dictionary trained on them if there are enough samples."""
    samples = [
        record[:_SAMPLE_BYTES]
        for record in records[:: 1 + len(records) // _SAMPLE_RECORDS]
    ]
    try:
        dictionary = zstandard.train_dictionary(_DICTIONARY_BYTES, samples, k=512, d=8)
    except zstandard.ZstdError:
        dictionary, dict_frame = None, b""
    else:
        compressed_dict = zstandard.ZstdCompressor(write_checksum=True).compress(
            dictionary.as_bytes()
        )
        dict_frame = (
            struct.pack(SKIPPABLE_HEADER, DICTIONARY_MAGIC, len(compressed_dict))
            + compressed_dict
        )
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    return b"".join([dict_frame, *map(compressor.compress, records)])


def scan_archive(archive: bytes, max_record_bytes: int) -> Iterator[dict]:
    """Yield each record's frame ``offset`` with either its ``fields`` and ``payload`` or an error in ``problem``.

    If a frame cannot be decoded, the scan resumes at the next magic number.
    """
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while offset < len(archive):
        frame_end = None
        try:
            magic, size = struct.unpack(
                SKIPPABLE_HEADER, archive[offset : offset + 8].ljust(8, b"\0")
            )
            if magic in SKIPPABLE_MAGICS:
                _require(offset + 8 + size <= len(archive), "cut-off skippable frame")
                frame_end = offset + 8 + size
                if magic == DICTIONARY_MAGIC:
                    decompressor = _build_decompressor(
                        archive[offset + 8 : frame_end], max_record_bytes
                    )
            else:
                record, frame_end = _decode_frame(
                    decompressor, archive, offset, max_record_bytes
                )
                fields, payload = parse_record(record)
                yield {"offset": offset, "fields": fields, "payload": payload}
        except (CorruptArchiveError, zstandard.ZstdError) as exc:
            yield {"offset": offset, "problem": str(exc)}
        offset = frame_end or archive.find(FRAME_MAGIC, offset + 1)
        if offset < 0:
            return


def _build_decompressor(dict_data: bytes, max_bytes: int) -> zstandard.ZstdDecompressor:
    if dict_data.startswith(FRAME_MAGIC):
        dict_data, _ = _decode_frame(
            zstandard.ZstdDecompressor(), dict_data, 0, max_bytes
        )
    return zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(dict_data)
    )


def _decode_frame(
    decompressor: zstandard.ZstdDecompressor, data: bytes, offset: int, max_bytes: int
) -> tuple[bytes, int]:
    """Decompress the frame at ``offset`` and return its content and end offset.

    Input is read in small chunks to detect oversized frames early.
    """
    stream = decompressor.decompressobj()
    content = bytearray()
    while not stream.eof:
        chunk = data[offset : offset + _INPUT_STEP_BYTES]
        _require(chunk, "cut-off frame")
        content += stream.decompress(chunk)
        _require(len(content) <= max_bytes, "record too large")
        offset += len(chunk)
    return bytes(content), offset - len(stream.unused_data)


def _digest_matches(digest_header: str, content: bytes) -> bool:
    """Check ``content`` against a digest header. Missing digests and unknown algorithms are treated as valid."""
    algorithm, _, expected = digest_header.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, content).digest()
    return expected.rstrip("=") in (
        base64.b32encode(digest).decode().lower().rstrip("="),
        digest.hex(),
    )


def _require(condition: object, message: str) -> None:
    if not condition:
        raise CorruptArchiveError(message)
