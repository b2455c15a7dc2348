"""Serialise and parse WARC records and Zstandard WARC archives.

An archive consists of an optional skippable frame containing the dictionary, followed by one frame per record.
"""

import base64
import hashlib
import re
import struct
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain
from typing import BinaryIO

import zstandard

# Magic numbers for data frames, the skippable dictionary frame, and skippable frames in general.
DATA_FRAME_MAGIC = 0xFD2FB528
DICTIONARY_FRAME_MAGIC = 0x184D2A5D
SKIPPABLE_MAGIC_RANGE = range(0x184D2A50, 0x184D2A60)
RUN_LENGTH_BLOCK = 1

VERSIONS = ("WARC/1.0", "WARC/1.1")
REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
DATE = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d+)?)?Z)?)?)?", re.ASCII)
BLANK_LINE = b"\r\n\r\n"

# An archive's dictionary is trained on its first records.
DICTIONARY_BYTES = 1 << 15
TRAINING_BYTES = 1 << 21


class MalformedWarc(ValueError):
    pass


def format_record(headers: Mapping[str, str], block: bytes) -> bytes:
    lines = [
        VERSIONS[-1],
        *(f"{name}: {value}" for name, value in headers.items()),
        f"Content-Length: {len(block)}",
    ]
    return b"".join(("\r\n".join(lines).encode(), BLANK_LINE, block, BLANK_LINE))


def compress_archive(records: Iterator[bytes], level: int) -> Iterator[bytes]:
    """Yield the compressed frames of an archive. The dictionary is omitted if there are too few records to train it."""
    samples, sample_bytes = [], 0
    while sample_bytes < TRAINING_BYTES and (record := next(records, None)):
        samples.append(record)
        sample_bytes += len(record)
    try:
        dictionary = zstandard.train_dictionary(
            DICTIONARY_BYTES, samples, k=256, d=8, split_point=1.0, level=level
        )
    except zstandard.ZstdError:
        dictionary = None
    else:
        compressed_dict = zstandard.compress(dictionary.as_bytes())
        yield struct.pack(
            "<II", DICTIONARY_FRAME_MAGIC, len(compressed_dict)
        ) + compressed_dict
    compressor = zstandard.ZstdCompressor(
        level=level, dict_data=dictionary, write_checksum=True
    )
    yield from map(compressor.compress, chain(samples, records))


def _read_exact(stream: BinaryIO, size: int) -> bytes:
    data = stream.read(size)
    if len(data) < size:
        raise MalformedWarc("the archive ends inside a frame")
    return data


def _read_frame(stream: BinaryIO) -> tuple[int, bytes] | None:
    """Return the next frame's magic number and bytes (content only for a skippable frame), or None at EOF.

    Frame boundaries come from the block headers, so corrupt record data does not prevent reading the next record.
    """
    if not (prefix := stream.read(4)):
        return None
    magic = int.from_bytes(prefix, "little")
    if magic in SKIPPABLE_MAGIC_RANGE:
        return magic, _read_exact(
            stream, int.from_bytes(_read_exact(stream, 4), "little")
        )
    if magic != DATA_FRAME_MAGIC:
        raise MalformedWarc("not a Zstandard frame")
    prefix += _read_exact(stream, 1)
    parts = [
        prefix + _read_exact(stream, zstandard.frame_header_size(prefix) - len(prefix))
    ]
    is_last = False
    while not is_last:
        parts.append(_read_exact(stream, 3))
        block_header = int.from_bytes(parts[-1], "little")
        is_last = block_header & 1
        block_type = block_header >> 1 & 3
        block_size = block_header >> 3
        parts.append(
            _read_exact(stream, 1 if block_type == RUN_LENGTH_BLOCK else block_size)
        )
    if zstandard.get_frame_parameters(parts[0]).has_checksum:
        parts.append(_read_exact(stream, 4))
    return magic, b"".join(parts)


def _build_decompressor(dictionary: bytes) -> zstandard.ZstdDecompressor:
    """Build a decompressor from the content of a dictionary frame, which may itself be compressed."""
    if int.from_bytes(dictionary[:4], "little") == DATA_FRAME_MAGIC:
        dictionary = zstandard.ZstdDecompressor().decompressobj().decompress(dictionary)
    return zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary)
    )


def _split_header_lines(raw_headers: bytes) -> list[str]:
    return (
        raw_headers.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )


def _parse_headers(lines: Iterable[str]) -> dict[str, str]:
    """Parse header lines into a dict keyed by lower-case name. Values of repeated headers are joined with commas."""
    fields: dict[str, str] = {}
    for line in lines:
        name, _, value = line.partition(":")
        name, value = name.lower(), value.strip(" \t")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields


def _check_digest(headers: Mapping[str, str], name: str, data: bytes) -> None:
    """Validate `data` against the hex or Base32 digest in header `name`. Unknown algorithms are skipped."""
    algorithm, _, expected = headers.get(name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, data).digest()
        if expected != digest.hex() and expected.rstrip("=") != base64.b32encode(
            digest
        ).decode().lower().rstrip("="):
            raise MalformedWarc(f"{name} does not match")


def parse_record(record: bytes) -> dict:
    """Parse a record into headers, http_headers and payload, validating its headers, lengths and digests."""
    raw_headers, separator, body = record.partition(BLANK_LINE)
    version, *lines = _split_header_lines(raw_headers)
    if (
        version not in VERSIONS
        or not separator
        or not all(":" in line for line in lines)
    ):
        raise MalformedWarc("not a WARC header")
    headers = _parse_headers(lines)
    if missing := [name for name in REQUIRED_HEADERS if not headers.get(name)]:
        raise MalformedWarc(f"missing {', '.join(missing)}")
    if not DATE.fullmatch(headers["warc-date"]):
        raise MalformedWarc("warc-date is not a UTC time")
    block = body.removesuffix(BLANK_LINE)
    if len(block) == len(body) or headers["content-length"].lstrip("0") != str(
        len(block)
    ).lstrip("0"):
        raise MalformedWarc(
            "content-length does not end the record where its frame ends"
        )
    _check_digest(headers, "warc-block-digest", block)

    http_headers, payload = None, block
    if headers.get("content-type", "").startswith("application/http"):
        raw_http_headers, _, payload = block.partition(BLANK_LINE)
        http_headers = _parse_headers(_split_header_lines(raw_http_headers)[1:])
    if (
        headers["warc-type"] != "revisit"
        and not {"warc-truncated", "warc-segment-number"} & headers.keys()
    ):
        _check_digest(headers, "warc-payload-digest", payload)
    return {"headers": headers, "http_headers": http_headers, "payload": payload}


def parse_archive(stream: BinaryIO) -> Iterator[dict]:
    """Yield each record's offset with its parsed fields or an `error`. Stop after yielding a framing error."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    try:
        while frame := _read_frame(stream):
            magic, data = frame
            if magic == DICTIONARY_FRAME_MAGIC:
                decompressor = _build_decompressor(data)
            elif magic == DATA_FRAME_MAGIC:
                try:
                    yield {
                        "offset": offset,
                        **parse_record(decompressor.decompressobj().decompress(data)),
                    }
                except (MalformedWarc, zstandard.ZstdError) as exc:
                    yield {"offset": offset, "error": str(exc)}
            offset = stream.tell()
    except (MalformedWarc, zstandard.ZstdError) as exc:
        yield {"offset": offset, "error": str(exc)}
