"""Tests for reading files in byte-range splits. All files, including corrupt ones, are synthetic."""

import struct
import sys
from io import BytesIO

from hypothesis import given
from hypothesis import strategies as st
from fleetpulse.sources import splits
from tests.support import at


def read_file_splits(content: bytes, split_bytes: int) -> list[tuple]:
    offsets = range(0, max(len(content), 1), split_bytes)
    chunks_by_split = (
        splits._read_range_chunks(
            BytesIO(content), offset, content.count(b"\n", 0, offset), split_bytes
        )
        for offset in offsets
    )
    return [chunk for chunks in chunks_by_split for chunk in chunks]


@given(st.text("a副\r\n", max_size=40), st.integers(1, 12))
def test_splits_yield_each_line_once_with_correct_line_number(text, split_bytes):
    reassembled = b""
    for first_line_number, chunk, error in read_file_splits(text.encode(), split_bytes):
        assert (first_line_number, error) == (reassembled.count(b"\n") + 1, None)
        reassembled += chunk
    assert reassembled == text.encode()


def test_oversized_line_is_skipped_and_reported_as_error(monkeypatch):
    monkeypatch.setattr(splits, "MOST_LINE_BYTES", 50)
    chunks = read_file_splits(b"a\nb\n" + bytes(10_000) + b"\nc", 16)
    assert chunks == [
        (3, None, "the line is too long"),
        (1, b"a\nb\n", None),
        (4, b"c", None),
    ]
