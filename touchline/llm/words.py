"""Words of many texts at once, as arrays instead of Python strings."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BYTES_AT_ONCE = 8 << 20


def chunks(batch: pa.RecordBatch, column: int, size: int = BYTES_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose texts have about `size` bytes together; a longer text is a slice of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + size, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def raw_bytes(strings: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings without nulls one after the other, and where each begins, with the end of the last one."""
    _, offsets, data = strings.buffers()
    if not len(strings) or not data:
        return np.zeros(0, np.uint8), np.zeros(len(strings) + 1, np.int32)
    offsets = np.frombuffer(offsets, np.int32)[strings.offset : strings.offset + len(strings) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


@dataclass
class Words:
    """All words of some texts in order, each with the number of its text and of its piece."""

    words: pa.Array
    text: np.ndarray
    piece: np.ndarray


def split(texts: pa.Array, gaps: bytes, ends: bytes = b"", lower: bool = True) -> Words:
    """Words of texts, by default with A-Z in lower case. Bytes of `gaps` and `ends` separate words; `ends` also end a piece.

    A null text counts as empty. All separators are ASCII, so no letter of UTF-8 is cut.
    """
    texts = pc.fill_null(texts.cast(pa.string()), "")
    texts = pc.ascii_lower(texts) if lower else texts
    raw, offsets = raw_bytes(texts)
    kinds = np.zeros(256, np.uint8)
    kinds[list(gaps)], kinds[list(ends)] = 1, 2
    kinds = kinds[raw]
    inside = kinds == 0
    first = np.zeros(len(raw) + 1, bool)
    first[offsets] = True  # where a text begins, and behind the last one
    starts = np.flatnonzero(inside & (np.r_[True, ~inside[:-1]][: len(raw)] | first[:-1]))
    stops = np.flatnonzero(inside & (np.r_[~inside[1:], True][: len(raw)] | first[1:])) + 1
    places = np.zeros(len(starts) + 1, np.int32)
    np.cumsum(stops - starts, out=places[1:])
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(places), pa.py_buffer(raw[inside]))
    text = np.searchsorted(offsets[1:], starts, "right")
    return Words(words, text, np.cumsum(kinds == 2, dtype=np.int32)[starts] + text)
