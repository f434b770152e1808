"""Arrow helpers for per-task text work: bounded slices, byte maps and word lists.

A task receives texts in Arrow batches.  :func:`bounded_slices` cuts a batch so that
the working arrays stay small however long the texts are; one text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 3 << 20


def bounded_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges ``[start, stop)`` holding at most ``max_bytes`` of text, or one longer text."""
    if not len(texts):
        return
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        base = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, base + max_bytes, side="right")))
        yield start, stop
        start = stop
    pa.default_memory_pool().release_unused()  # workers live on between tasks


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row and the ``len + 1`` offsets; null counts as empty."""
    flat = pa.concat_arrays([pc.fill_null(texts, "").cast(pa.large_string())])
    offsets = np.frombuffer(flat.buffers()[1], np.int64)[flat.offset: flat.offset + len(flat) + 1]
    data = flat.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[offsets[0]: offsets[-1]], offsets - offsets[0]


def words_of(texts: pa.Array, byte_map: np.ndarray | None = None) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts in a row, and the ``len + 1`` offsets of each text's words.

    Words are the longest runs without ASCII white space.  ``byte_map`` (256 bytes)
    first replaces every byte; it must leave bytes from 0x80 up alone, so that the text
    stays valid UTF-8.
    """
    raw, offsets = text_bytes(texts)
    if byte_map is not None:
        raw = byte_map[raw]
    space = (raw == 32) | ((raw >= 9) & (raw <= 13))
    inside = ~space
    begins = inside.copy()
    begins[1:] &= space[:-1]
    cuts = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[cuts] = inside[cuts]  # a text's first byte begins a word whatever stands before it
    ends = inside.copy()
    ends[:-1] &= space[1:]
    ends[cuts[1:] - 1] = inside[cuts[1:] - 1]
    first, last = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    # White space between words stays in the buffer: a word list needs contiguous values, so it is squeezed out.
    kept = raw[inside]
    bounds = np.zeros(len(first) + 1, np.int64)
    np.cumsum(last - first, out=bounds[1:])
    words = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(kept)))
    return words, np.searchsorted(first, offsets)


def lower_ascii() -> np.ndarray:
    """Byte map that lower-cases A-Z and keeps every other byte."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def gather_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indexes ``start, start + 1, ...`` of every range, one range after another."""
    total = int(lengths.sum())
    shift = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    return shift + np.arange(total)
