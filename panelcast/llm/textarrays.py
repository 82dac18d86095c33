"""Whole columns of text as NumPy arrays: word and line positions, 64-bit span hashes.

Arrow hands a text column to Python as one byte buffer with offsets. The
functions here work on that buffer directly, so per-word work costs a few
vector operations and no Python object per word.

White space is ``[\\x20\\x09-\\x0D]`` throughout; everything else belongs to words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
#: Texts shorter than 2 to this power share a small table of powers.
_STEP_BITS = 19
_ODD = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
_MIX = np.uint64(0xBF58476D1CE4E5B9)

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


@dataclass
class Texts:
    """UTF-8 bytes of consecutive texts; text i is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


@dataclass
class Spans:
    """Byte ranges, each inside the text ``text[i]``."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray


def text_slices(batches: Iterator[pa.RecordBatch], column: str,
                max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``max_bytes`` of text, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes.astype(np.int64))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(at, stop - at)
            at = stop


def texts_of(column: pa.Array) -> Texts:
    """The buffer behind a string column; nulls become empty texts."""
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = column.cast(pa.large_string())
    offsets = np.frombuffer(wide.buffers()[1], np.int64)[wide.offset:wide.offset + len(wide) + 1]
    body = wide.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    return Texts(data[offsets[0]:offsets[-1]], offsets - offsets[0])


def runs(texts: Texts, inside: np.ndarray) -> Spans:
    """Maximal runs of bytes for which ``inside`` holds; runs end where a text ends."""
    n = len(texts.data)
    if not n:
        return Spans(*(np.zeros(0, np.int64),) * 3)
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    edges = texts.bounds[(texts.bounds > 0) & (texts.bounds < n)]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    start = np.flatnonzero(first)
    return Spans(start, np.flatnonzero(last) + 1, text_index(texts, start))


def text_index(texts: Texts, positions: np.ndarray) -> np.ndarray:
    """The number of the text that holds each byte position."""
    return np.searchsorted(texts.bounds, positions, side="right") - 1


def word_spans(texts: Texts) -> Spans:
    return runs(texts, ~SPACE[texts.data])


def line_spans(texts: Texts) -> Spans:
    """Non-empty stretches between newlines."""
    return runs(texts, texts.data != 10)


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(size, _ODD, np.uint64)
    down = np.full(size, pow(_ODD, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can pick a bucket."""
    values = (values ^ (values >> np.uint64(31))) * _MIX
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


def span_hashes(data: np.ndarray, spans: Spans) -> np.ndarray:
    """A 64-bit hash of the bytes of each span: a polynomial modulo 2^64, then mixed."""
    least = _STEP_BITS if len(data) < 1 << _STEP_BITS else SLICE_BYTES.bit_length()
    size = 1 << max(least, int(len(data) + 1).bit_length())
    up, down = _powers(size) if size <= 4 * SLICE_BYTES else _powers.__wrapped__(size)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=sums[1:])
    return mixed((sums[spans.end] - sums[spans.start]) * down[spans.start])


def per_text(texts: Texts, owner: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
    """Sums (or counts) over the rows that belong to each text."""
    return np.bincount(owner, weights, minlength=len(texts))


def running(values: np.ndarray) -> np.ndarray:
    """Prefix sums with a leading zero: the sum over ``[a, b)`` is ``out[b] - out[a]``."""
    return np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
