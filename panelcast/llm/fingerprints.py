"""Document fingerprints: a homomorphic multiset hash of paragraphs.

A paragraph is a non-empty line. Each paragraph is hashed to a wide vector, and
a document's fingerprint is the sum of its paragraphs' vectors modulo 2^16 in
every lane. So the order of paragraphs doesn't matter, and a paragraph can be
added or taken away by adding or subtracting its vector, without the rest of
the text.

The first lanes (``IDENTITY_LANES``) hold a cryptographic digest of the whole
paragraph and tell different documents apart. The others count the paragraph's
16-byte shingles with random signs; their cosine estimates how much of two
documents is shared, even where no paragraph is equal.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from panelcast.llm import textarrays as T

IDENTITY_LANES = 32
LIKENESS_LANES = 224
LANES = IDENTITY_LANES + LIKENESS_LANES
SHINGLE = 16


def fingerprint_vectors(texts: T.Texts) -> np.ndarray:
    """One row of ``LANES`` unsigned 16-bit sums per text; an empty text gives zeros."""
    out = np.zeros((len(texts), LANES), np.uint16)
    paragraphs = T.line_spans(texts)
    if not len(paragraphs.start):
        return out
    body = texts.data.tobytes()
    digests = b"".join(blake2b(body[a:b], digest_size=2 * IDENTITY_LANES).digest()
                       for a, b in zip(paragraphs.start.tolist(), paragraphs.end.tolist(), strict=True))
    lanes = np.frombuffer(digests, "<u2").reshape(-1, IDENTITY_LANES)
    first = np.flatnonzero(np.diff(paragraphs.text, prepend=-1))
    out[paragraphs.text[first], :IDENTITY_LANES] = np.add.reduceat(lanes, first, axis=0, dtype=np.uint16)
    out[:, IDENTITY_LANES:] = _shingle_sums(texts, paragraphs)
    return out


def _shingle_sums(texts: T.Texts, paragraphs: T.Spans) -> np.ndarray:
    """Signed shingle counts per lane. A paragraph shorter than a shingle is one itself."""
    short = paragraphs.end - paragraphs.start < SHINGLE
    few = T.Spans(paragraphs.start[short], paragraphs.end[short], paragraphs.text[short])
    hashes, owners = [T.span_hashes(texts.data, few)], [few.text]
    if not short.all():
        whole = np.zeros(len(texts.data) + 1, np.int8)
        np.add.at(whole, paragraphs.start[~short], 1)
        np.add.at(whole, paragraphs.end[~short] - SHINGLE + 1, -1)
        at = np.flatnonzero(np.cumsum(whole[:-1], dtype=np.int8))
        eight = np.lib.stride_tricks.sliding_window_view(texts.data, 8)
        eight = np.ascontiguousarray(eight).view("<u8").ravel()
        hashes.append(T.mixed(eight[at] * np.uint64(0x9E3779B97F4A7C15) + eight[at + 8]))
        owners.append(T.text_index(texts, at))
    h, owner = np.concatenate(hashes), np.concatenate(owners)
    lane = ((h >> np.uint64(32)) % np.uint64(LIKENESS_LANES)).astype(np.int64)
    cell = (owner * LIKENESS_LANES + lane) * 2 + (h & np.uint64(1)).astype(np.int64)
    counts = np.bincount(cell, minlength=2 * LIKENESS_LANES * len(texts)).reshape(len(texts), -1, 2)
    return (counts[:, :, 0] - counts[:, :, 1]).astype(np.uint16)


def with_fingerprints(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Put a fingerprint (lowercase hex) in the place of each text column.

    ``columns`` maps a text column to the name of its fingerprint column, which
    replaces a column of that name. A null text counts as empty and has a
    fingerprint of zeros; all rows and other columns stay as they are.
    """
    new = list(columns.values())
    kept = [f for f in df.schema.fields if f.name not in new and f.name not in columns]
    schema = StructType([*kept, *(StructField(name, StringType()) for name in new)])
    names = [f.name for f in kept]
    largest = next(iter(columns))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in T.text_slices(batches, largest):
            found = [pa.array([row.tobytes().hex() for row in fingerprint_vectors(T.texts_of(batch.column(c)))],
                              pa.string()) for c in columns]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), *found], [*names, *new])

    return df.mapInArrow(add, schema)


def _vectors(column: pd.Series) -> np.ndarray:
    whole = "".join(column.fillna("0" * (4 * LANES)))
    return np.frombuffer(bytes.fromhex(whole), "<u2").reshape(-1, LANES)


def likeness(left: str | Column, right: str | Column) -> Column:
    """How much two fingerprinted documents share, from 0 (nothing) to 1 (equal fingerprints)."""

    @F.pandas_udf("double")
    def alike(a: pd.Series, b: pd.Series) -> pd.Series:
        x, y = _vectors(a), _vectors(b)
        u, v = (z[:, IDENTITY_LANES:].view(np.int16).astype(np.float64) for z in (x, y))
        size = np.sqrt((u * u).sum(1) * (v * v).sum(1))
        cosine = np.divide((u * v).sum(1), size, out=np.zeros(len(u)), where=size > 0)
        return pd.Series(np.where((x == y).all(1), 1.0, np.clip(cosine, 0, 1)))

    return alike(left, right)


def _combined(sign: int):
    @F.pandas_udf("string")
    def combine(a: pd.Series, b: pd.Series) -> pd.Series:
        total = _vectors(a) + _vectors(b) * np.uint16(sign % (1 << 16))
        return pd.Series([row.tobytes().hex() for row in total])

    return combine


def with_paragraphs(fingerprint: str | Column, added: str | Column) -> Column:
    """The fingerprint after inserting the paragraphs that ``added`` is the fingerprint of."""
    return _combined(1)(fingerprint, added)


def without_paragraphs(fingerprint: str | Column, removed: str | Column) -> Column:
    """The fingerprint after deleting the paragraphs that ``removed`` is the fingerprint of."""
    return _combined(-1)(fingerprint, removed)
