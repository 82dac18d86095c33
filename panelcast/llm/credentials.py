"""Secrets in texts, with multipart credentials linked across a neighbourhood.

Some strings are secrets by themselves: values assigned to a word such as
``password``, access identifiers of a cloud provider, long hexadecimal runs.
Others are weak candidates: an account name, an address of a service, or a
random-looking token mean little alone. They are reported only where the parts
complement each other: an identifier and a secret within reach of one another,
and an endpoint within reach of both.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from panelcast.llm import textarrays as T

#: Kinds that are reported wherever they occur, in the order of equal starts.
STRONG = ("assign", "access", "hex")
#: Kinds that are reported only beside complementary parts.
WEAK = ("identifier", "token", "endpoint")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_IDENTIFIER = re.compile(r"""\b(?:user(?:name|_?id)?|login|account|client_?id|access_?key_?id)["']?\x20*[:=]\x20*"""
                         r"""["']?([A-Za-z0-9@._-]{3,})""", re.ASCII | re.IGNORECASE)
_TOKEN = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])[A-Za-z0-9+/_-]{20,}", re.ASCII)
_ENDPOINT = re.compile(r"\b(?:https?|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s\"'<>]+", re.ASCII)

Span = tuple[str, int, int]


def secret_spans(text: str, reach: int = 200) -> list[Span]:
    """(kind, start, end) of every finding, by start and then by kind; positions count code points.

    Parts are within reach if at most ``reach`` characters lie between them.
    """
    strong = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    strong += [("access", *m.span()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 18]
    strong += [("hex", *m.span()) for m in _HEX.finditer(text)]
    found = set(strong)
    holders = [s for s in strong if s[0] == "access"]
    holders += [("identifier", *m.span()) for m in _IDENTIFIER.finditer(text)]
    if holders:
        keys = [s for s in strong if s[0] != "access"] + [("token", *m.span()) for m in _TOKEN.finditer(text)]
        held, kept = _beside(holders, keys, reach), _beside(keys, holders, reach)
        ends = [("endpoint", *m.span()) for m in _ENDPOINT.finditer(text)] if held else []
        found.update(held, kept, _beside(_beside(ends, held, reach), kept, reach))
    order = {kind: i for i, kind in enumerate(STRONG + WEAK)}
    return sorted(found, key=lambda s: (s[1], order[s[0]], s[2]))


def _beside(parts: list[Span], others: list[Span], reach: int) -> list[Span]:
    """Interval semi-join: the parts that have one of the others within reach."""
    others = sorted(others, key=lambda s: s[1])
    starts = [s[1] for s in others]
    furthest = list(accumulate((s[2] for s in others), max))
    return [p for p in parts
            if (at := bisect_right(starts, p[2] + reach)) and furthest[at - 1] >= p[1] - reach]


def find_secrets(df: DataFrame, key: str = "doc_id", text: str = "text", reach: int = 200) -> DataFrame:
    """The key of each row and ``secrets``, an array of (kind, start, end) as in ``secret_spans``.

    Null and empty texts have none; repeated rows stay.
    """
    source = df.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = source.schema["key"].dataType.simpleString()
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in T.text_slices(batches, "text"):
            found = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in secret_spans(t or "", reach)]
                     for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(found, spans)], ["key", "secrets"])

    return source.mapInArrow(scan, f"key {kind}, secrets array<struct<kind: string, start: bigint, end: bigint>>"
                             ).withColumnRenamed("key", key)


def redacted(text: str, spans: list[Span], mark: str = "[secret]") -> str:
    """The text with ``mark`` in place of each finding; overlapping findings give one mark."""
    out, at = [], 0
    for _, start, end in sorted(spans, key=lambda s: s[1]):
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]])


def redact_secrets(df: DataFrame, text: str = "text", length: str | None = "n_chars") -> DataFrame:
    """All rows and columns of ``df``, with secrets in the text replaced and the text's length updated.

    Null texts stay null. ``length`` names the column of text lengths, if there is one.
    """
    names, sized = df.columns, length in df.columns
    fields = [StructField(f.name, StringType() if f.name == text else LongType() if f.name == length else f.dataType)
              for f in df.schema.fields]

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in T.text_slices(batches, text):
            texts = [t if t is None else redacted(t, secret_spans(t)) for t in batch.column(text).to_pylist()]
            columns = dict(zip(names, batch.columns, strict=True)) | {text: pa.array(texts, pa.string())}
            if sized:
                columns[length] = pa.array([None if t is None else len(t) for t in texts], pa.int64())
            yield pa.RecordBatch.from_pydict(columns)

    return df.mapInArrow(clean, StructType(fields))
