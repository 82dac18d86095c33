"""Token files: ids of all documents in key order, compressed with Re-Pair grammars.

A file is a Parquet table whose rows are *shards* of consecutive documents.
Within a shard, frequent pairs of neighbouring symbols are repeatedly replaced
by new symbols (nonterminals). A shard stores

- ``doc_keys``, ``doc_tokens``: its documents in order and their id counts,
- ``alphabet``: the token ids that occur; symbol i < len(alphabet) stands for one,
- ``rules``: two symbols for each nonterminal, in order of their numbers,
- ``lengths``: how many ids each nonterminal expands to,
- ``symbols``: the compressed sequence,

all as little-endian integers. The lengths let a reader find and expand any
range of ids without decoding what comes before it.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelcast.llm import textarrays as T
from panelcast.llm.blocks import BLOCK, key_range_blocks
from panelcast.llm.pieces import ENCODE_BYTES, WordTokens

SHARD_TOKENS = 1 << 20
MAX_SYMBOLS = 1 << 16
PARTS = ["alphabet", "rules", "lengths", "symbols"]


@dataclass
class Grammar:
    alphabet: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray

    def _sizes(self) -> np.ndarray:
        return np.concatenate([np.ones(len(self.alphabet), np.int64), self.lengths])

    def expand(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """The ids from ``start`` to ``stop``; only symbols that overlap the range are expanded."""
        ends = np.cumsum(self._sizes()[self.symbols])
        stop = int(ends[-1]) if stop is None and len(ends) else stop or 0
        if stop <= start:
            return np.zeros(0, np.uint32)
        first, last = np.searchsorted(ends, [start, stop - 1], side="right")
        before = int(ends[first - 1]) if first else 0
        out, base = self.symbols[first:last + 1], len(self.alphabet)
        while len(at := np.flatnonzero(out >= base)):
            wide = np.repeat(out, 1 + (out >= base))
            place = at + np.arange(len(at))
            pairs = self.rules[out[at].astype(np.int64) - base]
            wide[place], wide[place + 1] = pairs[:, 0], pairs[:, 1]
            out = wide
        return self.alphabet[out][start - before:stop - before]


def compress(ids: np.ndarray, least: int = 16) -> Grammar:
    """Replace pairs that occur at least ``least`` times until none is left or symbols run out.

    Each pass replaces many pairs at once. Where two of them overlap, the more
    frequent one wins, and the other waits for the next pass.
    """
    present = np.flatnonzero(np.bincount(ids)) if len(ids) else np.zeros(0, np.int64)
    number = np.zeros(int(present[-1]) + 1 if len(present) else 1, np.uint32)
    number[present] = np.arange(len(present))
    seq = number[ids]
    sizes = np.ones(len(present), np.int64)
    rules: list[np.ndarray] = [np.zeros((0, 2), np.uint16)]
    while len(sizes) < MAX_SYMBOLS and len(seq) > 1:
        pairs = seq[:-1] << np.uint32(16) | seq[1:]
        kinds, counts = _frequent(pairs, least)
        order = np.argsort(-counts, kind="stable")[:MAX_SYMBOLS - len(sizes)]
        kinds = kinds[order]
        at, rule, used = _places(pairs, kinds, counts[order], least)
        if not len(used):
            break
        kept = kinds[used]
        halves = np.stack([kept >> np.uint32(16), kept & np.uint32(0xFFFF)], axis=1).astype(np.uint16)
        rules.append(halves)
        seq[at] = len(sizes) + rule
        sizes = np.concatenate([sizes, sizes[halves].sum(1)])
        stays = np.ones(len(seq), bool)
        stays[at + 1] = False
        seq = seq.compress(stays)
    return Grammar(present.astype(np.uint32), np.concatenate(rules), sizes[len(present):].astype(np.uint32),
                   seq.astype(np.uint16))


def _frequent(pairs: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The pairs that occur at least ``least`` times, in ascending order, and how often they do."""
    ordered = np.sort(pairs)
    ends = np.append(np.flatnonzero(ordered[1:] != ordered[:-1]), len(ordered) - 1)
    counts = np.diff(ends, prepend=-1)
    often = np.flatnonzero(counts >= least)
    return ordered[ends[often]], counts[often]


def _places(pairs: np.ndarray, kinds: np.ndarray, counts: np.ndarray,
            least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions where a new rule starts, the number of each one's rule, and the kinds that got a rule."""
    bits = np.uint32(12)  # a slot holds one kind; one that loses its slot to a more frequent kind waits
    slot_of = lambda keys: ((keys * np.uint32(0x9E3779B1)) >> bits).astype(np.int64)
    none = len(kinds)
    table = np.full(1 << 20, none, np.uint16)  # fewer kinds than symbols
    table[slot_of(kinds[::-1])] = np.arange(none - 1, -1, -1, dtype=np.uint16)
    found = table.take(slot_of(pairs)).astype(np.int64)
    weight = np.zeros(len(pairs) + 2, np.int32)
    mine = weight[1:-1]
    np.multiply(np.append(counts, 0).astype(np.int32).take(found), np.append(kinds, np.uint32(0)).take(found) == pairs, out=mine)
    at = np.flatnonzero((mine > 0) & (mine >= weight[:-2]) & (mine >= weight[2:]))
    starts = np.flatnonzero(np.diff(at, prepend=-2) != 1)
    offset = np.arange(len(at)) - np.repeat(starts, np.diff(starts, append=len(at)))
    at = at[offset & 1 == 0]  # of neighbouring winners, every second
    found = found[at]
    uses = np.bincount(found, minlength=none)
    used = np.flatnonzero(uses >= least)
    rank = np.full(none + 1, -1, np.int64)
    rank[used] = np.arange(len(used))
    rule = rank[found]
    return at.compress(rule >= 0), rule.compress(rule >= 0), used


def _byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies write for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return dict(zip([*shown, *hidden], map(chr, [*shown, *range(256, 256 + len(hidden))]), strict=True))


@lru_cache(maxsize=2)
def _word_tokens(name: str, kind: str) -> WordTokens:
    model = Tokenizer.from_file(SparkFiles.get(name)).model
    letters = _byte_letters()
    size = np.dtype(kind).itemsize

    def encode_piece(piece: str) -> bytes:
        if piece.isascii() and piece[1:].isalnum():  # only a first space is written as another letter
            shown = letters[ord(piece[0])] + piece[1:]
        else:
            shown = piece.encode().decode("latin-1").translate(letters)
        tokens = model.tokenize(shown)
        return b"".join([t.id.to_bytes(size, "little") for t in tokens])

    return WordTokens(encode_piece)


def write_token_files(df: DataFrame, tokenizer_file: str, path: str, key: str = "doc_id",
                      text: str = "text", end_id: int = 0, rows_per_block: int = 4096) -> None:
    """Encode every text, end it with ``end_id`` and write all ids to ``path`` in ascending key order.

    A null text counts as empty and is written as its end id alone. Documents
    with equal keys stay side by side, in no particular order. Special tokens'
    strings in a text are ordinary text. ``path`` must not exist.
    """
    df.sparkSession.sparkContext.addFile(tokenizer_file)
    name = os.path.basename(tokenizer_file)
    size = Tokenizer.from_file(tokenizer_file).get_vocab_size()
    kind = "<u2" if size <= 1 << 16 else "<u4"
    source = df.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"))
    placed, blocks = key_range_blocks(source, "key", rows_per_block)
    end = end_id.to_bytes(np.dtype(kind).itemsize, "little")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_tokens(name, kind)
        for batch in T.text_slices(batches, "text", ENCODE_BYTES):
            ids = words.encode(batch.column("text"), end)
            yield pa.RecordBatch.from_arrays([batch.column(BLOCK), batch.column("key"), ids], [BLOCK, "key", "ids"])

    encoded = placed.mapInArrow(encode, f"{BLOCK} int, key bigint, ids binary")
    ordered = encoded.repartition(BLOCK).sortWithinPartitions(BLOCK, "key")

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, part, keys, texts, held = None, 0, [], [], 0
        for batch in T.text_slices(batches, "ids"):
            for at, key_, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if texts and (at != block or held >= SHARD_TOKENS):
                    yield _shard(block, part, keys, texts, kind)
                    part, keys, texts, held = part + 1 if at == block else 0, [], [], 0
                block, held = at, held + len(ids) // np.dtype(kind).itemsize
                keys.append(key_)
                texts.append(ids)
        if texts:
            yield _shard(block, part, keys, texts, kind)

    ordered.mapInArrow(shards, "block int, part int, tokens bigint, doc_keys array<bigint>, "
                               "doc_tokens array<bigint>, " + ", ".join(f"{p} binary" for p in PARTS)
                       ).write.parquet(path)


def _shard(block: int, part: int, keys: list[int], texts: list[bytes], kind: str) -> pa.RecordBatch:
    ids = np.frombuffer(b"".join(texts), kind)
    grammar = compress(ids)
    sizes = [len(t) // ids.itemsize for t in texts]
    return pa.RecordBatch.from_pydict({
        "block": pa.array([block], pa.int32()), "part": pa.array([part], pa.int32()),
        "tokens": pa.array([len(ids)], pa.int64()), "doc_keys": pa.array([keys], pa.list_(pa.int64())),
        "doc_tokens": pa.array([sizes], pa.list_(pa.int64())),
        **{p: pa.array([getattr(grammar, p).tobytes()], pa.binary()) for p in PARTS}})


def grammar_of(row: dict[str, bytes]) -> Grammar:
    """The grammar stored in one shard."""
    return Grammar(np.frombuffer(row["alphabet"], "<u4"), np.frombuffer(row["rules"], "<u2").reshape(-1, 2),
                   np.frombuffer(row["lengths"], "<u4"), np.frombuffer(row["symbols"], "<u2"))


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id", with_ids: bool = False) -> DataFrame:
    """One row per document of the files at ``path``: key, ``start``, ``n_tokens``, ``ids_crc32``.

    ``start`` counts the ids of all documents before it, ``n_tokens`` its own with
    the end id, ``ids_crc32`` covers them as little-endian unsigned 32-bit integers.
    With ``with_ids`` also ``token_ids``.
    """
    files = spark.read.parquet(path)
    order = Window.orderBy("block", "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("block", "part", F.coalesce(F.sum("tokens").over(order), F.lit(0)).alias("start"))
    fields = "key bigint, start bigint, n_tokens bigint, ids_crc32 bigint" + ", token_ids array<int>" * with_ids

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {n: batch.column(n)[i].as_py() for n in ["start", "doc_keys", "doc_tokens", *PARTS]}
                ids = grammar_of(row).expand().astype("<u4")
                sizes = np.array(row["doc_tokens"], np.int64)
                ends = np.cumsum(sizes)
                documents = [ids[b - n:b] for b, n in zip(ends, sizes, strict=True)]
                columns = {"key": pa.array(row["doc_keys"], pa.int64()), "start": pa.array(row["start"] + ends - sizes),
                           "n_tokens": pa.array(sizes),
                           "ids_crc32": pa.array([zlib.crc32(d.tobytes()) for d in documents], pa.int64())}
                if with_ids:
                    columns["token_ids"] = pa.array(documents, pa.list_(pa.int32()))
                yield pa.RecordBatch.from_pydict(columns)

    return files.join(starts, ["block", "part"]).mapInArrow(decode, fields).withColumnRenamed("key", key)
