"""Byte-level BPE as a finite-state transducer, and streaming decoding.

Encoding reads a piece byte by byte. While bytes come in, several ways to cut
the last few of them stay open; a state is the set of these ways. Two tokens may
stand side by side only if merging their joined bytes leaves the border between
them in place; with that rule at most one token can end at any byte, and the
cuts that reach the end are those that repeated merging makes. An arc gives the
next state and the token that ends at its byte, if any. Tokens are emitted once
all open ways agree on them, so the lookahead is bounded by the longest tokens.
States and arcs are made when first needed (lazy determinisation) and reused.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm import textarrays as T
from panelcast.llm.pieces import ENCODE_BYTES, WordTokens

#: An open way to cut the bytes so far: the bytes since its last token, and that token (-1: none yet).
Way = tuple[bytes, int]

#: The rank of parts that never merge.
NEVER = 1 << 40


class Transducer:
    """Encodes pieces by merge ranks (token bytes to id, lower ids merge first)."""

    def __init__(self, ranks: dict[bytes, int], max_arcs: int = 300_000):
        self.ranks = ranks
        self.bytes_of = {i: b for b, i in ranks.items()}
        self.prefixes = {t[:i] for t in ranks for i in range(1, len(t))}
        self.max_arcs = max_arcs
        self.neighbours: dict[tuple[int, int], bool] = {}
        self.edges: dict[tuple[int, bool], list[tuple[bytes, int]]] = {}
        self._forget()

    def _forget(self) -> None:
        start = ((b"", -1),)
        self.ways: list[tuple[Way, ...]] = [start]
        self.numbers = {start: 0}
        self.arcs: dict[int, tuple[int, int]] = {}

    def merge(self, piece: bytes, until: int = 1) -> list[int]:
        """Join the neighbouring parts whose union has the lowest rank, while more than ``until`` are left."""
        parts = [piece[i:i + 1] for i in range(len(piece))]
        while len(parts) > until:
            joined = [self.ranks.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
            rank = min(joined)
            if rank == NEVER:
                break
            i = joined.index(rank)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return [self.ranks[p] for p in parts]

    def growth(self, token: int, right_edge: bool) -> list[tuple[bytes, int]]:
        """The parts that merging puts at one edge of a token, smallest first, with their ranks."""
        edge = self.edges.get((token, right_edge))
        if edge is None:
            whole = self.bytes_of[token]
            edge = [(whole, token)]
            if len(whole) > 1:
                halves = self.merge(whole, until=2)
                edge = self.growth(halves[-1 if right_edge else 0], right_edge) + edge
            self.edges[token, right_edge] = edge
        return edge

    def may_follow(self, left: int, right: int) -> bool:
        """Whether merging the joined bytes of two tokens leaves the border between them in place.

        The parts at the border grow in order of rank. A merge across it happens
        when the two parts beside it form a token that ranks below the next growth
        of either; among equal ranks the leftmost merge comes first.
        """
        if left < 0:
            return True
        known = self.neighbours.get((left, right))
        if known is not None:
            return known
        if len(self.neighbours) >= 2 * self.max_arcs:
            self.neighbours.clear()
        before, after = self.growth(left, True), self.growth(right, False)
        i = j = 0
        known = True
        while True:
            next_left = before[i + 1][1] if i + 1 < len(before) else NEVER
            next_right = after[j + 1][1] if j + 1 < len(after) else NEVER
            across = self.ranks.get(before[i][0] + after[j][0], NEVER)
            if across < next_left and across <= next_right and across != NEVER:
                known = False
                break
            if next_left == next_right == NEVER:
                break
            if next_left <= next_right:
                i += 1
            else:
                j += 1
        self.neighbours[left, right] = known
        return known

    def _arc(self, state: int, byte: int) -> tuple[int, int]:
        ways: list[Way] = []
        ended = -1
        for rest, last in self.ways[state]:
            grown = rest + bytes((byte,))
            if ended < 0:
                token = self.ranks.get(grown, -1)
                if token >= 0 and self.may_follow(last, token):
                    ended = token
            if grown in self.prefixes:
                ways.append((grown, last))
        if ended >= 0:
            ways.append((b"", ended))
        after = tuple(ways)
        number = self.numbers.setdefault(after, len(self.ways))
        if number == len(self.ways):
            self.ways.append(after)
        return number, ended

    def _cuts(self, ended: list[int], size: int) -> list[int]:
        """The tokens that make up the first ``size`` bytes, given the token that ends at each byte."""
        tokens = []
        while size:
            tokens.append(ended[size - 1])
            size -= len(self.bytes_of[tokens[-1]])
        return tokens[::-1]

    def encode(self, piece: bytes, step: int = 1024) -> list[int]:
        """The tokens of a piece; those of a long one are emitted every ``step`` bytes."""
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        if len(self.arcs) > self.max_arcs:
            self._forget()
        out: list[int] = []
        ended: list[int] = []
        state, arcs = 0, self.arcs
        for at in range(0, len(piece), step):
            for byte in piece[at:at + step]:
                key = state << 8 | byte
                arc = arcs.get(key)
                if arc is None:
                    arc = arcs[key] = self._arc(state, byte)
                state, token = arc
                ended.append(token)
            if at + step < len(piece):
                agreed = os.path.commonprefix([self._cuts(ended, len(ended) - len(rest))
                                               for rest, _ in self.ways[state]])
                del ended[:sum(len(self.bytes_of[t]) for t in agreed)]
                out += agreed
        return out + self._cuts(ended, len(ended))


class StreamDecoder:
    """Turns ids into text as they arrive, holding back a character until its last byte is there."""

    def __init__(self, bytes_of: dict[int, bytes]):
        self.bytes_of = bytes_of
        self.machine = codecs.getincrementaldecoder("utf-8")(errors="replace")

    def feed(self, ids: Iterable[int], last: bool = False) -> str:
        return self.machine.decode(b"".join(map(self.bytes_of.__getitem__, ids)), last)


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: per line the base64 of a token's bytes and its id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def _codec(name: str) -> tuple[Transducer, WordTokens]:
    transducer = Transducer(read_ranks(SparkFiles.get(name)))
    packed = {i: i.to_bytes(4, "little") for i in transducer.bytes_of}

    def encode_piece(piece: str) -> bytes:
        return b"".join(map(packed.__getitem__, transducer.encode(piece.encode())))

    return transducer, WordTokens(encode_piece)


def encode_texts(df: DataFrame, rank_file: str, key: str = "doc_id", text: str = "text",
                 with_ids: bool = False, decode_tokens: int = 65_536) -> DataFrame:
    """Encode every text and decode it again.

    Returns per row: the key, ``n_tokens``, ``ids_sha256`` (of the ids as
    little-endian unsigned 32-bit integers) and ``decoded_sha256`` (of the text
    decoded from the ids, as UTF-8), and with ``with_ids`` also ``token_ids``.
    Null and empty texts have no tokens. Repeated rows stay.

    ``rank_file`` is read on the driver's machine and sent to the executors.
    Texts are decoded in steps of ``decode_tokens`` ids.
    """
    df.sparkSession.sparkContext.addFile(rank_file)
    name = os.path.basename(rank_file)
    source = df.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = source.schema["key"].dataType.simpleString()

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer, words = _codec(name)
        for batch in T.text_slices(batches, "text", ENCODE_BYTES):
            sizes, packed, hashes, decoded = [], [], [], []
            for ids in words.encode(batch.column(1)).to_pylist():
                tokens = np.frombuffer(ids, "<u4")
                decoder, digest = StreamDecoder(transducer.bytes_of), hashlib.sha256()
                for at in range(0, len(tokens) + 1, decode_tokens):
                    step = tokens[at:at + decode_tokens].tolist()
                    digest.update(decoder.feed(step, at + decode_tokens > len(tokens)).encode())
                sizes.append(len(tokens))
                hashes.append(hashlib.sha256(ids).hexdigest())
                decoded.append(digest.hexdigest())
                packed.append(tokens)
            columns = {"key": batch.column(0), "n_tokens": pa.array(sizes, pa.int64()),
                       "ids_sha256": pa.array(hashes), "decoded_sha256": pa.array(decoded)}
            if with_ids:
                columns["token_ids"] = pa.array(packed, pa.list_(pa.int32()))
            yield pa.RecordBatch.from_pydict(columns)

    fields = f"key {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return source.mapInArrow(code, fields + ", token_ids array<int>" * with_ids).withColumnRenamed("key", key)
