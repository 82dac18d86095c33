"""Near-duplicate texts by SuperMinHash signatures, with every link confirmed on the full shingle sets.

Each shingle of a text visits the signature's slots in a random order of its own
and leaves the number of the visit there, plus a random fraction; a slot keeps the
least value. Once a text has no empty slot, later visits can't change it, so long
texts need one visit per shingle. Texts that agree in a band of slots share a bucket.

A bucket's texts are first compared with one of them. Only buckets whose texts are
then still in different groups are compared further, each text that isn't in the
largest group against all others, so large groups of copies cost little.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm import textarrays as T
from panelcast.llm.simhash import smallest_reachable
from panelcast.session import checkpoint_dir

#: Two texts with a similarity of 0.85 miss each other in all bands once in 100 million times.
BANDS, ROWS = 20, 3
_EMPTY = np.uint64(2 ** 64 - 1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
#: So many texts of one bucket are compared with as many others in one task.
_CHUNK = 1_000


def shingle_sets(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct word shingles, in order, and the number of their text.

    A-Z count as lower case; a text with fewer words is one shingle, one without words has none.
    """
    texts = T.texts_of(column)
    capital = (texts.data >= 65) & (texts.data <= 90)
    texts = T.Texts(texts.data | (capital * np.uint8(32)), texts.bounds)
    spans = T.word_spans(texts)
    if not len(spans.text):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    single = np.concatenate([T.span_hashes(texts.data, spans), np.zeros(words, np.uint64)])
    owner = np.concatenate([spans.text, np.full(words, -1)])
    n = len(spans.text)
    joined = np.zeros(n, np.uint64)
    for i in range(words):
        joined = (joined + np.where(owner[i:i + n] == spans.text, single[i:i + n], np.uint64(0))) * _STEP
    whole = (owner[words - 1:words - 1 + n] == spans.text) | (np.diff(spans.text, prepend=-1) != 0)
    hashes, owner = T.mixed(joined[whole]), spans.text[whole]
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = (np.diff(hashes, prepend=~hashes[:1]) != 0) | (np.diff(owner, prepend=-1) != 0)
    return hashes[new], owner[new]


def signatures(hashes: np.ndarray, owner: np.ndarray, texts: int, slots: int = BANDS * ROWS) -> np.ndarray:
    """One SuperMinHash signature per text; the share of equal slots estimates the similarity of two sets."""
    values = np.full((texts, slots), _EMPTY)
    order = None
    for visit in range(slots):
        draw = T.mixed(hashes + np.uint64((visit + 1) * int(_STEP) % 2 ** 64))
        turn = visit + (draw % np.uint64(slots - visit)).astype(np.int64)
        if order is None:
            slot = turn
        else:
            at = np.arange(len(order))
            slot = order[at, turn].astype(np.int64)
            order[at, turn] = order[:, visit]
        np.minimum.at(values.reshape(-1), owner * slots + slot, np.uint64(visit << 56) | draw >> np.uint64(8))
        waiting = (values == _EMPTY).any(axis=1)[owner]
        if not waiting.any():
            break
        if order is None:
            order = np.tile(np.arange(slots, dtype=np.uint16), (int(waiting.sum()), 1))
            order[np.arange(len(order)), turn[waiting]] = 0
        else:
            order = order[waiting]
        hashes, owner = hashes[waiting], owner[waiting]
    return values


def with_buckets(docs: DataFrame, words: int) -> DataFrame:
    """For each ``key`` and ``text``: the set's ``size``, a hash of the ``set`` and one ``bands`` hash per band."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in T.text_slices(batches, "text"):
            hashes, owner = shingle_sets(batch.column("text"), words)
            size = np.bincount(owner, minlength=batch.num_rows)
            total = T.running(T.mixed(hashes ^ _STEP).view(np.int64)).view(np.uint64)
            ends = T.running(size)
            own = T.mixed(total[ends[1:]] - total[ends[:-1]] + size.astype(np.uint64))
            found = signatures(hashes, owner, batch.num_rows).reshape(-1, BANDS, ROWS)
            bands = np.arange(BANDS, dtype=np.uint64)[None, :]
            for row in range(ROWS):
                bands = T.mixed(bands * _STEP + found[:, :, row])
            lists = pa.ListArray.from_arrays(pa.array(T.running(BANDS * (size > 0)), pa.int32()),
                                             pa.array(bands[size > 0].ravel().view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(size), pa.array(own.view(np.int64)), lists],
                                             ["key", "size", "set", "bands"])

    key = docs.schema["key"].dataType.simpleString()
    return docs.mapInArrow(add, f"key {key}, size bigint, set bigint, bands array<bigint>")


def _with_shingles(docs: DataFrame, words: int) -> DataFrame:
    """The ``shingles`` of each text, beside its ``set``."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in T.text_slices(batches, "text"):
            hashes, owner = shingle_sets(batch.column("text"), words)
            ends = T.running(np.bincount(owner, minlength=batch.num_rows))
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(hashes.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("set"), lists], ["set", "shingles"])

    return docs.select("set", "text").mapInArrow(add, "set bigint, shingles array<bigint>").dropDuplicates(["set"])


def _similar(a: Column, b: Column, percent: int) -> Column:
    shared = F.size(F.array_intersect(a, b))
    return shared * 100 >= (F.size(a) + F.size(b) - shared) * percent


def links_between_groups(sets: list[np.ndarray], names: np.ndarray, groups: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that join the groups which have similar sets, fewer than there are groups."""
    _, place, number = np.unique(groups, return_inverse=True, return_counts=True)
    joined = place.copy()
    size = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), size)
    shingle, code = np.unique(np.concatenate(sets), return_inverse=True)
    bounds, links = T.running(size), []
    for i in np.flatnonzero(place != number.argmax()):
        own = np.zeros(len(shingle), bool)
        own[code[bounds[i]:bounds[i + 1]]] = True
        shared = np.bincount(owner, own[code], len(sets))
        near = (100 * shared >= percent * (size + size[i] - shared)) & (joined != joined[i])
        others = np.flatnonzero(near)
        reached, first = np.unique(joined[others], return_index=True)
        links += [(int(names[i]), int(names[j])) for j in others[first]]
        joined[np.isin(joined, reached)] = joined[i]
    return links


def _remaining_links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links within the buckets whose ``members`` (``band``, ``set``, ``group``) are in several groups."""
    buckets = members.groupBy("band").agg(
        F.count("*").alias("number"), F.min("group").alias("least"), F.max("group").alias("most"),
        F.bit_xor(F.xxhash64("set")).alias("content"))
    # Two texts have been compared already; buckets with the same texts need one comparison.
    mixed = buckets.where("number > 2 AND least < most").groupBy("number", "content").agg(F.min("band").alias("band"))
    chunks = F.ceil(F.col("number") / _CHUNK)
    part = F.pmod(F.xxhash64("set", F.lit(5)), chunks)
    others = F.explode(F.sequence(F.lit(0).cast("bigint"), chunks - 1))
    dealt = (members.join(mixed.select("band", "number"), "band").withColumn("part", part).withColumn("other", others)
             .select("band", F.least("part", "other").alias("a"), F.greatest("part", "other").alias("b"), "set", "group"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        links = links_between_groups(rows["shingles"].tolist(), rows["set"].to_numpy(), rows["group"].to_numpy(), percent)
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return dealt.join(sets, "set").groupBy("band", "a", "b").applyInPandas(compare, "a bigint, b bigint")


def similar_texts(df: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """``n_shingles``, ``component_id`` and ``kept`` of every row.

    Texts are linked if at least ``percent`` of all their distinct ``words``-word
    shingles are shared. ``component_id`` is the smallest key reachable over links,
    the row's own included, and ``kept`` marks the row that has it. Texts without
    words (null, empty, blank) are linked with nothing. Rows without a key take no
    part: they are kept and have no component. Repeated rows stay.
    """
    checkpoint_dir(df.sparkSession)
    docs = df.select(F.col(key).alias("key"), F.col(text).alias("text"))
    rows = with_buckets(docs, words).checkpoint()
    known = rows.where(F.col("key").isNotNull() & (F.col("size") > 0))
    names = known.groupBy(F.col("set").alias("bits")).agg(F.min("key").alias("name"), F.first("bands").alias("bands")).checkpoint()
    banded = names.select(F.col("bits").alias("set"), F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("set").alias("first"), F.max("set").alias("last")).where("first < last")
    members = banded.join(shared.select("band", "first"), "band").checkpoint()
    pairs = members.where("set != first").select("set", "first").distinct()
    wanted = members.select(F.col("set").alias("bits")).distinct().join(names, "bits").select(
        F.col("name").alias("key"), F.col("bits").alias("set"))
    sets = _with_shingles(docs.join(wanted, "key"), words).checkpoint()
    links = (pairs.join(sets, "set").join(sets.select(F.col("set").alias("first"), F.col("shingles").alias("others")), "first")
             .where(_similar(F.col("shingles"), F.col("others"), percent))
             .select(F.col("first").alias("a"), F.col("set").alias("b")).checkpoint())
    named = names.select("bits", "name")
    groups = smallest_reachable(links, named)
    grouped = members.join(groups.withColumnRenamed("bits", "set"), "set", "left").join(
        named.select(F.col("bits").alias("set"), F.col("name").alias("own")), "set")
    more = _remaining_links(grouped.select("band", "set", F.coalesce("name", "own").alias("group")), sets, percent).checkpoint()
    if more.limit(1).count():
        groups = smallest_reachable(links.unionByName(more), named)
    smallest = named.join(groups.withColumnRenamed("name", "group"), "bits", "left").select(
        F.col("bits").alias("set"), F.coalesce("group", "name").alias("smallest"))
    found = rows.join(smallest, (rows["set"] == smallest["set"]) & (rows["size"] > 0), "left")
    component = F.when(F.col("key").isNotNull(), F.coalesce("smallest", "key"))
    return found.select(F.col("key").alias(key), F.col("size").alias("n_shingles"), component.alias("component_id"),
                        F.coalesce(F.col("key") == component, F.lit(True)).alias("kept"))
