"""Near-duplicate texts by SimHash, found exactly with vantage-point partitions.

Every text gets a 64-bit fingerprint of its word shingles. To find all pairs of
fingerprints within a few bits, the distinct fingerprints are split by their
distance to a vantage point: by the triangle inequality, partners of a
fingerprint at distance d lie between d - r and d + r. So a fingerprint belongs
to one side, and is copied to the other only if it is within r of the border.
The first splits deal shards out to tasks, further ones run inside each task
until few fingerprints are left to compare. Links form groups by repeated
minimum propagation in Spark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.random import seeded_uniform
from panelcast.llm import textarrays as T
from panelcast.session import checkpoint_dir

_LEAF = 192


def simhash(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """Bit i is set if it is set in over half of the XXH64 hashes of the text's word shingles.

    A-Z count as lower case; a text with fewer words is one shingle, one without words gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = min(shingle_words, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[:len(words) - n + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], seed) for a, b in zip(starts, ends[n - 1:].tolist(), strict=True)], "<u8")
    bits = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 4096):
        bits += np.unpackbits(hashes[at:at + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * bits > len(hashes), bitorder="little").view("<u8")[0])


def with_simhash(df: DataFrame, key: str, text: str, shingle_words: int = 3) -> DataFrame:
    """The key of each row and the ``bits`` of its text's fingerprint as a signed 64-bit integer."""
    source = df.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = source.schema["key"].dataType.simpleString()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in T.text_slices(batches, "text"):
            found = np.array([simhash(t, shingle_words) for t in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(found.view(np.int64))], ["key", "bits"])

    return source.mapInArrow(add, f"key {kind}, bits bigint").withColumnRenamed("key", key)


def _distance(a: np.ndarray, b: np.ndarray | np.uint64) -> np.ndarray:
    return np.bitwise_count(a ^ b)


def _sides(points: np.ndarray, radius: int, vantage: np.uint64) -> tuple[np.ndarray, np.ndarray]:
    """Inner and outer points around a vantage point; every pair within ``radius`` shares a side."""
    away = _distance(points, vantage)
    border = np.median(away)
    return away <= border, away > border - radius


def linked_pairs(points: np.ndarray, radius: int) -> np.ndarray:
    """Pairs of positions that link all points within ``radius`` bits, a few per point.

    Two points within the radius are always joined by a chain of the returned
    pairs, each of them itself within the radius.
    """
    links, todo = [np.zeros((0, 2), np.int64)], [np.arange(len(points))]
    while todo:
        some = todo.pop()
        if len(some) > _LEAF:
            vantage = points[some[len(some) // 2]]
            inner, outer = _sides(points[some], radius, vantage)
            # Points close to each other are mostly on both sides; then one comparison costs less than two halves.
            if inner.sum() + outer.sum() < 1.4 * len(some):
                todo += [some[inner], some[outer]]
            else:
                links.append(_spanning_links(points, some, radius))
            continue
        left, right = np.nonzero(_distance(points[some][:, None], points[some][None, :]) <= radius)
        ahead = right > left
        links.append(_forest(some[left[ahead]], some[right[ahead]]))
    return np.concatenate(links)


def _spanning_links(points: np.ndarray, some: np.ndarray, radius: int) -> np.ndarray:
    """Links that join ``some`` points, found by visiting each group from one of its points."""
    links, waiting, values = [np.zeros((0, 2), np.int64)], [], points[some]
    while len(some):
        if not waiting:
            waiting.append(some[0])
            some, values = some[1:], values[1:]
        at = waiting.pop()
        near = _distance(values, points[at]) <= radius
        if near.any():
            found = some[near]
            links.append(np.stack([np.full(len(found), at), found], axis=1))
            waiting += found.tolist()
            some, values = some[~near], values[~near]
    return np.concatenate(links)


def _forest(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Of the given links, those that join parts not yet joined."""
    parent: dict[int, int] = {}

    def top(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = parent[up]
            x = parent[x]
        return x

    kept = []
    for a, b in zip(left.tolist(), right.tolist(), strict=True):
        x, y = top(a), top(b)
        if x != y:
            parent[max(x, y)] = min(x, y)
            kept.append((a, b))
    return np.array(kept, np.int64).reshape(-1, 2)


def near_links(fingerprints: DataFrame, radius: int, per_shard: int = 50_000) -> DataFrame:
    """Links (``a``, ``b``) between distinct fingerprints in column ``bits`` at most ``radius`` bits apart.

    Not every such pair is returned, but all of them are connected through the
    links. Shards follow the vantage points of a small sample and hold about
    ``per_shard`` fingerprints; more fingerprints give more shards.
    """
    count = fingerprints.count()
    levels = max(0, int(np.ceil(np.log2(max(1, count / per_shard)))))
    share = min(1.0, 512 * 2 ** levels / max(1, count))
    picked = (fingerprints.where(seeded_uniform(9, "vantage", "bits") < share).toPandas()["bits"]
              .sort_values().to_numpy(np.int64).view(np.uint64) if levels else np.zeros(0, np.uint64))
    splits = _vantage_splits(picked, levels)

    def shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = np.ascontiguousarray(batch.column(0).to_numpy()).view(np.uint64)
            at, node = np.arange(len(points)), np.zeros(len(points), np.int64)
            for _ in range(levels):
                away = _distance(points[at], splits[0][node])
                border = splits[1][node]
                inner, outer = away <= border, away > border - radius
                at = np.concatenate([at[inner], at[outer]])
                node = np.concatenate([2 * node[inner] + 1, 2 * node[outer] + 2])
            yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(points[at].view(np.int64))], ["shard", "bits"])

    def link(group: pd.DataFrame) -> pd.DataFrame:
        values = group["bits"].to_numpy(np.int64)
        pairs = linked_pairs(values.view(np.uint64), radius)
        return pd.DataFrame({"a": values[pairs[:, 0]], "b": values[pairs[:, 1]]})

    return (fingerprints.select("bits").mapInArrow(shard, "shard bigint, bits bigint")
            .groupBy("shard").applyInPandas(link, "a bigint, b bigint"))


def _vantage_splits(sample: np.ndarray, levels: int) -> tuple[np.ndarray, np.ndarray]:
    """Vantage point and border distance of every inner node of a binary tree, by node number."""
    nodes = 2 ** levels - 1
    vantage, border = np.zeros(nodes, np.uint64), np.full(nodes, 32.0)
    parts = {0: sample}
    for node in range(nodes):
        part = parts.pop(node)
        if len(part):
            vantage[node] = part[len(part) // 2]
            away = _distance(part, vantage[node])
            border[node] = np.median(away)
        inner = _distance(part, vantage[node]) <= border[node]
        parts[2 * node + 1], parts[2 * node + 2] = part[inner], part[~inner]
    return vantage, border


def smallest_reachable(links: DataFrame, names: DataFrame) -> DataFrame:
    """For every ``bits`` in ``links`` the smallest ``name`` reachable from it.

    ``names`` gives a ``name`` per ``bits``. Names may be null or repeat: equal
    names don't connect anything, and a group without any name gets null.

    Groups are found by a ``root``, at first each node itself. In each step a
    node takes the least root among its neighbours; then all nodes move on to the
    least root that this root, or any node that had it, has now. So a whole part moves
    when one of its nodes meets a lesser one, and long chains take few steps.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    current = both.select(F.col("a").alias("bits"), F.col("a").alias("root")).distinct().checkpoint()
    changed = True
    while changed:
        offers = both.join(current.select(F.col("bits").alias("b"), "root"), "b")
        lowest = offers.groupBy(F.col("a").alias("bits")).agg(F.min("root").alias("offer"))
        moved = current.join(lowest, "bits").select(
            "bits", F.col("root").alias("old"), F.least("root", "offer").alias("root")).checkpoint()
        further = (moved.select(F.explode(F.array_distinct(F.array("bits", "old"))).alias("at"), "root")
                   .groupBy(F.col("at").alias("root")).agg(F.min("root").alias("further")))
        moved = moved.join(further, "root").select("bits", "old", F.col("further").alias("root")).checkpoint()
        changed = not moved.where("root != old").isEmpty()
        current = moved.drop("old")
    named = current.join(names.select("bits", "name"), "bits")
    least = named.groupBy("root").agg(F.min("name").alias("name"))
    return current.join(least, "root").select("bits", "name").checkpoint()


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3,
                    max_bits: int = 2) -> DataFrame:
    """``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    Rows whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest key reachable over links, the row's own
    included. Texts without words (null, empty, blank) have fingerprint zero and
    are linked like any other. Repeated rows stay.
    """
    checkpoint_dir(df.sparkSession)
    rows = with_simhash(df, key, text, shingle_words).checkpoint()
    names = rows.groupBy("bits").agg(F.min(key).alias("name")).checkpoint()
    links = near_links(names.select("bits"), max_bits)
    groups = smallest_reachable(links, names).withColumnRenamed("name", "group")
    smallest = names.join(groups, "bits", "left").select("bits", F.coalesce("group", "name").alias("component_id"))
    return rows.join(smallest, "bits").select(
        key, F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each(df: DataFrame, key: str = "doc_id", text: str = "text", **options: int) -> DataFrame:
    """The rows of ``df`` whose key is the smallest of their near-duplicate group."""
    found = near_duplicates(df, key, text, **options)
    return df.join(found.where(F.col(key) == F.col("component_id")).select(key).distinct(), key, "left_semi")
