"""Hard negatives by exact inner-product search in cover trees.

Rows are dealt into shards by a hash of their key, and each shard becomes a cover
tree. An extra coordinate gives all its vectors the same length, so that a large
inner product means a small distance. Every node has a covering radius, the
distance from its centre to its farthest row, which bounds the inner products
below it. A search goes down level by level, leaves out nodes outside its score
window, verifies the most promising leaves first, and stops when no other leaf can
add to its best rows. Searches are dealt out in blocks, each against every shard.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.vectors import matrix_of
from panelcast.session import checkpoint_dir

_LEAF = 256
_BRANCHES = 16
_MOST_SCORES = 1 << 20


@dataclass
class Level:
    """Nodes at one depth: the row at the centre, the covering radius, the parent, and the rows of a leaf."""

    centre: np.ndarray
    radius: np.ndarray
    parent: np.ndarray
    rows: list[np.ndarray | None]


class CoverTree:
    """A cover tree over vectors of whole numbers."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors.astype(np.float64)
        square = (self.vectors ** 2).sum(axis=1)
        self.longest = square.max()
        self._lifted = np.column_stack([self.vectors, np.sqrt(self.longest - square)])
        self.levels: list[Level] = []
        todo = [(np.arange(len(vectors)), 0, -1)]
        while todo:
            level, deeper = Level(*(np.zeros(len(todo), k) for k in (np.int64, np.float64, np.int64)), []), []
            for i, (rows, centre, parent) in enumerate(todo):
                away = self._distance(rows, centre)
                level.centre[i], level.radius[i], level.parent[i] = centre, away.max(), parent
                leaf = len(rows) <= _LEAF or not away.max()
                level.rows.append(rows if leaf else None)
                if not leaf:
                    deeper += [(*child, i) for child in self._split(rows, away, centre)]
            self.levels.append(level)
            todo = deeper
        del self._lifted

    def _distance(self, rows: np.ndarray, centre: int) -> np.ndarray:
        return np.sqrt(((self._lifted[rows] - self._lifted[centre]) ** 2).sum(axis=1))

    def _split(self, rows: np.ndarray, away: np.ndarray, centre: int) -> list[tuple[np.ndarray, int]]:
        """Rows by their nearest centre; each new centre is the row farthest from those before it."""
        centres, nearest, limit = [centre], np.zeros(len(rows), np.int64), away.max() / 2
        while len(centres) < _BRANCHES and away.max() > limit:
            centres.append(int(rows[away.argmax()]))
            own = self._distance(rows, centres[-1])
            nearest[own < away] = len(centres) - 1
            away = np.minimum(away, own)
        return [(rows[nearest == i], c) for i, c in enumerate(centres)]

    def leaf_bounds(self, queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """For every query and leaf the highest possible score inside the window, or -inf; and the leaves' rows."""
        square = (queries ** 2).sum(axis=1)[:, None]
        slack = 1e-9 * (square + self.longest) + 1e-6
        open_above, bounds, leaves = np.ones((len(queries), 1), bool), [], []
        for level in self.levels:
            scores = queries @ self.vectors[level.centre].T
            away = np.sqrt(np.maximum(0, square + self.longest - 2 * scores))
            most = (square + self.longest - np.maximum(0, away - level.radius) ** 2) / 2 + slack
            least = (square + self.longest - (away + level.radius) ** 2) / 2 - slack
            inside = open_above[:, level.parent] & (most >= low[:, None]) & (least <= high[:, None])
            is_leaf = np.array([rows is not None for rows in level.rows])
            bounds.append(np.where(inside, np.minimum(most, high[:, None]), -np.inf)[:, is_leaf])
            leaves += [rows for rows in level.rows if rows is not None]
            open_above = inside
        return np.concatenate(bounds, axis=1), leaves


def _best(found: list[np.ndarray], count: int) -> np.ndarray:
    """The first ``count`` rows (query, score, key) of each query, by falling score, then key."""
    rows = np.concatenate(found)
    rows = rows[np.lexsort((rows[:, 2], -rows[:, 1], rows[:, 0]))]
    new = np.diff(rows[:, 0], prepend=-1) != 0
    rank = np.arange(len(rows)) - np.maximum.accumulate(np.where(new, np.arange(len(rows)), 0))
    return rows[rank < count]


def search(tree: CoverTree, keys: np.ndarray, labels: np.ndarray, asked: dict[str, np.ndarray], count: int) -> np.ndarray:
    """The best ``count`` rows (query, score, key) of one tree for each query.

    A query has a ``vector``, the ``key`` of a row to leave out, a score window from
    ``low`` to ``high``, and a ``label`` that rows must share (``same``) or not.
    """
    bounds, leaves = tree.leaf_bounds(asked["vector"].astype(np.float64), asked["low"], asked["high"])
    # Sums of products are exact in doubles up to 2^53, and in 64-bit integers beyond.
    largest = np.abs(asked["vector"]).max(initial=0) * np.abs(tree.vectors).max() * tree.vectors.shape[1]
    kind = np.float64 if largest < 2 ** 53 else np.int64
    queries, vectors = asked["vector"].astype(kind), tree.vectors.astype(kind, copy=False)
    order = np.argsort(-bounds, axis=1, kind="stable")
    best, worst = np.zeros((0, 3), np.int64), np.full(len(bounds), -np.inf)
    for turn in range(len(leaves)):
        leaf = order[:, turn]
        bound = bounds[np.arange(len(bounds)), leaf]
        waiting = np.flatnonzero((bound >= worst) & (bound > -np.inf))
        if not len(waiting):
            break
        waiting = waiting[np.argsort(leaf[waiting], kind="stable")]
        found = [best]
        for group in np.split(waiting, np.flatnonzero(np.diff(leaf[waiting])) + 1):
            rows = leaves[leaf[group[0]]]
            step = max(1, _MOST_SCORES // len(rows))
            for some in (group[at:at + step] for at in range(0, len(group), step)):
                score = queries[some] @ vectors[rows].T
                fits = (score >= np.maximum(asked["low"], worst)[some, None]) & (score <= asked["high"][some, None])
                i, j = np.nonzero(fits)
                query, row = some[i], rows[j]
                right = ((labels[row] == asked["label"][query]) == asked["same"][query]) & (keys[row] != asked["key"][query])
                hits = np.column_stack([query, score[i, j].astype(np.int64), keys[row]])[right]
                found.append(_best([hits], count) if len(hits) else hits)
        best = _best(found, count)
        number = np.bincount(best[:, 0], minlength=len(bounds))
        full = np.flatnonzero(number >= count)
        worst[full] = best[np.cumsum(number)[full] - 1, 1]
    return best


def _trees(rows: DataFrame, shards: int) -> DataFrame:
    """One cover tree per shard of (``key``, ``label``, ``vector``); of rows with equal keys, the least one counts."""

    def build(group: pa.Table) -> pa.Table:
        group = group.sort_by([("key", "ascending"), ("label", "ascending"), ("order", "ascending")]).combine_chunks()
        keys = group["key"].to_numpy()
        first = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1))
        vectors = matrix_of(group["vector"].combine_chunks(), len(group["vector"][0]))[first]
        packed = pickle.dumps((CoverTree(vectors), keys[first], group["label"].to_numpy()[first]))
        return pa.table({"shard": [group["shard"][0].as_py()], "tree": pa.array([packed], pa.binary())})

    dealt = rows.withColumn("shard", F.pmod(F.xxhash64("key"), F.lit(shards)).cast("bigint"))
    return dealt.withColumn("order", F.xxhash64("vector")).groupBy("shard").applyInArrow(build, "shard bigint, tree binary")


def _searched(trees: DataFrame, shards: int, asked: DataFrame, count: int, blocks: int) -> DataFrame:
    """The first ``count`` rows for every search, with their ``rank``, over all trees."""

    def run(tree: pa.Table, group: pa.Table) -> pa.Table:
        best = np.zeros((0, 3), np.int64)
        if tree.num_rows and group.num_rows:
            columns = {c: group[c].to_numpy() for c in ("key", "label", "same", "low", "high")}
            columns["vector"] = matrix_of(group["vector"].combine_chunks(), len(group["vector"][0]))
            best = search(*pickle.loads(tree["tree"][0].as_py()), columns, count)
        return pa.table({"key": group["key"].take(best[:, 0]), "positive": group["positive"].take(best[:, 0]),
                         "other": best[:, 2], "score": best[:, 1]})

    every = lambda n: F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint")))
    dealt = asked.withColumn("block", F.pmod(F.xxhash64("key"), F.lit(blocks)).cast("bigint")).withColumn("shard", every(shards))
    found = (trees.withColumn("block", every(blocks)).groupBy("shard", "block").cogroup(dealt.groupBy("shard", "block"))
             .applyInArrow(run, "key bigint, positive bigint, other bigint, score bigint"))
    order = Window.partitionBy("key", "positive").orderBy(F.desc("score"), "other")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(df: DataFrame, anchors: Column, key: str, label: str, vector: str, positives: int = 5,
                        negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives``.

    A row's score is its inner product with the anchor; ties go to the smaller key.
    Positives share the anchor's label. Negatives have another label and score at
    most as high as the positive and at least ``least_percent`` of that, so a
    positive with a negative score has none. ``vector`` holds equally long arrays of
    whole numbers (see ``whole_vectors``), and keys are whole numbers.

    Rows with a null key, label or vector take no part; of rows with the same key,
    one counts. Anchors without positives or negatives are missing in the result.
    """
    checkpoint_dir(df.sparkSession)
    rows = df.select(F.col(key).cast("bigint").alias("key"), F.col(label).cast("bigint").alias("label"),
                     F.col(vector).alias("vector"), F.coalesce(anchors, F.lit(False)).alias("anchor"))
    rows = rows.dropna(subset=["key", "label", "vector"])
    count, asking = rows.agg(F.count("*"), F.count_if("anchor")).first()
    # At least 64 shards once there are rows enough, and none too large for one task.
    shards = 1 + count // min(200_000, max(8_192, count // 64))
    blocks = 1 + asking // 20_000
    trees = _trees(rows.drop("anchor"), shards).checkpoint()
    first = F.min(F.struct("label", F.xxhash64("vector").alias("order"), "vector")).alias("first")
    asked = rows.where("anchor").groupBy("key").agg(first).select("key", "first.label", "first.vector").checkpoint()
    every, none = F.lit(float("inf")), F.lit(None).cast("bigint")
    good = _searched(trees, shards, asked.select("*", none.alias("positive"), F.lit(True).alias("same"),
                                                 (-every).alias("low"), every.alias("high")), positives, blocks)
    good = good.select("key", F.col("other").alias("positive"), F.col("score").alias("positive_score")).checkpoint()
    top = F.col("positive_score")
    windows = good.where(top >= 0).join(asked, "key").select(
        "key", "label", "vector", "positive", F.lit(False).alias("same"),
        F.ceil(top * least_percent / 100).cast("double").alias("low"), top.cast("double").alias("high"))
    bad = _searched(trees, shards, windows, negatives, blocks)
    return bad.join(good, ["key", "positive"]).select(
        F.col("key").alias("anchor_id"), F.col("positive").alias("positive_id"), F.col("rank").cast("int").alias("rank"),
        F.col("other").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
