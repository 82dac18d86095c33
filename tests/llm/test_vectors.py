"""Whitening and hard-negative mining against brute-force versions. All vectors are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.llm import queries
from panelcast.llm.hard_negatives import CoverTree, mine_hard_negatives, search
from panelcast.llm.vectors import whole_vectors
from panelcast.llm.whitening import principal_directions, whiten

SCHEMA = "vec_id bigint, label int, embedding array<float>, key string, vector string"


@pytest.fixture(scope="module")
def rows():
    """Vectors with very different deviations, ties, odd rows and columns whose names the operators use inside."""
    random = np.random.default_rng(5)
    values = random.normal(size=(300, 12)) * np.linspace(0.02, 1, 12) + 3
    good = [(i, int(random.integers(3)), v.astype(np.float32).tolist(), "a", "b") for i, v in enumerate(values)]
    good += [(300 + i, i % 3, good[7][2], "a", "b") for i in range(12)]  # the same vector again
    odd = [(900, 1, None, None, None), (901, 1, [None] + [1.0] * 11, "a", "b"), (902, 1, [float("nan")] * 12, "a", "b"),
           (903, 1, [float("-inf")] + [1.0] * 11, "a", "b"), (904, None, [1.0] * 12, "a", "b")]
    return good, odd


@pytest.fixture
def table(spark, rows):
    return spark.createDataFrame([*rows[0], *rows[1]], SCHEMA)


def test_whole_vectors_fill_up_short_ones_and_leave_out_unusable_ones(spark):
    df = spark.createDataFrame([(1, [0.5, -0.3]), (2, [1e30]), (3, []), (4, None), (5, [None, 1.0])], "i int, v array<double>")
    got = {r.i: r.v for r in whole_vectors(df, "v", 10, 100).collect()}
    assert got == {1: [105, 97], 2: [(1 << 28) + 100, 100], 3: [100, 100]}


def test_whitening_agrees_with_a_full_decomposition(table, rows):
    used = [r for r in [*rows[0], *rows[1]] if r[0] == 904 or r[0] < 900]
    x = np.floor(64 * np.array([r[2] for r in used], float)) + 1_000_000
    away = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(away.T @ away / len(x))
    values, vectors = values[::-1], vectors[:, ::-1]
    found = whiten(whole_vectors(table, "embedding", 64, 1_000_000), "vec_id", "embedding", components=5)
    got = found.toPandas().set_index("vec_id").loc[[r[0] for r in used]]
    expected = away @ vectors[:, :5] / np.sqrt(values[:5])
    white = np.stack(got["whitened"])
    assert np.allclose(white * np.sign((white * expected).sum(axis=0)), expected, atol=1e-9)
    assert np.allclose(got["explained"].iloc[0], values[:5] / values.sum(), rtol=1e-9)
    assert got["identity_error"].max() < 1e-9 and (got["n"] == len(x)).all()
    whole, sums = x.astype(int).astype(object), x.astype(int).sum(axis=0).astype(object)
    assert [int(d) for d in got["deviation"]] == ((len(x) * whole - sums) ** 2).sum(axis=1).tolist()


def test_whitening_without_variance_has_no_components(table, spark):
    whole = whole_vectors(table, "embedding", 64)
    assert whiten(whole.limit(0), "vec_id", "embedding").count() == 0
    one = whiten(whole.where("vec_id >= 300 AND vec_id < 900"), "vec_id", "embedding").collect()
    assert len(one) == 12 and all(r.whitened == [] and r.deviation == 0 for r in one)


def test_few_passes_find_the_leading_directions_of_long_vectors():
    random = np.random.default_rng(1)
    x = random.normal(size=(400, 200)) * np.geomspace(1, 1e-6, 200)
    passes = []

    def products(v):
        passes.append(1)
        return (x @ v).T @ (x @ v), x.T @ (x @ v)

    found, lengths = principal_directions(products, 200, 4)
    _, s, vt = np.linalg.svd(x)
    assert len(passes) < 20 and np.allclose(lengths, s[:4]) and np.allclose(np.abs((found * vt[:4].T).sum(axis=0)), 1)


def brute_force(rows, every, scale):
    found = []
    whole = {r[0]: (r[1], np.floor(scale * np.array(r[2], float)).astype(int)) for r in rows}
    for a, (label, x) in whole.items():
        if a % every:
            continue
        ranked = sorted((-int(x @ y), k) for k, (_, y) in whole.items() if k != a)
        for top, p in [(-s, k) for s, k in ranked if whole[k][0] == label][:5]:
            fits = [(k, -s) for s, k in ranked if whole[k][0] != label and 80 * top <= -100 * s <= 100 * top]
            found += [(a, p, i + 1, k, top, s) for i, (k, s) in enumerate(fits[:5])]
    return sorted(found)


def test_hard_negatives_agree_with_brute_force(table, rows):
    whole = whole_vectors(table.union(table.limit(3)), "embedding", 256)
    mined = mine_hard_negatives(whole, F.col("vec_id") % 4 == 0, "vec_id", "label", "embedding")
    assert sorted(map(tuple, mined.collect())) == brute_force(rows[0], 4, 256)
    assert mine_hard_negatives(whole.limit(0), F.lit(True), "vec_id", "label", "embedding").count() == 0


def test_a_deep_cover_tree_skips_leaves_and_misses_nothing():
    random = np.random.default_rng(2)
    centres = random.integers(-900, 900, size=(40, 6))
    vectors = centres[random.integers(40, size=6000)] + random.integers(-9, 9, size=(6000, 6))
    tree, keys, labels = CoverTree(vectors), np.arange(6000), np.zeros(6000, np.int64)
    assert len(tree.levels) > 2
    queries = vectors[:30]
    best = (queries @ vectors.T).max(axis=1)
    asked = {"vector": queries, "key": np.full(30, -1), "label": np.zeros(30, np.int64), "same": np.ones(30, bool),
             "low": best * 0.5, "high": best * 0.9}
    bounds, leaves = tree.leaf_bounds(queries.astype(float), asked["low"], asked["high"])
    assert (bounds == -np.inf).mean() > 0.3 and sum(map(len, leaves)) == 6000
    got = search(tree, keys, labels, asked, 5)
    for i in range(30):
        score = vectors @ queries[i]
        fits = np.flatnonzero((score >= asked["low"][i]) & (score <= asked["high"][i]))
        expected = fits[np.lexsort((fits, -score[fits]))][:5]
        assert got[got[:, 0] == i, 2].tolist() == expected.tolist()


def test_the_whitening_job_gives_a_row_per_component(table, tmp_path, spark):
    table.write.parquet(f"{tmp_path}/embeddings.parquet")
    got = queries.whitened_embeddings(spark, str(tmp_path)).toPandas()
    assert len(got) == 313 * 12 and set(got["component"]) == set(range(1, 13))
    assert abs(got.drop_duplicates("component")["explained"].sum() - 1) < 1e-9
