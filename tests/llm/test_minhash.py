"""Similar texts against a comparison of all pairs. All texts are made up for the tests."""

import random
import re

import numpy as np
import pyarrow as pa

from panelcast.llm import minhash, queries


def made_up_texts():
    draw = random.Random(8)
    words = [f"w{i}" for i in range(500)]
    texts = ["", None, " \n", "One two", "one  TWO", "one two three four five", "É é É é É é"]
    for _ in range(12):
        base = draw.choices(words, k=draw.choice([30, 120, 400]))
        for _ in range(12):  # near copies that differ in up to a few places, so some links hold and some don't
            copy = list(base)
            for _ in range(draw.randint(0, max(1, len(base) // 60))):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            texts.append(" ".join(copy))
    return texts


def groups_of(texts, percent):
    sets = []
    for text in texts:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [len(s) for s in sets], group


def test_groups_agree_with_a_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(minhash, "_CHUNK", 5)
    texts = made_up_texts()
    rows = [(i, t, "a", "b") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[20], (None, texts[9], "a", "b"), (None, None, "a", "b")],
                                 "doc_id bigint, text string, key string, band string")
    got = minhash.similar_texts(docs, percent=85).collect()
    sizes, group = groups_of(texts, 85)
    assert len(got) == len(texts) + 3 and len(set(group)) > 20
    for r in got:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id, r.kept) == (sizes[r.doc_id], group[r.doc_id], group[r.doc_id] == r.doc_id)
    assert minhash.similar_texts(docs.limit(0)).count() == 0


def test_signatures_estimate_the_similarity_of_sets():
    texts = [" ".join(f"x{i}" for i in range(a, b)) for a, b in ((0, 504), (100, 604), (0, 20), (0, 504))]
    hashes, owner = minhash.shingle_sets(pa.array(texts), 5)
    found = minhash.signatures(hashes, owner, 4, slots=256)
    assert (found[0] == found[3]).all() and (found != np.uint64(2 ** 64 - 1)).all()
    assert abs((found[0] == found[1]).mean() - 400 / 600) < 0.1


def test_links_join_sets_of_different_groups_only():
    sets = [np.arange(a, a + 20) for a in (0, 0, 1, 2, 100)]
    links = minhash.links_between_groups(sets, np.arange(5), np.array([7, 7, 7, 8, 9]), percent=85)
    assert links == [(3, 2)]


def test_a_large_bucket_of_similar_sets_needs_few_links():
    sets = [np.arange(a % 3, a % 3 + 40) for a in range(60)]
    links = minhash.links_between_groups(sets, np.arange(60), np.arange(60), percent=85)
    assert len(links) == 59 and {x for link in links for x in link} == set(range(60))


def test_the_job_reads_whole_documents(spark, tmp_path):
    text = " ".join(f"w{i}" for i in range(9000))
    rows = [(1, text), (2, text + " end"), (3, text + " other" * 5000), (4, "short")]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r.component_id for r in queries.document_similar_texts(spark, str(tmp_path)).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4}  # repeated words add few distinct shingles
