"""Operators on texts against brute-force versions and round trips. All texts are made up for the tests."""

import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelcast.llm import bpe_transducer, credentials, fingerprints, language_id, mixing, perplexity
from panelcast.llm import rule_forest, simhash, token_files, toxicity
from panelcast.llm import textarrays as T
from panelcast.llm.pieces import SPLIT_PATTERN, WordTokens
from panelcast.llm.subwords import SubwordClassifier

ODD = ["", None, " ", "a", "a b c a b c a", "x  y \n\n z ", "É ß 日本 語 😀", "don't stop 123!?", "\x0b\x1c tab\t",
       "same line\nother\nsame line", "\n\n", "a" * 3000, "word " * 3000]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    words = ["the", "river", "stone", "über", "café", "ran", "slowly", "1999", "home,", "night."]
    return ODD + [" ".join(rng.choices(words, k=rng.randint(1, 80))) for _ in range(40)]


@pytest.fixture
def docs(spark, texts):
    """Odd rows, one of them twice, with columns whose names clash with those the operators use inside."""
    rows = [(i, t, "en" if i % 3 else None, "a", "b") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5]], "doc_id bigint, text string, lang string, key string, bits string")


@pytest.fixture
def none(docs):
    return docs.limit(0)


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_bpe_agrees_with_the_library_and_decodes_back(docs, none, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    known = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, special_tokens={},
                              mergeable_ranks=bpe_transducer.read_ranks(path))
    got = by_id(bpe_transducer.encode_texts(docs, path, with_ids=True, decode_tokens=7))
    for i, text in enumerate(texts):
        assert list(got[i].token_ids) == known.encode_ordinary(text or "")
        assert got[i].decoded_sha256 == __import__("hashlib").sha256((text or "").encode()).hexdigest()
    assert bpe_transducer.encode_texts(none, path).count() == 0


def test_token_files_agree_with_the_library_and_keep_order(spark, docs, none, texts, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    once = docs.dropDuplicates(["doc_id"])
    token_files.write_token_files(once, path, f"{tmp_path}/ids", rows_per_block=10)
    got, start = by_id(token_files.read_token_files(spark, f"{tmp_path}/ids")), 0
    for i, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert (got[i].start, got[i].n_tokens, got[i].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    token_files.write_token_files(none, path, f"{tmp_path}/no-ids")
    assert token_files.read_token_files(spark, f"{tmp_path}/no-ids").count() == 0


def test_recurring_words_are_encoded_once_among_many_rare_ones():
    asked = Counter()

    def encode_piece(piece):
        asked[piece] += 1
        return piece.encode() + b"|"

    words = WordTokens(encode_piece, most_words=300, most_pieces=200)
    often = ["stonebridge,", "riverside", "x1y2,z3"]
    for step in range(20):
        texts = [None, "a  b", *(" ".join([f"{step}", *often, f"rare{step}x{i}"]) for i in range(50))]
        got = words.encode(pa.array(["cut off", *texts]).slice(1), b"$").to_pylist()
        assert got == ["".join(p + "|" for p in regex.findall(SPLIT_PATTERN, t or "")).encode() + b"$" for t in texts]
    assert asked[" stonebridge"] == asked[" riverside"] == 1


def test_grammar_gives_random_access():
    ids = np.random.default_rng(1).zipf(1.4, 50_000).clip(max=900).astype(np.uint16)
    grammar = token_files.compress(ids)
    assert len(grammar.symbols) < len(ids) and (grammar.expand() == ids).all()
    assert all((grammar.expand(a, a + 50) == ids[a:a + 50]).all() for a in range(0, 49_000, 977))


def test_fingerprints_ignore_order_and_follow_edits(spark):
    rows = [("one\ntwo\nthree", "three\none\ntwo", "one\nthree", "two"), ("", None, "", "")]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string")
    f = fingerprints.with_fingerprints(df, {c: f"f{c}" for c in "abcd"})
    got = f.select((F.col("fa") == F.col("fb")).alias("order"),
                   (fingerprints.with_paragraphs("fc", "fd") == F.col("fa")).alias("added"),
                   (fingerprints.without_paragraphs("fa", "fd") == F.col("fc")).alias("removed"),
                   fingerprints.likeness("fa", "fb").alias("same"), fingerprints.likeness("fa", "fc").alias("near"))
    first, empty = got.collect()
    assert first.order and first.added and first.removed and first.same == 1 and 0.2 < first.near < 1
    assert empty.order and empty.near == 1


def test_simhash_groups_agree_with_all_pairs(docs, none, texts):
    def brute(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    want = [brute(t) for t in texts]
    group = list(range(len(want)))
    for _ in want:
        group = [min(group[j] for j, b in enumerate(want) if (a ^ b).bit_count() <= 2) for a in want]
    got = by_id(simhash.near_duplicates(docs))
    assert [(int(got[i].fingerprint, 16), got[i].component_id) for i in range(len(want))] == list(zip(want, group))
    assert simhash.near_duplicates(none).count() == 0


def test_shards_keep_every_link(spark):
    rng = np.random.default_rng(3)
    points = rng.integers(0, 2**62, 600)
    points = np.unique(np.concatenate([points, points[:200] ^ 5, points[:100] ^ (1 << 40), points[:50] ^ 4]))
    df = spark.createDataFrame([(int(p),) for p in points], "bits bigint")
    links = simhash.near_links(df, 2, per_shard=60).collect()
    near = {(int(a), int(b)) for a in points for b in points if a < b and (int(a) ^ int(b)).bit_count() <= 2}
    assert {tuple(sorted(x)) for x in links} <= near

    def parts(pairs):
        top = {int(p): int(p) for p in points}
        for _ in range(12):
            for a, b in pairs:
                top[a] = top[b] = min(top[a], top[b])
        return top

    assert parts(links) == parts(near)


def test_groups_follow_links_and_not_names(spark):
    names = spark.createDataFrame([(10, 1), (11, None), (12, 2), (20, 5), (21, 3), (30, 5), (31, 7), (40, None), (41, None)],
                                  "bits bigint, name bigint")
    links = spark.createDataFrame([(10, 11), (12, 11), (20, 21), (30, 31), (41, 40)], "a bigint, b bigint")
    got = {r.bits: r.name for r in simhash.smallest_reachable(links, names).select("bits", "name").collect()}
    assert got == {10: 1, 11: 1, 12: 1, 20: 3, 21: 3, 30: 5, 31: 5, 40: None, 41: None}


def test_long_chains_are_one_group(spark):
    rng = np.random.default_rng(5)
    chain = np.unique(np.bitwise_xor.accumulate(np.int64(1) << rng.integers(0, 62, 3000)))
    df = spark.createDataFrame([(int(p), int(p)) for p in chain], "bits bigint, name bigint")
    got = simhash.smallest_reachable(simhash.near_links(df, 2), df).select("name").distinct().collect()
    assert [r.name for r in got] == [int(chain[0])]


def test_close_points_are_linked_as_by_all_pairs():
    points = np.unique(np.random.default_rng(6).integers(0, 2**14, 900).astype(np.uint64) * np.uint64(5))

    def groups(links):
        top = list(range(len(points)))
        while any(top[a] != top[b] for a, b in links):
            for a, b in links:
                top[a] = top[b] = min(top[a], top[b])
        return top

    for radius in (0, 1, 2):
        near = np.argwhere(np.bitwise_count(points[:, None] ^ points[None, :]) <= radius)
        pairs = simhash.linked_pairs(points, radius)
        assert {tuple(p) for p in pairs.tolist()} <= {tuple(p) for p in near.tolist()}
        assert groups(pairs) == groups(near)


def test_rule_counts_agree_with_brute_force(spark, docs, none, texts):
    labels = spark.createDataFrame([(i, 1) for i in range(60)], "doc_id bigint, quality int")
    got = by_id(rule_forest.filter_by_rules(docs, labels))
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words) == (
            len(words), sum(map(len, words)), len(covered))
        assert not (got[i].base_failed and got[i].kept)
    assert got[9].n_dup_lines == 1
    assert rule_forest.filter_by_rules(none, labels).count() == 0


def test_weak_parts_need_their_complement():
    kinds = lambda text: [k for k, _, _ in credentials.secret_spans(text)]
    token = "aB3dEfGh1JkLmNoPqRsTuV"
    assert kinds(f"note {token} and https://db.example.com/x") == []
    assert kinds(f"user: bob1 {token} https://db.example.com/x") == ["identifier", "token", "endpoint"]
    assert kinds(f"user: bob1 {'x ' * 200} {token}") == []
    assert kinds('Password = "abcdefghijkl"') == ["assign"] and kinds("AKIA" + "B" * 14) == ["access"]
    assert kinds("token: short") == [] and kinds("0123456789abcdef") == ["hex"]


def test_redaction_keeps_rows_and_columns(docs, none, texts):
    clean = credentials.redact_secrets(docs, length=None)
    assert clean.columns == docs.columns and by_id(clean)[5].text == texts[5] and by_id(clean)[1].text is None
    assert credentials.redact_secrets(none).count() == 0
    assert credentials.redacted("a token=abcdefghijklm b", [("assign", 2, 21)]) == "a [secret] b"


def test_perplexity_rejects_symbol_noise(spark, none):
    rng = random.Random(2)
    good = [" ".join(rng.choices("the old river ran past our quiet house".split(), k=60)) for _ in range(60)]
    noise = ["".join(rng.choices("#$%&*<>QXZ", k=300)) for _ in range(5)]
    df = spark.createDataFrame([(i, t, "en") for i, t in enumerate([*good, *noise, None])],
                               "doc_id bigint, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(60)], "doc_id bigint, quality int")
    got = by_id(perplexity.filter_by_perplexity(df, labels, quantile=1.0))
    assert [got[i].kept for i in range(66)] == [True] * 60 + [False] * 5 + [True]
    assert perplexity.filter_by_perplexity(none, labels).count() == 0
    assert all(r.kept for r in perplexity.filter_by_perplexity(df, labels.limit(0)).collect())


def test_kneser_ney_probabilities_add_up(spark):
    df = spark.createDataFrame([("the cat sat on the mat and the hat",)], "text string")
    words, pairs, unknown = perplexity.kneser_ney(perplexity.count_pairs(df, "text"))
    words, gains = {r.word: r for r in words.collect()}, {(r.before, r.word): r.gain for r in pairs.collect()}
    assert len(words) == 8 and len(gains) == 10
    for v, first in words.items():
        seen = sum(first.rest * r.chance * gains.get((v, w), 1) for w, r in words.items())
        assert abs(seen + first.rest * unknown - 1) < 1e-9


def test_finding_word_pairs_takes_little_memory():
    one = "the river, runs past 12 old mills\n" * 50
    texts = T.texts_of(pa.array([one, None, ""] * 1200))
    before, word, text = perplexity.word_pairs(texts)
    first = perplexity.word_pairs(T.texts_of(pa.array([one])))
    assert (before == np.tile(first[0], 1200)).all() and (word == np.tile(first[1], 1200)).all()
    assert (text == np.repeat(np.arange(0, 3600, 3), len(first[0]))).all()
    tracemalloc.start()
    perplexity.word_pairs(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 3 * (before.nbytes + word.nbytes + text.nbytes)


def test_perplexity_tells_word_order_and_scripts_apart(spark):
    rng = random.Random(3)
    lines = ["the old river ran past our house", "a quiet night fell on green hills", "河水静静流过老房子"]
    good = [" ".join(rng.choices(lines, k=12)) for _ in range(40)]
    mixed = [" ".join(rng.sample(t.split(), len(t.split()))) for t in good[:3]]
    other = ["".join(rng.choices("语言模型计算概率", k=100))]
    df = spark.createDataFrame([(i, t, "en") for i, t in enumerate([*good, *mixed, *other, good[0]])],
                               "doc_id bigint, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(40)], "doc_id bigint, quality int")
    got = by_id(perplexity.filter_by_perplexity(df.union(df.where("doc_id = 44")), labels, quantile=1.0))
    assert [got[i].kept for i in range(45)] == [True] * 40 + [False] * 4 + [True]


def test_perplexity_tells_capitals_apart(spark):
    rng = random.Random(4)
    good = [" ".join(rng.choices(["RIVER", "HOUSE", "NIGHT", "STONE"], k=30)) for _ in range(20)]
    other = good[0].translate(str.maketrans("RIVEHOUSNGT", "QXZWKJYFPBD"))
    df = spark.createDataFrame([(i, t, "en") for i, t in enumerate([*good, other])], "doc_id bigint, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(20)], "doc_id bigint, quality int")
    got = by_id(perplexity.filter_by_perplexity(df, labels, quantile=1.0))
    assert [got[i].kept for i in range(21)] == [True] * 20 + [False]


def test_language_and_mixing(spark, none):
    rng = random.Random(5)
    words = {"en": "the and river house with stone".split(), "de": "der und fluss haus mit stein".split()}
    rows = [(i, " ".join(rng.choices(words[lang], k=30)), lang) for i, lang in
            enumerate(["en"] * 90 + ["de"] * 30)] + [(120, None, "en"), (121, "123 !", "de")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    got = by_id(language_id.predict_languages(df, df))
    assert all(got[i].lang_pred == lang for i, _, lang in rows[:120])
    assert got[120].lang_pred == got[121].lang_pred == "und"
    rates = by_id(mixing.mixing_rates(df, df, {"en": 0.5, "de": 0.5}))
    tokens = [sum(rates[i].rate * 30 for i, _, lang in rows[:120] if lang == x) for x in ("en", "de")]
    assert abs(tokens[0] - tokens[1]) < 0.05 * tokens[0] and min(r.rate for r in rates.values()) >= 0
    assert mixing.mix(df, df).columns == df.columns
    assert language_id.predict_languages(none, none).count() == mixing.mixing_rates(none, none).count() == 0


def test_mixing_keeps_every_document(spark):
    rng = random.Random(8)
    both = "radio hotel taxi menu film bus".split()
    words = {"en": [*both, "the", "and", "river"], "de": [*both, "der", "und", "fluss"]}
    rows = [(i, " ".join(rng.choices(words[lang], k=12)), lang) for i, lang in enumerate(["en"] * 300 + ["de"] * 60)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    assert min(r.rate for r in mixing.mixing_rates(df, df).collect()) >= 1
    assert {r.doc_id for r in mixing.mix(df, df).collect()} == set(range(360))


def test_language_training_survives_repeated_words_with_mixed_labels():
    texts = ["aaaa" * 50, "aaaa" * 50, "the river and the stone", "der fluss und der stein"] * 60
    model = SubwordClassifier(texts, ["en", "de", "en", "de"] * 60)
    assert (model.probabilities(T.texts_of(pa.array(texts[2:4]))).argmax(1) == [1, 0]).all()


def test_toxicity_reads_long_runs_to_their_end():
    rng = random.Random(9)
    plain = "the old river ran past our quiet house under green hills by night".split()
    texts = [rng.choices(plain, k=30) for _ in range(200)]
    for i in range(0, 200, 2):
        texts[i][rng.randrange(30)] = "grumblewort"
    network = toxicity.WindowNetwork([" ".join(t) for t in texts], 1 - np.arange(200) % 2)
    start = "x" * 40
    ends = network.strongest(T.texts_of(pa.array([start + "river", start + "grumblewort"])))
    assert abs(ends[1] - ends[0]) > 0.01
    spans, _ = toxicity._words(T.texts_of(pa.array(["ab " + "x" * 70])))
    assert list(zip(spans.start, spans.end)) == [(0, 2), (3, 35), (35, 67), (67, 73)]


def test_toxic_words_are_found_in_unseen_texts(spark, none):
    rng = random.Random(6)
    plain = "the old river ran past our quiet house under green hills by night".split()
    texts = [rng.choices(plain, k=60) for _ in range(260)]
    for i in range(0, 260, 2):
        texts[i][rng.randrange(60)] = rng.choice(["grumblewort", "snotfiend"])
    df = spark.createDataFrame([(i, " ".join(t), 1 - i % 2) for i, t in enumerate(texts)] + [(260, None, 0)],
                               "doc_id bigint, text string, toxic int")
    got = by_id(toxicity.score_toxicity(df, df.where("doc_id < 200")))
    right = sum(got[i].predicted == 1 - i % 2 for i in range(200, 260))
    assert right >= 56 and got[260].predicted == 0
    assert toxicity.score_toxicity(none, df.limit(0)).count() == 0
