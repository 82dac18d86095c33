"""Quality rules: text statistics, fixed limits and an isolation forest over the statistics.

The fixed limits reject very short and very repetitive texts. For the rest, an
isolation forest measures how few random splits set a document's statistics
apart from the others; documents that are easier to isolate than nearly all
documents labelled good are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.random import seeded_uniform
from panelcast.llm import textarrays as T
from panelcast.session import checkpoint_dir

SYMBOLS = "#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_letters",
          "n_marks"]

_SYMBOL = np.isin(np.arange(256), np.frombuffer(SYMBOLS.encode(), np.uint8))
_UPPER = np.isin(np.arange(256), np.arange(65, 91))
_LETTER = _UPPER | np.isin(np.arange(256), np.arange(97, 123))
_MARK = np.isin(np.arange(256), np.frombuffer(b"!?.,;:|", np.uint8))


def rule_counts(texts: T.Texts) -> dict[str, np.ndarray]:
    """Counts of every text; see ``with_rule_counts`` for what they mean."""
    data, words = texts.data, T.word_spans(texts)
    inside = lambda mask: np.diff(T.running(mask)[texts.bounds])
    word_bytes = ~T.SPACE[data]
    lines = T.line_spans(texts)
    has_word = np.diff(T.running(word_bytes)[np.stack([lines.start, lines.end])], axis=0)[0] > 0
    lines = T.Spans(lines.start[has_word], lines.end[has_word], lines.text[has_word])
    return {
        "n_words": T.per_text(texts, words.text),
        "word_chars": inside(word_bytes & ((data & 0xC0) != 0x80)),
        "n_symbols": inside(_SYMBOL[data]),
        "n_dup_lines": T.per_text(texts, lines.text[_repeats(T.span_hashes(data, lines), lines.text)[1]]),
        "n_repeat_words": T.per_text(texts, words.text[_in_repeated_window(data, words)]),
        "n_upper": inside(_UPPER[data]),
        "n_letters": inside(_LETTER[data]),
        "n_marks": inside(_MARK[data]),
    }


def _repeats(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which items occur twice or more in their text, and which have an equal one before them."""
    keys = hashes ^ T.mixed(owner.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    same = np.zeros(len(keys) + 1, bool)
    same[1:-1] = keys[order[1:]] == keys[order[:-1]]
    often, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    often[order] = same[1:] | same[:-1]
    later[order] = same[:-1]
    return often, later


def _in_repeated_window(data: np.ndarray, words: T.Spans) -> np.ndarray:
    """Which words lie in a window of three words that its text holds twice or more."""
    covered = np.zeros(len(words.start), bool)
    if len(covered) < 3:
        return covered
    h = T.span_hashes(data, words)
    window = T.mixed(h[:-2] * np.uint64(3) + T.mixed(h[1:-1] * np.uint64(5) + T.mixed(h[2:])))
    whole = words.text[:-2] == words.text[2:]
    at = np.flatnonzero(whole)
    at = at[_repeats(window[at], words.text[at])[0]]
    for k in range(3):
        covered[at + k] = True
    return covered


def with_rule_counts(df: DataFrame, key: str, text: str) -> DataFrame:
    """The key of each row and the counts of its text (a null text has none of anything).

    ``word_chars``: code points in words. ``n_symbols``: characters of ``SYMBOLS``.
    ``n_dup_lines``: lines with a word that equal an earlier line of the text.
    ``n_repeat_words``: words inside a three-word window that the text holds at
    least twice. ``n_upper``, ``n_letters``: ASCII letters. ``n_marks``:
    punctuation and table bars.
    """
    source = df.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = source.schema["key"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in T.text_slices(batches, "text"):
            found = rule_counts(T.texts_of(batch.column(1)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(found[c].astype(np.int64)) for c in COUNTS)], ["key", *COUNTS])

    counted = source.mapInArrow(count, f"key {kind}, " + ", ".join(f"{c} bigint" for c in COUNTS))
    return counted.withColumnRenamed("key", key)


def rule_features(counts: pd.DataFrame) -> np.ndarray:
    """Symbols, characters and marks per word, and the share of capitals.

    Repetition is left to the fixed limits: good texts often repeat a notice or a
    heading, and would look rarer than they are.
    """
    words, letters = counts["n_words"].clip(lower=1), counts["n_letters"].clip(lower=1)
    return np.column_stack([
        counts["n_symbols"] / words, counts["word_chars"] / words, counts["n_upper"] / letters,
        counts["n_marks"] / words]).astype(np.float64)


class IsolationForest:
    """Random binary trees over a sample; outliers end on short paths."""

    def __init__(self, rows: np.ndarray, trees: int = 128, per_tree: int = 256, seed: int = 11):
        rng = np.random.default_rng(seed)
        self.per_tree = min(per_tree, len(rows))
        self.depth = max(1, int(np.ceil(np.log2(max(2, self.per_tree)))))
        nodes = 2 ** (self.depth + 1) - 1
        self.feature = np.full((trees, nodes), -1)
        self.cut = np.zeros((trees, nodes))
        self.length = np.zeros((trees, nodes))
        for t in range(trees):
            picked = rows[rng.choice(len(rows), self.per_tree, replace=False)] if len(rows) else rows
            self._grow(t, 0, 0, picked, rng)

    def _grow(self, tree: int, node: int, depth: int, rows: np.ndarray, rng: np.random.Generator) -> None:
        spread = np.flatnonzero(np.ptp(rows, axis=0) > 0) if len(rows) > 1 else []
        if depth == self.depth or not len(spread):
            self.length[tree, node] = depth + expected_path(len(rows))
            return
        f = rng.choice(spread)
        cut = rng.uniform(rows[:, f].min(), rows[:, f].max())
        self.feature[tree, node], self.cut[tree, node] = f, cut
        left = rows[:, f] <= cut
        self._grow(tree, 2 * node + 1, depth + 1, rows[left], rng)
        self._grow(tree, 2 * node + 2, depth + 1, rows[~left], rng)

    def anomaly(self, rows: np.ndarray) -> np.ndarray:
        """``2^(-mean path / expected path)``: near 1 for outliers, below 0.5 for ordinary rows."""
        total, each = np.zeros(len(rows)), np.arange(len(rows))
        for feature, cut, length in zip(self.feature, self.cut, self.length, strict=True):
            node = np.zeros(len(rows), np.int64)
            for _ in range(self.depth):
                f = feature[node]
                node = np.where(f < 0, node, 2 * node + 1 + (rows[each, f] > cut[node]))
            total += length[node]
        return 2.0 ** (-total / len(self.feature) / max(expected_path(self.per_tree), 1e-9))


def expected_path(n: int) -> float:
    """Average path length of an unsuccessful search among ``n`` rows."""
    return 0.0 if n < 2 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n if n > 2 else 1.0


def filter_by_rules(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                    good: str = "quality", sample_rows: int = 20_000, lost_good: float = 0.002,
                    min_words: int = 50, max_repeat_percent: int = 50) -> DataFrame:
    """Counts and verdict per document: ``base_failed``, ``anomaly`` and ``kept``.

    ``labels`` holds the key and ``good`` (1 or 0, others are ignored). The forest
    is fitted on about ``sample_rows`` documents that pass the fixed limits. Its
    threshold is the score that a share of at most ``lost_good`` of *all* good
    documents exceeds; without good documents nothing is rejected by the forest.
    Empty and null texts fail the fixed limits. Repeated keys give repeated rows.
    """
    checkpoint_dir(docs.sparkSession)
    failed = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    counts = with_rule_counts(docs, key, text).withColumn("base_failed", failed).checkpoint()
    passing = counts.where(~F.col("base_failed"))
    share = min(1.0, sample_rows / max(1, passing.count()))
    fit_rows = rule_features(passing.where(seeded_uniform(3, "forest", key) < share).toPandas())
    forest = IsolationForest(fit_rows)

    @F.pandas_udf("double")
    def anomaly(*columns: pd.Series) -> pd.Series:
        return pd.Series(forest.anomaly(rule_features(pd.concat(columns, axis=1, keys=COUNTS))))

    scored = counts.withColumn("anomaly", anomaly(*COUNTS))
    trusted = labels.where(F.col(good) == 1).select(key)
    limit = (scored.where(~F.col("base_failed")).join(trusted, key, "left_semi")
             .agg(F.percentile_approx("anomaly", 1 - lost_good, 100_000)).first()[0])
    kept = ~F.col("base_failed")
    if limit is not None:
        kept = kept & (F.col("anomaly") <= F.lit(limit))
    return scored.withColumn("kept", kept)
