"""Toxicity scores from a bidirectional recurrent network over overlapping windows of words.

A word enters the network as the sum of a word embedding (only words seen in
several training texts have one) and the average embedding of its character
trigrams; long runs without a space enter in several pieces. Gated recurrent units read each window in both directions, attention
pools their states, and a linear unit scores the window. A text's score is that
of its strongest window: windows start at every eighth word, and at every word around
the strongest of those. Everything is trained here with NumPy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm import textarrays as T
from panelcast.llm.sampling import fit_in_one_task, labelled_sample

WINDOW = 16
STRIDE = 8
_PIECE_BYTES = 32
_TRIGRAM_BITS = 12

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[np.frombuffer(b".,;:!?\"'()", np.uint8)] = 32


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _row_sums(to: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """Sums of the rows that go to each of ``size`` places."""
    out = np.zeros((size, rows.shape[1]), np.float32)
    if len(to):
        order = np.argsort(to, kind="stable")
        places, first = np.unique(to[order], return_index=True)
        out[places] = np.add.reduceat(rows[order], first, axis=0)
    return out


def _folded(texts: T.Texts) -> T.Texts:
    """Letters in lower case, closing marks as spaces, so that they aren't part of words."""
    return T.Texts(_FOLD[texts.data], texts.bounds)


def _words(texts: T.Texts) -> tuple[T.Spans, np.ndarray]:
    """Words and their hashes. Longer ones, as in scripts without spaces, are cut into pieces that cover every byte.

    A piece's hash includes the neighbouring bytes of its word, which its trigrams include as well.
    """
    words = T.word_spans(texts)
    pieces = -(-(words.end - words.start) // _PIECE_BYTES)
    word = np.repeat(np.arange(len(pieces)), pieces)
    start = words.start[word] + _PIECE_BYTES * (np.arange(len(word)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    end = np.minimum(start + _PIECE_BYTES, words.end[word])
    around = T.Spans(np.maximum(start - 1, words.start[word]), np.minimum(end + 1, words.end[word]), words.text[word])
    return T.Spans(start, end, around.text), T.span_hashes(texts.data, around)


def _windows(texts: T.Texts, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word positions of every window (-1 past a text's last word) and each window's text."""
    first = np.searchsorted(owner, np.arange(len(texts) + 1))
    size = np.diff(first)
    each = np.maximum(1, -(-(size - (WINDOW - STRIDE)) // STRIDE)) * (size > 0)
    text = np.repeat(np.arange(len(texts)), each)
    step = np.arange(len(text)) - np.repeat(np.cumsum(each) - each, each)
    at = (first[text] + step * STRIDE)[:, None] + np.arange(WINDOW)
    return np.where(at < first[text + 1][:, None], at, -1), text


def _closer_windows(at: np.ndarray, text: np.ndarray, scores: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All full windows that start between the best of a text's ``at`` and those beside it, and their text."""
    first = np.searchsorted(owner, np.arange(owner[-1] + 2))
    order = np.lexsort((-scores, text))
    best = order[np.flatnonzero(np.diff(text[order], prepend=-1))]
    start = at[best, 0][:, None] + np.r_[1 - STRIDE:0, 1:STRIDE]
    own = np.broadcast_to(text[best][:, None], start.shape)
    inside = (start >= first[own]) & (start + WINDOW <= first[own + 1])
    return start[inside][:, None] + np.arange(WINDOW), own[inside]


class WindowNetwork:
    """Weights of the network, its training and its scores."""

    def __init__(self, texts: list[str], toxic: np.ndarray, width: int = 12, state: int = 8,
                 least_texts: int = 4, steps: int = 200, rate: float = 0.03, seed: int = 2):
        rng = np.random.default_rng(seed)
        folded = _folded(T.texts_of(pa.array(texts, pa.string())))
        spans, hashes = _words(folded)
        pairs = np.unique(np.stack([hashes, spans.text.astype(np.uint64)]), axis=1)
        words, seen = np.unique(pairs[0], return_counts=True)
        self.known = words[seen >= least_texts]
        normal = lambda *shape: rng.normal(0, 0.2, shape).astype(np.float32)
        self.w = {"words": normal(len(self.known) + 1, width), "grams": 0.1 * normal(1 << _TRIGRAM_BITS, width),
                  "look": normal(2 * state), "out": normal(2 * state), "bias": np.full(1, -1.0, np.float32)}
        for side in "fb":
            self.w |= {f"x{side}": normal(width, 3 * state), f"h{side}": normal(state, 3 * state),
                       f"c{side}": np.zeros(3 * state, np.float32)}
        self.w["words"] *= 0.1
        self.w["words"][:, 0] += self._evidence(words, seen, pairs, toxic, least_texts)
        self.w["words"][-1] = 0
        self.state, self.scale, self.shift = state, 1.0, 0.0
        self._train(folded, spans, hashes, toxic.astype(np.float32), steps, rate, rng)

    @staticmethod
    def _evidence(words: np.ndarray, seen: np.ndarray, pairs: np.ndarray, toxic: np.ndarray,
                  least_texts: int, chance: float = 2.5) -> np.ndarray:
        """Where embeddings start: by how many deviations a word favours toxic texts, less what chance gives."""
        share = toxic.mean() if len(toxic) else 0.0
        hits = np.bincount(np.searchsorted(words, pairs[0]), toxic[pairs[1].astype(np.int64)], minlength=len(words))
        z = (hits - share * seen) / np.sqrt(np.maximum(seen * share * (1 - share), 1e-9))
        return np.append(np.sign(z) * np.maximum(np.abs(z) - chance, 0), 0)[np.append(seen >= least_texts, True)]

    def _inputs(self, texts: T.Texts, spans: T.Spans, hashes: np.ndarray):
        """Distinct words: each word's number, its embedding's number and its trigrams."""
        _, first, word = np.unique(hashes, return_index=True, return_inverse=True)
        at = np.searchsorted(self.known, hashes[first])
        found = at < len(self.known)
        found[found] = self.known[at[found]] == hashes[first][found]
        size = spans.end[first] - spans.start[first]
        owner = np.repeat(np.arange(len(first)), size)
        place = np.repeat(spans.start[first], size) + np.arange(len(owner)) - np.repeat(np.cumsum(size) - size, size)
        b = np.concatenate([[32], texts.data, [32]]).astype(np.uint32)
        gram = b[place] | b[place + 1] << np.uint32(8) | b[place + 2] << np.uint32(16)
        gram = (gram * np.uint32(2654435761)) >> np.uint32(32 - _TRIGRAM_BITS)
        return word, np.where(found, at, len(self.known)), gram, owner, size

    def _embed(self, known: np.ndarray, gram: np.ndarray, size: np.ndarray) -> np.ndarray:
        if not len(known):
            return np.zeros((0, self.w["words"].shape[1]), np.float32)
        letters = np.add.reduceat(self.w["grams"][gram], np.cumsum(size) - size, axis=0)
        return self.w["words"][known] + letters / size[:, None]

    def _read(self, x: np.ndarray, real: np.ndarray, side: str, keep: list | None = None) -> np.ndarray:
        """States of one direction; ``x`` has the gate inputs (step, window, gate). Padding keeps the state."""
        n, h = self.state, np.zeros((x.shape[1], self.state), np.float32)
        out = np.zeros((*x.shape[:2], n), np.float32)
        for t in range(len(x)) if side == "f" else range(len(x) - 1, -1, -1):
            inner = h @ self.w[f"h{side}"]
            gates = _sigmoid(x[t, :, :2 * n] + inner[:, :2 * n])
            update, reset = gates[:, :n] * real[t][:, None], gates[:, n:]
            new = np.tanh(x[t, :, 2 * n:] + reset * inner[:, 2 * n:])
            if keep is not None:
                keep.append((t, h, update, reset, new, inner[:, 2 * n:]))
            h = h + update * (new - h)
            out[t] = h
        return out

    def _score(self, gates: dict[str, np.ndarray], at: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """Window scores from the gate inputs of distinct words and the words of each window."""
        real = (at.T >= 0).astype(np.float32)
        lists = {side: [] if keep is not None else None for side in "fb"}
        states = np.concatenate([self._read(gates[s][at.T], real, s, lists[s]) for s in "fb"], axis=2)
        look = np.where(real > 0, states @ self.w["look"], -1e9)
        share = np.exp(look - look.max(0))
        share /= share.sum(0)
        pooled = (share[:, :, None] * states).sum(0)
        if keep is not None:
            keep |= {"real": real, "lists": lists, "states": states, "share": share, "pooled": pooled}
        return pooled @ self.w["out"] + self.w["bias"]

    def _back(self, at: np.ndarray, keep: dict, wrong: np.ndarray, words: int) -> tuple[dict, dict]:
        """Gradients of the weights and of the distinct words' gate inputs, given those of the scores."""
        n, states, share = self.state, keep["states"], keep["share"]
        grad = {"out": keep["pooled"].T @ wrong, "bias": wrong.sum(keepdims=True)}
        pooled = wrong[:, None] * self.w["out"]
        inner = (states * pooled).sum(2)
        look = share * (inner - (share * inner).sum(0))
        grad["look"] = np.einsum("tbh,tb->h", states, look)
        down = share[:, :, None] * pooled + look[:, :, None] * self.w["look"]
        gates = {}
        for i, side in enumerate("fb"):
            back = np.zeros((len(wrong), n), np.float32)
            hidden = np.zeros_like(self.w[f"h{side}"])
            given = np.zeros((len(at.T), len(wrong), 3 * n), np.float32)
            for t, h, update, reset, new, raw in reversed(keep["lists"][side]):
                back = back + down[t, :, i * n:(i + 1) * n]
                d_new = back * update * (1 - new * new)
                d_update = back * (new - h) * update * (1 - update)
                d_reset = d_new * raw * reset * (1 - reset)
                d_inner = np.concatenate([d_update, d_reset, d_new * reset], axis=1)
                hidden += h.T @ d_inner
                given[t] = np.concatenate([d_update, d_reset, d_new], axis=1)
                back = back * (1 - update) + d_inner @ self.w[f"h{side}"].T
            inside = at.T >= 0
            grad[f"h{side}"], gates[side] = hidden, _row_sums(at.T[inside], given[inside], words)
        return grad, gates

    def _train(self, folded, spans, hashes, toxic, steps, rate, rng) -> None:
        texts = len(toxic)
        if not texts or toxic.min() == toxic.max():
            return
        at, owner = _windows(folded, spans.text)
        word, known, gram, gram_word, size = self._inputs(folded, spans, hashes)
        order = rng.permutation(texts)
        held, fit = order[:texts // 5], order[texts // 5:]
        first = np.searchsorted(owner, np.arange(texts + 1))
        squares = {k: np.full_like(v, 1e-2 if k in ("words", "grams") else 1e-4) for k, v in self.w.items()}
        kinds = [fit[toxic[fit] == label] for label in (0, 1)]
        if not all(map(len, kinds)):
            return
        gram_end = np.cumsum(size)
        for _ in range(steps):
            part = np.concatenate([rng.choice(kind, min(12, len(kind)), replace=False) for kind in kinds])
            rows = np.concatenate([np.arange(first[i], first[i + 1]) for i in part])
            if len(rows):
                used, local = np.unique(np.where(at[rows] >= 0, word[at[rows]], word[at[rows[0], 0]]), return_inverse=True)
                local = np.where(at[rows] >= 0, local.reshape(at[rows].shape), -1)
                long = size[used]
                mine = np.repeat(gram_end[used] - np.cumsum(long), long) + np.arange(long.sum())
                x = self._embed(known[used], gram[mine], long)
                gates = {s: x @ self.w[f"x{s}"] + self.w[f"c{s}"] for s in "fb"}
                keep: dict = {}
                score = self._score(gates, local, keep)
                wrong = self._blame(score, owner[rows], toxic) / len(part)
                grad, given = self._back(local, keep, wrong.astype(np.float32), len(used))
                down = np.zeros_like(x)
                for s in "fb":
                    grad[f"x{s}"], grad[f"c{s}"] = x.T @ given[s], given[s].sum(0)
                    down += given[s] @ self.w[f"x{s}"].T
                for name, g in grad.items():
                    squares[name] += g * g
                    self.w[name] -= rate * g / np.sqrt(squares[name])
                spread = np.repeat(down / long[:, None], long, axis=0)
                for name, to, g in (("words", known[used], down), ("grams", gram[mine], spread)):
                    cells, back = np.unique(to, return_inverse=True)
                    total = _row_sums(back, g, len(cells))
                    squares[name][cells] += total * total
                    self.w[name][cells] -= rate * total / np.sqrt(squares[name][cells])
                self.w["words"][-1] = 0
        self._calibrate([folded.data[folded.bounds[i]:folded.bounds[i + 1]] for i in held], toxic[held])

    @staticmethod
    def _blame(score: np.ndarray, owner: np.ndarray, toxic: np.ndarray) -> np.ndarray:
        """Gradient of the log loss of each text's softened maximum over its windows."""
        texts, text = np.unique(owner, return_inverse=True)
        order = np.argsort(owner, kind="stable")
        start = np.searchsorted(owner[order], texts)
        top = np.maximum.reduceat(score[order], start)
        share = np.exp(score - top[text])
        share /= np.add.reduceat(share[order], start)[text]
        best = np.add.reduceat((share * score)[order], start)
        label = toxic[texts]
        return (_sigmoid(best) - label)[text] * share

    def _calibrate(self, held: list[np.ndarray], toxic: np.ndarray) -> None:
        """Fit a logistic curve from strongest-window scores to labels on texts kept out of training."""
        raw = self.strongest(T.texts_of(pa.array([t.tobytes().decode(errors="replace") for t in held], pa.string())))
        spread = [(a, b) for a in np.geomspace(0.2, 4, 14) for b in np.linspace(-8, 8, 65)]
        weight = np.where(toxic > 0, 1.0, 6.0)  # clean texts are far more frequent than in the sample

        def loss(ab: tuple[float, float]) -> float:
            p = np.clip(_sigmoid(ab[0] * raw + ab[1]), 1e-4, 1 - 1e-4)
            return float(-(weight * np.where(toxic > 0, np.log(p), np.log(1 - p))).mean())

        if len(raw):
            self.scale, self.shift = min(spread, key=loss)

    def strongest(self, texts: T.Texts) -> np.ndarray:
        """The score of each text's strongest window, before calibration; -10 without words."""
        folded = _folded(texts)
        spans, hashes = _words(folded)
        best = np.full(len(texts), -10.0)
        if len(spans.start):
            word, known, gram, _, size = self._inputs(folded, spans, hashes)
            x = self._embed(known, gram, size)
            gates = {s: x @ self.w[f"x{s}"] + self.w[f"c{s}"] for s in "fb"}
            at, owner = _windows(folded, spans.text)
            scores = self._in_parts(gates, word, at)
            np.maximum.at(best, owner, scores)
            at, owner = _closer_windows(at, owner, scores, spans.text)
            np.maximum.at(best, owner, self._in_parts(gates, word, at))
        return best

    def _in_parts(self, gates: dict[str, np.ndarray], word: np.ndarray, at: np.ndarray) -> np.ndarray:
        parts = [at[a:a + 4096] for a in range(0, len(at), 4096)]
        return np.concatenate([np.zeros(0), *(self._score(gates, np.where(p >= 0, word[p], -1)) for p in parts)])

    def probabilities(self, texts: T.Texts) -> np.ndarray:
        return _sigmoid(self.scale * self.strongest(texts) + self.shift)


def score_toxicity(df: DataFrame, labelled: DataFrame, key: str = "doc_id", text: str = "text",
                   toxic: str = "toxic", per_label: int = 1500) -> DataFrame:
    """The key of each row, its text's ``score`` from 0 to 1 and ``predicted`` (1 from 0.5 on).

    The network learns from about ``per_label`` texts of each label (0 and 1) in
    ``labelled``; other labels and null texts are left out. Null, empty and blank
    texts get a score near 0. If only one label occurs, all texts score 0.
    """
    known = labelled.select(key, text, F.col(toxic).cast("int").alias("label")).where(
        F.col(text).isNotNull() & F.col(toxic).isin(0, 1))
    sample = labelled_sample(known, key, "label", per_label).select(
        F.col(key).alias("key"), F.col(text).alias("text"), "label")

    def fit(rows: pd.DataFrame) -> WindowNetwork | None:
        rows = rows.sort_values(["key", "text"])
        both = rows["label"].nunique() == 2
        return WindowNetwork(rows["text"].tolist(), rows["label"].to_numpy()) if both else None

    network = fit_in_one_task(sample, fit)
    source = df.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = source.schema["key"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in T.text_slices(batches, "text"):
            found = network.probabilities(T.texts_of(batch.column("text"))) if network else np.zeros(batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(found), pa.array((found >= 0.5).astype(np.int32))],
                ["key", "score", "predicted"])

    return source.mapInArrow(score, f"key {kind}, score double, predicted int").withColumnRenamed("key", key)
