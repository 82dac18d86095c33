"""A small text classifier: averaged hashed subword embeddings and a linear softmax.

Each byte trigram and four-gram of a text (letters in lower case, everything
else in ASCII a space) picks an embedding by its hash. A text is the average of
its embeddings; a linear layer with softmax gives class probabilities. Both are
trained by stochastic gradient descent. For scoring, embeddings and linear layer
are multiplied into one table of class scores per bucket.
"""

from __future__ import annotations

import numpy as np

from panelcast.llm import textarrays as T

BUCKET_BITS = 15
_BUCKETS = 1 << BUCKET_BITS

_FOLD = np.full(256, 32, np.uint8)
_FOLD[128:] = np.arange(128, 256)
_FOLD[97:123] = np.arange(97, 123)
_FOLD[65:91] = np.arange(97, 123)
_SIZES = (3, 4)


def _grams(data: np.ndarray) -> list[np.ndarray]:
    """For each gram size the bucket of the gram that starts at each byte."""
    b = _FOLD[data].astype(np.uint32)
    b = np.concatenate([b, np.zeros(4, np.uint32)])
    three = b[:-4] | b[1:-3] << np.uint32(8) | b[2:-2] << np.uint32(16)
    four = three | b[3:-1] << np.uint32(24)
    shift = np.uint32(32 - BUCKET_BITS)
    return [(three * np.uint32(2654435761)) >> shift, (four * np.uint32(2246822519) + np.uint32(97)) >> shift]


class SubwordClassifier:
    """Class probabilities for texts; ``classes`` in sorted order."""

    def __init__(self, texts: list[str], labels: list[str], width: int = 16, epochs: int = 6,
                 rate: float = 2.0, seed: int = 5):
        self.classes = sorted(set(labels))
        rng = np.random.default_rng(seed)
        embed = rng.normal(0, 0.1, (_BUCKETS, width)).astype(np.float32)
        layer = np.zeros((width, len(self.classes)), np.float32)
        bias = np.zeros(len(self.classes), np.float32)
        rows = [self._row(t) for t in texts]
        target = np.searchsorted(self.classes, labels) if labels else np.zeros(0, int)
        order = rng.permutation(len(rows))
        held, fit = order[:len(rows) // 5], order[len(rows) // 5:]
        for epoch in range(epochs):
            step = rate * (1 - epoch / epochs)
            for i in rng.permutation(fit):
                at, share = rows[i]
                hidden = share @ embed[at]
                wrong = _softmax(hidden @ layer + bias)
                wrong[target[i]] -= 1
                back = layer @ wrong
                # Texts of a few repeated grams move far; beyond 2 / curvature, steps would overshoot without end.
                reach = step * len(at) ** 0.5
                reach = min(reach, 2 / max(float(share @ share) * float((layer * layer).sum()), 1e-9))
                layer -= min(step, 2 / max(float(hidden @ hidden), 1e-9)) * np.outer(hidden, wrong)
                bias -= 0.1 * step * wrong
                embed[at] -= reach * share[:, None] * back
        self.table, self.bias, self.heat = np.ascontiguousarray((embed @ layer).T), bias, 1.0
        self._calibrate([rows[i] for i in held], target[held])

    @staticmethod
    def _row(text: str) -> tuple[np.ndarray, np.ndarray]:
        data = np.frombuffer(text.encode(), np.uint8)
        grams = np.concatenate([g[:max(0, len(data) - n + 1)] for n, g in zip(_SIZES, _grams(data), strict=True)])
        at, counts = np.unique(grams, return_counts=True)
        return at, (counts / max(1, counts.sum())).astype(np.float32)

    def _calibrate(self, rows: list, target: np.ndarray, precision: float = 0.995) -> None:
        """Fit the softmax temperature and the rejection threshold on texts kept out of training."""
        self.least = 0.0
        if not rows:
            return
        scores = np.array([self.table[:, at] @ share for at, share in rows]) + self.bias
        each = np.arange(len(rows))
        loss = lambda heat: -np.log(_softmax(scores * heat)[each, target] + 1e-9).mean()
        self.heat = float(min(np.geomspace(0.1, 20, 40), key=loss))
        found = _softmax(scores * self.heat)
        best, right = found.max(1), found.argmax(1) == target
        order = np.argsort(-best)
        good = np.flatnonzero(np.cumsum(right[order]) >= precision * np.arange(1, len(order) + 1))
        self.least = float(best[order[good[-1]]]) if len(good) else 1.0

    def probabilities(self, texts: T.Texts) -> np.ndarray:
        """One row per text; a text without any gram gets the classes' base rates."""
        total = np.zeros((len(texts), len(self.classes)))
        count = np.zeros(len(texts))
        start = texts.bounds[:-1]
        for n, grams in zip(_SIZES, _grams(texts.data), strict=True):
            end = np.maximum(start, texts.bounds[1:] - n + 1)
            count += end - start
            for c, scores in enumerate(self.table):
                sums = np.concatenate([[0], np.cumsum(scores[grams], dtype=np.float64)])
                total[:, c] += sums[end] - sums[start]
        return _softmax((total / np.maximum(count, 1)[:, None] + self.bias) * self.heat)


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)
