"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The principal components of centred rows X are found without X'X: a few
orthonormal directions V are multiplied by X and the results U by X' in the same
pass over the rows, and what X'U adds to the directions so far starts the next
pass. Both sides are orthogonalised against all earlier vectors. This leaves a
small matrix, bidiagonal in blocks of ``width``, with the singular values of X.
Only matrices of one vector's length by the number of directions reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.vectors import matrix_of
from panelcast.session import checkpoint_dir

#: Directions whose deviation is below this share of the largest are rounding errors.
_FLAT = 1e-7


def _added(parts: DataFrame) -> np.ndarray:
    """The sum of all arrays in column ``values``, position by position."""
    sums = parts.select(F.posexplode("values").alias("at", "x")).groupBy("at").agg(F.sum("x").alias("x"))
    return np.array([r["x"] for r in sorted(sums.collect())])


def _centred(rows: DataFrame, n: int, sums: np.ndarray) -> DataFrame:
    """Each row's distance from the mean: as bytes of doubles, and as the exact sum of (n * x - sum)^2."""
    whole, rest = np.divmod(sums, n)

    def centre(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = n * (matrix_of(batch.column("vector"), len(sums)) - whole) - rest
            fits = np.abs(away).max(initial=0) < np.sqrt(2.0 ** 62 / max(1, len(sums)))
            squares = (away * away if fits else away.astype(object) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(squares.tolist(), pa.int64() if fits else None).cast(pa.decimal128(38, 0)),
                 pa.array([x.tobytes() for x in away / n], pa.binary())], ["key", "deviation", "centred"])

    key = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(centre, f"key {key}, deviation decimal(38,0), centred binary")


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist())).reshape(-1, size)


def _products(rows: DataFrame, directions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(XV)'(XV) and X'(XV) for the centred rows X and the given directions V, in one pass."""
    size, width = directions.shape

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        among, back = np.zeros((width, width)), np.zeros((size, width))
        for batch in batches:
            x = _matrix(batch.column(0), size)
            left = x @ directions
            among += left.T @ left
            back += x.T @ left
        values = np.concatenate([among.ravel(), back.ravel()])
        yield pa.RecordBatch.from_arrays([pa.array([values], pa.list_(pa.float64()))], ["values"])

    found = _added(rows.select("centred").mapInArrow(multiply, "values array<double>"))
    return found[:width * width].reshape(width, width), found[width * width:].reshape(size, width)


def _fresh(wanted: np.ndarray, known: np.ndarray, width: int, random: np.random.Generator) -> np.ndarray:
    """``width`` orthonormal directions beside the ``known`` ones: those ``wanted``, then random ones."""
    out = known
    for column in [*wanted.T, *random.normal(size=(width, len(known)))]:
        size = np.linalg.norm(column)
        for _ in range(2):
            column = column - out @ (out.T @ column)
        if out.shape[1] < known.shape[1] + width and np.linalg.norm(column) > 1e-10 * size:
            out = np.column_stack([out, column / np.linalg.norm(column)])
    return out[:, known.shape[1]:]


def principal_directions(products: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]], size: int, wanted: int,
                         width: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """The first right singular vectors of X (as columns) and their singular values.

    ``products`` gives (XV)'(XV) and X'(XV) for directions V. The left vectors U
    stay implicit: ``back`` is X'U, and ``small`` satisfies XV = U small.
    """
    random = np.random.default_rng(11)
    right = back = np.zeros((size, 0))
    small = np.zeros((0, 0))
    block = _fresh(right, right, min(width, size), random)
    while True:
        among, onward = products(block)
        seen = back.T @ block
        length, turn = np.linalg.eigh(among - seen.T @ seen)
        some = length > _FLAT ** 2 * max(among.trace(), (small ** 2).sum())
        length, turn = np.sqrt(length[some]), turn[:, some]
        onward = (onward - back @ seen) @ turn / length
        small = np.block([[small, seen], [np.zeros((len(length), small.shape[1])), length[:, None] * turn.T]])
        right, back = np.column_stack([right, block]), np.column_stack([back, onward])
        u, s, vt = np.linalg.svd(small, full_matrices=False)
        found = right @ vt[:wanted].T
        missed = np.linalg.norm(back @ u[:, :wanted] - found * s[:wanted], axis=0)
        if right.shape[1] == size or (len(s) > wanted and missed.max() <= 1e-14 * s[0]):
            some = s[:wanted] > _FLAT * s.max(initial=0)
            return found[:, some], s[:wanted][some]
        block = _fresh(onward, right, min(width, size - right.shape[1]), random)


def whiten(df: DataFrame, key: str, vector: str, components: int = 32) -> DataFrame:
    """Every row's ``whitened`` values: its distance from the mean along each principal component, at unit variance.

    ``vector`` holds equally long arrays of whole numbers (see ``whole_vectors``).
    Also returned: ``n``, the number of rows; ``deviation``, the exact sum of
    (n * x - column sum)^2 over the row; ``explained``, each component's share of
    the variance; and ``identity_error``, the largest error in the covariance of
    the whitened values. Components without variance are left out, so one row, or
    rows that are all equal, have none. Repeated rows count and are returned each
    time, also with a null key; no rows give no rows.
    """
    checkpoint_dir(df.sparkSession)
    rows = df.select(F.col(key).alias("key"), F.col(vector).alias("vector"))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = matrix_of(batch.column(0), len(batch.column(0)[0]))
                yield pa.RecordBatch.from_arrays([pa.array([[len(x), *x.sum(axis=0)]], pa.list_(pa.int64()))], ["values"])

    n, *sums = _added(rows.select("vector").mapInArrow(add, "values array<bigint>")).tolist() or [0]
    if not sums:
        directions, shares, error = np.zeros((0, 0)), np.zeros(0), 0.0
        centred = rows.select("key", F.lit(0).cast("decimal(38,0)").alias("deviation"), F.lit(b"").alias("centred"))
    else:
        centred = _centred(rows, n, np.array(sums)).checkpoint()
        directions, lengths = principal_directions(lambda v: _products(centred, v), len(sums), components)
        total = float(centred.agg(F.sum(F.col("deviation").cast("double"))).first()[0]) / n ** 2
        directions, shares = directions / (lengths / np.sqrt(n)), lengths ** 2 / (total or 1)
        spread = _products(centred, directions)[0] / n if len(lengths) else np.zeros((0, 0))
        error = float(np.abs(spread - np.eye(len(lengths))).max(initial=0))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _matrix(batch.column("centred"), len(directions)) @ directions if directions.size else np.zeros(
                (batch.num_rows, 0))
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("deviation"),
                                              pa.array(list(values), pa.list_(pa.float64()))],
                                             ["key", "deviation", "whitened"])

    kind = rows.schema["key"].dataType.simpleString()
    found = centred.mapInArrow(project, f"key {kind}, deviation decimal(38,0), whitened array<double>")
    return found.select(F.col("key").alias(key), F.lit(n).cast("bigint").alias("n"), "deviation", "whitened",
                        F.array(*map(F.lit, shares.tolist())).cast("array<double>").alias("explained"),
                        F.lit(error).alias("identity_error"))
