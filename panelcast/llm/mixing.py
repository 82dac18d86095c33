"""Mixing documents so that domains reach target shares of the tokens.

A document needn't belong to one domain: a classifier trained on labelled rows
gives the probability of each. Every document then gets a nonnegative rate (how
often it should be read), such that the expected tokens per domain match the
targets. The rates solve a least-squares problem by projected gradient steps;
each step is one aggregation over all documents and sends back one number per
domain.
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
from panelcast.llm.sampling import labelled_sample
from panelcast.llm.subwords import SubwordClassifier
from panelcast.session import checkpoint_dir


def domain_posteriors(df: DataFrame, model: SubwordClassifier, key: str, text: str) -> DataFrame:
    """The key of each row, its text's ``tokens`` (words) and ``shares``, a probability per domain."""
    source = df.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = source.schema["key"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in T.text_slices(batches, "text"):
            texts = T.texts_of(batch.column("text"))
            words = T.per_text(texts, T.word_spans(texts).text)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(words), pa.array(list(model.probabilities(texts)), pa.list_(pa.float64()))],
                ["key", "tokens", "shares"])

    return source.mapInArrow(read, f"key {kind}, tokens bigint, shares array<double>").withColumnRenamed("key", key)


def fit_rates(posteriors: DataFrame, targets: np.ndarray, least: float = 0.0, steps: int = 40,
              close: float = 1e-3) -> np.ndarray:
    """The gradient steps that lead from rate 1 to the solution, one row each.

    A document's rate follows from its shares alone: ``rates_after`` applies the
    steps. They stop once every domain is within ``close`` of its target. Rates
    stay at ``least`` or above. If that is over 0, a domain may end up with more
    than its target, as repeated documents of others add to it; all targets then
    grow alike until none is exceeded.
    """
    size = len(targets)
    taken = np.zeros((0, size))
    shares = [F.col("shares")[i] for i in range(size)]
    spread = posteriors.agg(*(F.sum(F.col("tokens") * a * b) for a in shares for b in shares)).first()
    curve = np.array([v or 0.0 for v in spread]).reshape(size, size)
    # Dividing by the curvature lets domains of very different size advance alike.
    inverse = np.linalg.pinv(curve + 1e-6 * np.trace(curve) / size * np.eye(size))
    for _ in range(steps):
        rate = _rates(taken, least)("shares")
        sums = posteriors.agg(*(F.sum(F.col("tokens") * rate * a) for a in shares)).first()
        reached = np.array([v or 0.0 for v in sums])
        if least and (targets > 0).any():
            targets = targets * max(1.0, (reached[targets > 0] / targets[targets > 0]).max())
        missing = reached - targets
        if (np.abs(missing) <= close * np.maximum(targets, 1)).all():
            break
        taken = np.vstack([taken, inverse @ missing])
    return taken


def rates_after(steps: np.ndarray, shares: np.ndarray, least: float = 0.0) -> np.ndarray:
    """Projected gradient: from 1, go each step against the gradient and back up to ``least`` where below."""
    rate = np.ones(len(shares))
    for step in steps:
        rate = np.maximum(least, rate - shares @ step)
    return rate


def _rates(steps: np.ndarray, least: float):
    @F.pandas_udf("double")
    def rate(shares: pd.Series) -> pd.Series:
        return pd.Series(rates_after(steps, np.stack(shares.to_numpy()), least) if len(shares) else [], dtype=float)

    return rate


def mixing_rates(df: DataFrame, labelled: DataFrame, weights: dict[str, float] | None = None, key: str = "doc_id",
                 text: str = "text", domain: str = "lang", flatten: float = 0.7, per_domain: int = 600) -> DataFrame:
    """``tokens``, ``domain_shares`` (a map) and the mixing ``rate`` of every row.

    ``weights`` gives each domain's target share of the tokens. Without it, the
    targets are the present shares to the power ``flatten``, which lifts small
    domains, and no rate is below 1, so that every document is read. The total is
    about the smallest for which no domain has to shrink.
    The classifier learns from about ``per_domain`` rows of each domain in
    ``labelled``. Null and empty texts have no tokens and don't affect totals.
    Without labelled rows every rate is 1. Repeated rows stay.
    """
    checkpoint_dir(df.sparkSession)
    known = labelled.select(key, text, domain).where(F.col(text).isNotNull())
    if weights:
        known = known.where(F.col(domain).isin(*weights))
    sample = labelled_sample(known, key, domain, per_domain).toPandas().sort_values([domain, text])
    if not len(sample):
        return df.select(key, F.size(F.split(F.coalesce(text, F.lit("")), r"\s+")).cast("bigint").alias("tokens"),
                         F.create_map().cast("map<string,double>").alias("domain_shares"), F.lit(1.0).alias("rate"))
    model = SubwordClassifier(sample[text].tolist(), sample[domain].tolist())
    found = domain_posteriors(df, model, key, text).checkpoint()
    present = np.array([v or 0.0 for v in found.agg(
        *(F.sum(F.col("tokens") * F.col("shares")[i]) for i in range(len(model.classes)))).first()])
    aim = np.array([weights[c] for c in model.classes]) if weights else (present / max(present.sum(), 1)) ** flatten
    aim = aim / max(aim.sum(), 1e-12)
    total = (present[aim > 0] / aim[aim > 0]).max() if (aim > 0).any() else 0.0
    least = 0.0 if weights else 1.0
    steps = fit_rates(found, aim * total, least)
    names = F.array(*(F.lit(c) for c in model.classes))
    return found.select(key, "tokens", F.map_from_arrays(names, "shares").alias("domain_shares"),
                        _rates(steps, least)("shares").alias("rate"))


def mix(df: DataFrame, labelled: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """The rows of ``df`` repeated by their mixing rates.

    A rate of 1.3 gives one row and, for three keys in ten, a second one; the
    choice depends on the key alone. Only explicit ``weights`` can leave out rows.
    """
    rates = mixing_rates(df, labelled, key=key, **options).groupBy(key).agg(F.max("rate").alias("_rate"))
    whole = F.floor("_rate").cast("int")
    copies = whole + (seeded_uniform(13, "copies", key) < F.col("_rate") - whole).cast("int")
    repeated = df.join(rates.where(copies > 0).withColumn("_copies", copies), key)
    return repeated.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*df.columns)
