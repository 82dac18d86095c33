"""Language identification with hashed subword embeddings and calibrated rejection."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm import textarrays as T
from panelcast.llm.sampling import fit_in_one_task, labelled_sample
from panelcast.llm.subwords import SubwordClassifier

UNKNOWN = "und"
_LETTER = re.compile(r"[^\W\d_]")


def predict_languages(df: DataFrame, labelled: DataFrame, key: str = "doc_id", text: str = "text",
                      lang: str = "lang", per_language: int = 600) -> DataFrame:
    """The language of every text: ``lang_pred``, ``score`` (0 to 1) and ``accepted``.

    The model learns from about ``per_language`` texts of each language in
    ``labelled``; rows without text or language are left out. ``accepted`` is
    false for scores below the level at which predictions were reliable on texts
    kept out of training. Texts that are null or have no letter get ``und`` with
    score 0; so do all texts if nothing is labelled. Repeated rows stay.
    """
    known = labelled.select(key, text, lang).where(F.col(text).isNotNull())
    sample = labelled_sample(known, key, lang, per_language).select(F.col(text).alias("text"), F.col(lang).alias("lang"))

    def fit(rows: pd.DataFrame) -> SubwordClassifier:
        rows = rows.sort_values(["lang", "text"])
        return SubwordClassifier(rows["text"].tolist(), rows["lang"].tolist())

    model = fit_in_one_task(sample, fit)
    source = df.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = source.schema["key"].dataType.simpleString()

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in T.text_slices(batches, "text"):
            column = batch.column("text")
            lettered = np.array([bool(t and _LETTER.search(t)) for t in column.to_pylist()])
            if model is None:
                names, score = np.full(len(lettered), UNKNOWN), np.zeros(len(lettered))
            else:
                found = model.probabilities(T.texts_of(column))
                score = np.where(lettered, found.max(1), 0.0)
                names = np.where(lettered, np.array(model.classes, object)[found.argmax(1)], UNKNOWN)
            accepted = lettered & (score >= (model.least if model else 1.0))
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(names.tolist(), pa.string()), pa.array(score), pa.array(accepted)],
                ["key", "lang_pred", "score", "accepted"])

    return source.mapInArrow(predict, f"key {kind}, lang_pred string, score double, accepted boolean"
                             ).withColumnRenamed("key", key)
