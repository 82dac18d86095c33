"""From raw documents to token ids: the stages of a training-text pipeline, in order.

Each stage takes the documents that the one before kept. All but the last return
the columns of ``documents``; in between, rows are written and read again, so a
lost executor costs at most one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import bpe_transducer, credentials, mixing, perplexity, queries, simhash
from panelcast.session import checkpoint_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose perplexity is above their language's limit."""
    found = perplexity.filter_by_perplexity(docs, queries.labels(spark, sf_dir))
    return docs.join(found.where(~F.col("kept")).select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.one_of_each(docs, shingle_words=3, max_bits=2).select(*docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts."""
    return credentials.redact_secrets(docs)


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of small languages until the token shares meet their targets."""
    return mixing.mix(docs, docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document, with their digests."""
    return bpe_transducer.encode_texts(docs, queries.tokenizer_path("byte_bpe_multi_50k.tiktoken"), with_ids=True)


STAGES = [("quality classifier", keep_good_texts), ("near duplicates", drop_near_copies),
          ("secret scan", hide_secrets), ("mixing", mix_languages), ("tokens", encode)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = queries.documents(spark, sf_dir)
    folder = f"{checkpoint_dir(spark)}/pipeline-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
