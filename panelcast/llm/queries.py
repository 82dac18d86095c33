"""One job per operator, over a folder with ``documents``, ``labels`` and ``embeddings`` tables.

Each job reads whole tables and returns at least one row per document or vector. Texts, spans and
ids are condensed to counts and digests, so that two runs can be compared.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.bpe_transducer import encode_texts
from panelcast.llm.credentials import STRONG, find_secrets
from panelcast.llm.language_id import predict_languages
from panelcast.llm.minhash import similar_texts
from panelcast.llm.mixing import mixing_rates
from panelcast.llm.perplexity import filter_by_perplexity
from panelcast.llm.rule_forest import filter_by_rules
from panelcast.llm.sampling import labelled_sample
from panelcast.llm.simhash import near_duplicates
from panelcast.llm.token_files import read_token_files, write_token_files
from panelcast.llm.toxicity import score_toxicity
from panelcast.llm.vectors import whole_vectors
from panelcast.llm.whitening import whiten
from panelcast.session import checkpoint_dir


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/labels.parquet")


def _fold(folds: int):
    """Which of ``folds`` parts a document is in."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    return encode_texts(documents(spark, sf_dir), tokenizer_path("byte_bpe_multi_50k.tiktoken"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document; a quarter is held out from training."""
    docs = documents(spark, sf_dir)
    found = predict_languages(docs, docs.where(_fold(4) != 2))
    return found.withColumn("held_out", _fold(4) == 2).select(
        "doc_id", "held_out", "lang_pred", "score", "accepted")


def document_perplexities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Perplexity and verdict of every document under a model of the documents labelled good."""
    return filter_by_perplexity(documents(spark, sf_dir), labels(spark, sf_dir))


def document_mixing_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How often to read each document so that languages reach flattened token shares."""
    docs = documents(spark, sf_dir)
    return mixing_rates(docs, docs)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity of every document; a fifth is held out from training."""
    docs = documents(spark, sf_dir)
    # The texts to learn from are chosen by their labels alone: about as many of each label as the network uses.
    chosen = labelled_sample(labels(spark, sf_dir).where(_fold(5) != 0), "doc_id", "toxic", per_label=1500)
    marked = docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", "toxic")), "doc_id")
    found = score_toxicity(docs, marked)
    return found.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", "predicted")


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicates(documents(spark, sf_dir), shingle_words=3, max_bits=2)


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and positions of the secrets in every document."""
    shown = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda *kinds: F.filter("secrets", lambda s: s["kind"].isin(*kinds))
    return find_secrets(documents(spark, sf_dir)).select(
        "doc_id", *(F.size(of_kind(k)).cast("bigint").alias(f"n_{k}") for k in STRONG),
        F.sha2(shown(of_kind(*STRONG)), 256).alias("base_sha256"), shown(F.col("secrets")).alias("spans"))


def document_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents' ids as token files in a new shared folder and list what the files hold."""
    path = f"{checkpoint_dir(spark)}/token-files-{uuid.uuid4().hex}"
    write_token_files(documents(spark, sf_dir), tokenizer_path("byte_bpe_50k.json"), path)
    return read_token_files(spark, path)


def document_rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    return filter_by_rules(documents(spark, sf_dir), labels(spark, sf_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "anomaly")


def document_similar_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their five-word shingles, and the one to keep of each."""
    return similar_texts(documents(spark, sf_dir), words=5, percent=85)


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The first 32 whitened components of every embedding, one row per component."""
    vectors = whole_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), "embedding", 64, 1_000_000)
    found = whiten(vectors, "vec_id", "embedding", components=32)
    return found.select("*", F.posexplode("whitened").alias("at", "value")).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", F.col("deviation").cast("bigint").alias("deviation"),
        F.col("value").alias("whitened"), F.get("explained", F.col("at")).alias("explained"), "identity_error")
