"""Quality by perplexity: an interpolated modified Kneser-Ney model of trusted text.

The model predicts each word from the one before it. Counts come from all
trusted documents and stay in Spark, dealt out over shards. The logarithm of a
text's probability is a sum of one weight per word and one per known word pair.
So each slice of texts sends the list of its n-grams, with the texts that have them,
to the shards of their weights, and gets one sum per text back from each. Text unlike trusted text has a high perplexity; the limit
for each language is a high quantile over its trusted documents.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm import textarrays as T
from panelcast.session import checkpoint_dir

#: Stands before the first and after the last word of a text.
EDGE = np.uint64(0x5851F42D4C957F2D)
#: A text counts as this many words longer, at the trusted text's average score.
STEADY_WORDS = 10
_SLICE_BYTES = 2 << 20
#: Words are found in so many bytes at a time, since that takes many times the text's own memory.
_STEP_BYTES = 1 << 18
_SHARD_BYTES = 24 << 20
_HALF = (1 << 32) - 1
_MOST_SENT_KEYS = 1_000_000
#: So many low bits of an n-gram's key choose its shard.
_SHARD_BITS = 24

# Letters and digits form words; marks, and characters of three or more bytes, stand alone.
_KIND = np.full(256, 2, np.uint8)
_KIND[T.SPACE] = 0
_KIND[48:58] = _KIND[65:91] = _KIND[97:123] = _KIND[0x80:0xE0] = 1


def word_pairs(texts: T.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each word (or ``EDGE``) and the one before it, and the number of their text."""
    bounds = texts.bounds
    cuts = [*np.flatnonzero(np.diff(bounds[:-1] // _STEP_BYTES, prepend=-1)), len(texts)]
    found = [_pairs_at_once(T.Texts(texts.data[:0], bounds[:1]))]
    for a, b in zip(cuts, cuts[1:]):
        before, word, text = _pairs_at_once(T.Texts(texts.data[bounds[a]:bounds[b]], bounds[a:b + 1] - bounds[a]))
        found.append((before, word, text + a))
    before, word, text = map(np.concatenate, zip(*found))
    return before, word, text


def _pairs_at_once(texts: T.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data = texts.data
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    opens = (data & 0xC0) != 0x80
    kind = _KIND[data[np.maximum.accumulate(np.where(opens, np.arange(len(data)), 0))]]
    fresh = np.ones(len(data) + 1, bool)
    fresh[1:-1] = opens[1:] & ((kind[1:] != 1) | (kind[:-1] != 1))
    fresh[texts.bounds] = True
    start, end = np.flatnonzero(fresh[:-1] & (kind > 0)), np.flatnonzero(fresh[1:] & (kind > 0)) + 1
    spans = T.Spans(start, end, T.text_index(texts, start))
    last = np.flatnonzero(np.diff(spans.text, append=len(texts))) + 1
    word = np.insert(T.span_hashes(data, spans), last, EDGE)
    return np.concatenate([[EDGE], word[:-1]])[:len(word)], word, np.insert(spans.text, last, spans.text[last - 1])


def _pair_key(before: np.ndarray | np.uint64, word: np.ndarray) -> np.ndarray:
    """A pair as one number: half of each word's hash, the second mixed with the first to spread frequent words."""
    half = np.uint64(32)
    return before >> half << half | (word ^ before) >> half


def _before(pair: str) -> Column:
    return F.shiftrightunsigned(pair, 32)


def _word(pair: str) -> Column:
    return F.col(pair).bitwiseAND(F.lit(_HALF)).bitwiseXOR(_before(pair))


def count_pairs(trusted: DataFrame, text: str) -> DataFrame:
    """How often each word follows another in all the texts: ``pair`` and ``count``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in T.text_slices(batches, "text", _SLICE_BYTES):
            before, word, _ = word_pairs(T.texts_of(batch.column(0)))
            pair, number = np.unique(_pair_key(before, word), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pair.view(np.int64)), pa.array(number)], ["pair", "count"])

    parts = trusted.select(F.col(text).alias("text")).mapInArrow(count, "pair bigint, count bigint")
    return parts.groupBy("pair").agg(F.sum("count").alias("count"))


def _discount(counts: DataFrame) -> Column:
    """What each ``count`` gives up to words not seen there."""
    kinds = dict.fromkeys((1, 2, 3, 4), 0)
    kinds |= {r[0]: r[1] for r in counts.where("count <= 4").groupBy("count").count().collect()}
    y = kinds[1] / max(1, kinds[1] + 2 * kinds[2])
    cut = [min(k, max(0.1, k - (k + 1) * y * kinds[k + 1] / kinds[k])) if kinds[k] else 0.5 * k for k in (1, 2, 3)]
    return F.when(F.col("count") == 1, cut[0]).when(F.col("count") == 2, cut[1]).otherwise(cut[2])


def _stored(rows: DataFrame) -> DataFrame:
    """The rows written to the shared folder, compressed, and read again."""
    folder = f"{checkpoint_dir(rows.sparkSession)}/perplexity-{uuid.uuid4().hex}"
    rows.write.option("compression", "zstd").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def kneser_ney(pairs: DataFrame) -> tuple[DataFrame, DataFrame, float]:
    """Words, pairs and the chance of an unknown word.

    A word's ``chance`` follows from how many different words it comes after, and
    ``rest`` is what it leaves to words that were not seen after it. A pair's
    chance is ``rest`` of the first times ``chance`` of the second times ``gain``.
    """
    less = _discount(pairs)
    leads = pairs.groupBy(_before("pair").alias("word")).agg(
        F.sum("count").alias("total"), (F.sum(less) / F.sum("count")).alias("rest"))
    follows = _stored(pairs.groupBy(_word("pair").alias("word")).agg(F.count("*").alias("count"), F.sum("count").alias("seen")))
    spared = _discount(follows)
    total, left, size = follows.agg(F.sum("count"), F.sum(spared), F.count("*")).first()
    unknown = left / total / (size + 1) if size else 1.0
    chance = (F.col("count") - spared) / F.lit(total or 1) + F.lit(unknown)
    words = _stored(follows.select("word", "seen", chance.alias("chance")).join(leads, "word").select(
        "word", "seen", "chance", "rest", (F.col("total") * F.col("rest")).alias("given")))
    gain = 1 + (F.col("count") - less) / (F.col("given") * F.col("chance"))
    first = words.select(F.col("word").alias("first"), "given")
    second = words.select(F.col("word").alias("second"), "chance")
    known = (pairs.join(first, _before("pair") == F.col("first")).select("pair", "count", "given")
             .join(second, _word("pair") == F.col("second"))
             .select("pair", _before("pair").alias("before"), _word("pair").alias("word"), "count", gain.alias("gain")))
    return words, known, unknown


def _squeezed(values: np.ndarray) -> bytes:
    """Whole numbers as compressed bytes: all lowest bytes first, then all second ones, and so on."""
    planes = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    return zstandard.compress(planes.tobytes(), 1)


def _restored(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<u8").ravel()


def _within_shard(gram: np.ndarray) -> np.ndarray:
    """What tells an n-gram from the others of its shard."""
    return T.mixed(gram) >> np.uint64(_SHARD_BITS)


def _packed(source: DataFrame, shards: int) -> DataFrame:
    """The n-grams of each slice of texts, one row per shard.

    ``grams`` are the steps between sorted n-grams; ``uses`` says how many texts have
    each, ``texts`` which ones, as steps, and ``times`` how often. The row of shard 0
    also has the ``keys`` and ``langs`` of the slice's texts.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(T.text_slices(batches, "text", _SLICE_BYTES)):
            before, word, text = word_pairs(T.texts_of(batch.column("text")))
            gram = np.concatenate([_pair_key(~np.uint64(0), word), _pair_key(before, word)])
            shard_of = (gram & np.uint64((1 << _SHARD_BITS) - 1)) % np.uint64(shards)
            gram = shard_of << np.uint64(64 - _SHARD_BITS) | _within_shard(gram)
            order = np.argsort(gram, kind="stable")
            gram, text = gram[order], np.concatenate([text, text])[order]
            at = np.flatnonzero((np.diff(gram, prepend=~gram[:1]) != 0) | (np.diff(text, prepend=-1) != 0))
            times, gram, text = np.diff(at, append=len(gram)), gram[at], text[at]
            first = np.flatnonzero(np.diff(gram, prepend=~gram[:1]))
            step = np.diff(text, prepend=0)
            step[first] = text[first]
            gram, first = gram[first], np.append(first, len(text))
            edge = np.searchsorted(gram >> np.uint64(64 - _SHARD_BITS), np.arange(shards + 1, dtype=np.uint64))
            for shard in range(shards):
                a, b = edge[shard], edge[shard + 1]
                if a < b or not shard:
                    mine, start = slice(first[a], first[b]), np.uint64(shard << 64 - _SHARD_BITS)
                    blobs = [np.diff(gram[a:b], prepend=start), np.diff(first[a:b + 1]), step[mine], times[mine]]
                    ids = [pa.array([batch.column(c).to_pylist() if not shard else None], pa.list_(batch.column(c).type))
                           for c in ("key", "lang")]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([part + number]), pa.array([shard]), pa.array([batch.num_rows]),
                         *(pa.array([_squeezed(x)], pa.binary()) for x in blobs), *ids],
                        ["slice", "shard", "size", "grams", "uses", "texts", "times", "keys", "langs"])

    kinds = [source.schema[c].dataType.simpleString() for c in ("key", "lang")]
    return source.select("key", "lang", "text").mapInArrow(
        pack, "slice bigint, shard bigint, size bigint, grams binary, uses binary, texts binary, times binary, "
              f"keys array<{kinds[0]}>, langs array<{kinds[1]}>")


def _sums(packed: pa.Table, weights: pa.Table) -> pa.Table:
    """For each slice's texts: n-grams, their weights, and the weights of those seen in other texts too, in one shard."""
    known = _within_shard(weights["key"].to_numpy().view(np.uint64))
    order = np.argsort(known)
    known = np.append(known[order], ~np.uint64(0))
    weight, seen = (np.append(weights[c].to_numpy()[order], 0) for c in ("weight", "seen"))
    sums = []
    for i in range(packed.num_rows):
        steps, uses, text, times = (_restored(packed[c][i].as_py()).view(np.int64) for c in ("grams", "uses", "texts", "times"))
        gram = np.cumsum(steps).view(np.uint64)
        at = np.searchsorted(known, gram)
        at = np.repeat(np.where(known[at] == gram, at, len(known) - 1), uses)
        # Steps restart with each n-gram, so the sum of all earlier ones is taken off again.
        total, first = np.cumsum(text), np.cumsum(uses) - uses
        text = total - np.repeat(total[first] - text[first], uses)
        value = weight[at] * times
        found = [np.bincount(text, x, packed["size"][i].as_py()) for x in (times, value, value * (seen[at] > times))]
        sums.append(_squeezed(np.concatenate(found).astype("<f4").view("<u4")))
    return pa.table({"slice": packed["slice"], "keys": packed["keys"], "langs": packed["langs"],
                     "sums": pa.array(sums, pa.binary())})


def _by_text(group: pa.Table) -> pa.Table:
    """The sums of one slice's texts over all shards."""
    total = sum(_restored(x.as_py()).astype("<u4").view("<f4").astype(float) for x in group["sums"]).reshape(3, -1)
    names = group.filter(pc.is_valid(group["keys"]))
    return pa.table({"key": names["keys"].combine_chunks().flatten(), "lang": names["langs"].combine_chunks().flatten(),
                     "grams": total[0], "weight": total[1], "others": total[2]})


def filter_by_perplexity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                         lang: str = "lang", good: str = "quality", quantile: float = 0.999) -> DataFrame:
    """``perplexity``, its language's ``threshold`` and ``kept`` for every row.

    The model and the thresholds come from all documents that ``labels`` marks
    with ``good`` = 1; words and pairs that only the document itself has don't
    count as known in it. Rows in a language without trusted documents, or without
    a language, use the threshold over all of them. Empty and null texts get the
    trusted text's average perplexity and are kept; so is everything if no text
    is trusted. Repeated rows stay.
    """
    checkpoint_dir(docs.sparkSession)
    marked = labels.where(F.col(good) == 1).select(F.col(key).alias("key")).distinct()
    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    # Few trusted keys go to the texts, so that texts needn't move; many are merged with them.
    join = "broadcast" if marked.count() <= _MOST_SENT_KEYS else "merge"
    pairs = _stored(count_pairs(source.join(marked.hint(join), "key", "left_semi"), "text"))
    words, known, unknown = kneser_ney(pairs)
    shards = 1 + (source.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // _SHARD_BYTES
    alone = F.col("word").bitwiseXOR(F.lit(_HALF)).bitwiseOR(F.lit(-1 - _HALF))
    weights = words.select(alone.alias("key"), F.log(F.col("chance") * F.col("rest") / unknown).alias("weight"),
                           "seen").unionByName(known.select(F.col("pair").alias("key"), F.log("gain").alias("weight"),
                                                            F.col("count").alias("seen")))
    weights = weights.select(F.col("key").bitwiseAND(F.lit((1 << _SHARD_BITS) - 1)).alias("low"), "key",
                             F.col("weight").cast("float").alias("weight"), F.col("seen").cast("int").alias("seen"))
    weights = weights.select((F.col("low") % shards).alias("shard"), "key", "weight", "seen")
    kinds = [source.schema[c].dataType.simpleString() for c in ("key", "lang")]
    sums = (_packed(source, shards).groupBy("shard").cogroup(weights.groupBy("shard"))
            .applyInArrow(_sums, f"slice bigint, keys array<{kinds[0]}>, langs array<{kinds[1]}>, sums binary")
            .groupBy("slice").applyInArrow(
                _by_text, f"key {kinds[0]}, lang {kinds[1]}, grams double, weight double, others double"))
    length = F.col("grams") / 2  # every word comes with one pair
    gained = F.when(F.col("trusted"), F.col("others")).otherwise(F.col("weight"))
    scored = _stored(sums.join(marked.withColumn("trusted", F.lit(True)), "key", "left")
                     .withColumn("trusted", F.coalesce("trusted", F.lit(False)))
                     .select("key", "lang", "trusted", length.alias("length"),
                             (-gained - length * float(np.log(unknown))).alias("loss")))
    loss, length = scored.where("trusted").agg(F.sum("loss"), F.sum("length")).first()
    usual = loss / length if length else 0.0
    scored = scored.withColumn("perplexity", F.exp((F.col("loss") + STEADY_WORDS * usual) / (F.col("length") + STEADY_WORDS)))
    trusted = scored.where("trusted")
    limit = F.percentile_approx("perplexity", quantile, 100_000)
    overall = trusted.agg(limit).first()[0] or float("inf")
    by_lang = trusted.where(F.col("lang").isNotNull()).groupBy("lang").agg(limit.alias("own"))
    return (scored.join(F.broadcast(by_lang), "lang", "left")  # one row per language
            .select(F.col("key").alias(key), "lang", "perplexity", F.coalesce("own", F.lit(overall)).alias("threshold"))
            .withColumn("kept", F.col("perplexity") <= F.col("threshold")))
