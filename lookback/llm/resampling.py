"""Resampling of documents towards a target distribution by importance weights.

Texts are bags of word runs, hashed into a fixed number of buckets.  Each bucket's gain is
the log ratio of its frequency in the target texts and in the documents, both counted over
all rows, and a document's weight is the mean gain of its runs, read from one array.
Random noise that depends on the document's id alone is added, so that taking the highest
scores draws documents without replacement in proportion to their weights.

The cutoff between drawn and other documents is found without sorting them all: a quantile
sketch gives a bracket around it, exact counts outside the bracket confirm or widen it, and
only the rows inside it are put in order.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from lookback.llm.storage import read, stored
from lookback.llm.words import PUNCTUATION, WordHasher, groups, text_buffer

BUCKETS = 10_000
LEAST_WORDS = 20
DRAWN_PERCENT = 25
SEED = 7
# The sketch's relative error, and the first bracket's half width as a share of the rows.
SKETCH_ACCURACY = 10_000
BRACKET = 0.002
# Longer words are hashed one by one, so that the others need few steps.
LONG_WORD = 48

_CRC = np.array([zlib.crc32(bytes([b]), 0xFFFFFFFF) ^ 0xFFFFFFFF for b in range(256)], np.uint32)


def _extend(crc: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 of what gave ``crc`` followed by each span of ``data``."""
    state, size = ~crc, ends - starts
    for i in np.flatnonzero(size > LONG_WORD):
        state[i] = ~np.uint32(zlib.crc32(data[starts[i]:ends[i]], int(crc[i])))
    order = np.argsort(-np.where(size > LONG_WORD, 0, size), kind="stable")
    size, at, value = np.where(size > LONG_WORD, 0, size)[order], starts[order], state[order]
    # Spans by falling length: those that still have a k-th byte come first.
    for k, n in enumerate(np.searchsorted(-size, -np.arange(size[0] if len(size) else 0), "left")):
        value[:n] = _CRC[(value[:n] ^ data[at[:n] + k]) & 0xFF] ^ (value[:n] >> np.uint32(8))
    state[order] = value
    return ~state


class RunCounter:
    """Buckets of all single words and pairs of neighbouring words of texts."""

    def __init__(self, buckets: int = BUCKETS):
        self.buckets = buckets
        self.hasher = WordHasher(separators=PUNCTUATION)
        self.lower = np.arange(256, dtype=np.uint8)
        self.lower[65:91] += 32

    def runs(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """For groups of texts: place of the first one, their word counts, the buckets of
        all runs, and the text within the group that each run belongs to."""
        data, offsets = text_buffer(texts)
        for a, b in groups(offsets):
            part = self.lower[data[offsets[a]:offsets[b]]]
            starts, ends, first = self.hasher.spans(part, offsets[a:b + 1] - offsets[a])
            n_words = np.diff(first)
            owner = np.repeat(np.arange(b - a), n_words)
            words = _extend(np.zeros(len(starts), np.uint32), part, starts, ends)
            follows = np.flatnonzero(owner[1:] == owner[:-1]) if len(owner) else owner
            space = np.full(1, 0x20, np.uint8)
            spaced = _extend(words[follows], space, np.zeros(len(follows), np.int64), np.ones(len(follows), np.int64))
            pairs = _extend(spaced, part, starts[follows + 1], ends[follows + 1])
            yield (a, n_words, np.concatenate([words, pairs]) % np.uint32(self.buckets),
                   np.concatenate([owner, owner[follows]]))


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many word runs of the column ``text`` fall into each bucket.  Every task sends
    one row per bucket, so at most ``buckets`` numbers reach the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, total = RunCounter(buckets), np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, found, _ in counter.runs(batch.column(0)):
                total += np.bincount(found, minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(total)], names=["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for row in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target and in
    the source, rounded down."""
    all_source, all_target = int(source.sum()) + len(source), int(target.sum()) + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * all_source / ((s + 1) * all_target)))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` (mean gain, rounded down; 0
    without words) of every row of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, gain = RunCounter(len(shared.value)), shared.value
        for batch in batches:
            for first, n_words, buckets, owner in counter.runs(batch.column(1)):
                n = np.bincount(owner, minlength=len(n_words))
                # Sums of whole numbers below 2**53 are exact in doubles.
                total = np.bincount(owner, gain[buckets], len(n_words)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(n)), pa.array(n_words), pa.array(n), pa.array(total // np.maximum(n, 1))],
                    names=["doc_id", "n_words", "n_features", "weight"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, n_words long, n_features long, weight long")


def places(rows: DataFrame) -> DataFrame:
    """``rows`` with ``place``, their position from 1 by falling ``score``, then rising
    ``doc_id``.

    Scores are whole numbers within a fixed range, so the table of rows per score is small
    whatever the number of rows, and each score's rows are put in order apart.
    """
    per_score = rows.groupBy("score").agg(F.count("*").alias("_n"))
    higher = F.coalesce(F.sum("_n").over(W.orderBy(F.desc("score")).rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    before = per_score.select("score", higher.alias("_before"))
    nth = F.row_number().over(W.partitionBy("score").orderBy("doc_id"))
    return (rows.join(before, "score").withColumn("place", F.col("_before") + nth).drop("_before"))


def cutoff(scored: DataFrame, wanted: int, total: int, bracket: float = BRACKET) -> tuple[int, int] | None:
    """Score and id of the ``wanted``-th of ``total`` rows in the order of :func:`places`;
    None if no row is wanted."""
    if wanted < 1:
        return None
    share = 1 - wanted / total
    while True:
        ends = [max(0.0, share - bracket), min(1.0, share + bracket)]
        low, high = scored.agg(F.percentile_approx("score", ends, SKETCH_ACCURACY)).first()[0]
        above, inside = scored.agg(F.count_if(F.col("score") > high),
                                   F.count_if(F.col("score").between(low, high))).first()
        if above < wanted <= above + inside:
            break
        bracket *= 4
    row = places(scored.where(F.col("score").between(low, high)).select("score", "doc_id")).where(
        F.col("place") == wanted - above).first()
    return row["score"], row["doc_id"]


def resample(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, least_words: int = LEAST_WORDS,
             seed: int = SEED) -> DataFrame:
    """Draw ``percent`` of the ``docs`` (``doc_id``, ``text``) that have ``least_words``
    words, favouring those that read like ``target`` (``text``).

    Every row comes back with ``n_features``, ``weight``, ``score`` and ``rank``, which is
    null unless it is drawn.  Null and empty texts have no features and a weight of 0.
    Rows without a ``doc_id`` have no score and are never drawn; rows that share one have
    the same noise and are drawn apart.  Without target texts all gains follow from the
    documents alone.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    uniform = (F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10)
               .cast("double") + 0.5) / 4294967296
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    weighed = stored(weigh(docs, gains).withColumn("score", F.col("weight") + noise), "weights")
    scored = weighed.where((F.col("n_words") >= least_words) & F.col("score").isNotNull())
    total = scored.count()
    wanted = percent * total // 100
    last = cutoff(scored, wanted, total)
    if last is None:
        return weighed.select("doc_id", "n_features", "weight", "score", F.lit(None).cast("long").alias("rank"))
    reached = (F.col("score") > last[0]) | ((F.col("score") == last[0]) & (F.col("doc_id") <= last[1]))
    eligible = F.coalesce((F.col("n_words") >= least_words) & reached, F.lit(False))
    drawn = places(weighed.where(eligible)).withColumn("rank", F.when(F.col("place") <= wanted, F.col("place")))
    columns = ["doc_id", "n_features", "weight", "score", "rank"]
    return drawn.select(columns).union(weighed.where(~eligible).withColumn("rank", F.lit(None).cast("long")).select(columns))


def resampled_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents with their weights towards the benchmark's texts, a quarter of them drawn."""
    return resample(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))
