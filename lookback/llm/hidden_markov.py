"""Scores of texts by a hidden Markov language model.

Every word belongs to a class: the most frequent words have their own, all others share
one by their last two letters.  Latent states emit classes, and a word's share of its
class comes from its count over all training texts.  Words outside the training texts
count as half an occurrence of one more word in their class.

Training is Baum-Welch.  Every round reads all training texts, as class numbers stored
once; tasks add up expected counts over their texts, and only the model's own tables,
whose size is fixed, reach the driver.  Long texts are trained on in stretches.  Scoring
runs the scaled forward recursion over each whole text, so it gives the model's exact
likelihood.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lookback.llm.storage import read, stored
from lookback.llm.words import WordHasher, groups, random_words, text_buffer

STATES = 8
OWN_CLASSES = 4096
ENDINGS = 1024
END_CLASS = OWN_CLASSES + ENDINGS
CLASSES = END_CLASS + 1
# Words whose counts every task holds; the counts of all others are joined.
SHARED_WORDS = 200_000
STRETCH = 64
ROUNDS = 6
UNSEEN = 0.5


class _Words:
    """Word hashes of texts and the ending class of each word."""

    def __init__(self) -> None:
        self.hasher = WordHasher()
        lower = np.arange(256)
        lower[65:91] += 32
        self.ending = random_words(256, seed=8)[lower]

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash and ending of all words, and the index of each text's first word."""
        data, offsets = text_buffer(texts)
        hashes, endings, first = [np.empty(0, np.uint64)], [np.empty(0, np.int16)], [np.zeros(1, np.int64)]
        total = 0
        for a, b in groups(offsets):
            part = data[offsets[a]:offsets[b]]
            starts, ends, opens = self.hasher.spans(part, offsets[a:b + 1] - offsets[a])
            hashes.append(self.hasher.hashes(part, starts, ends))
            last, before = self.ending[part[ends - 1]], self.ending[part[np.maximum(ends - 2, starts)]]
            endings.append((((last * np.uint64(3)) ^ before) >> np.uint64(54)).astype(np.int16))
            first.append(opens[1:] + total)
            total += len(starts)
        return np.concatenate(hashes), np.concatenate(endings), np.concatenate(first)


@dataclass
class Vocabulary:
    """Counts of the most frequent words, sorted by hash, and the classes' total."""
    hashes: np.ndarray
    counts: np.ndarray
    own: np.ndarray       # class of a word of its own, or -1
    class_total: np.ndarray
    n_tokens: int
    n_words: int
    n_texts: int

    def look_up(self, hashes: np.ndarray, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count (-1: not among the frequent words) and class of each word."""
        if not len(self.hashes) or not len(hashes):
            return np.full(len(hashes), -1), OWN_CLASSES + endings.astype(np.int64)
        code, unique = pd.factorize(hashes)
        at = np.minimum(np.searchsorted(self.hashes, unique), len(self.hashes) - 1)
        known = self.hashes[at] == unique
        count, own = np.where(known, self.counts[at], -1)[code], np.where(known, self.own[at], -1)[code]
        return count, np.where(own >= 0, own, OWN_CLASSES + endings.astype(np.int64))


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` (hash), ``ending`` and ``n`` over all whole texts of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _Words()
        for batch in batches:
            hashes, endings, _ = words.read(batch.column(0))
            code, unique = pd.factorize(hashes)
            ending = np.zeros(len(unique), np.int16)
            ending[code] = endings
            yield pa.RecordBatch.from_arrays(
                [pa.array(unique.view(np.int64)), pa.array(ending), pa.array(np.bincount(code, minlength=len(unique)))],
                names=["word", "ending", "n"])

    counted = docs.select("text").mapInArrow(count, "word long, ending short, n long")
    return counted.groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n"))


def _frequent(counts: DataFrame) -> pd.DataFrame:
    """The most frequent words, ``SHARED_WORDS`` at most, by falling count.  The least
    count comes from a small table of magnitudes, so no other words reach the driver."""
    magnitude = F.floor(16 * F.log2("n"))
    sizes = counts.groupBy(magnitude.alias("magnitude")).agg(F.count("*").alias("words")).toPandas()
    sizes = sizes.sort_values("magnitude", ascending=False)
    inside = sizes["magnitude"][sizes["words"].cumsum() <= SHARED_WORDS]
    found = counts.where(magnitude >= int(inside.min())) if len(inside) else counts.limit(0)
    return found.toPandas().sort_values(["n", "word"], ascending=[False, True], ignore_index=True)


def _vocabulary(counts: DataFrame, n_texts: int) -> Vocabulary:
    top = _frequent(counts)
    endings = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("words")).toPandas()
    total = np.zeros(CLASSES)
    total[OWN_CLASSES + endings["ending"].to_numpy(int)] = endings["n"] + UNSEEN * endings["words"]
    head = top.iloc[:OWN_CLASSES]
    np.subtract.at(total, OWN_CLASSES + head["ending"].to_numpy(int), head["n"].to_numpy() + UNSEEN)
    total[OWN_CLASSES:END_CLASS] += UNSEEN
    total[:len(head)] = head["n"] + UNSEEN
    total[END_CLASS] = n_texts + UNSEEN
    own = np.full(len(top), -1)
    own[:len(head)] = np.arange(len(head))
    hashes = top["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    return Vocabulary(hashes[order], top["n"].to_numpy(np.int64)[order], own[order], total,
                      int(endings["n"].sum()) + n_texts, int(endings["words"].sum()) + (n_texts > 0), n_texts)


@dataclass
class Chain:
    """First-state, transition and emission probabilities."""
    first: np.ndarray
    step: np.ndarray
    emit: np.ndarray  # by class, then state

    @classmethod
    def start(cls, class_total: np.ndarray) -> Chain:
        """Class frequencies with a fixed disturbance that tells the states apart."""
        noise = (random_words(CLASSES * STATES, seed=9) >> np.uint64(11)).reshape(CLASSES, STATES) / 2.0 ** 53
        emit = (class_total + 1e-3)[:, None] * (0.5 + noise)
        return cls(np.full(STATES, 1 / STATES), (np.eye(STATES) * 0.9 + 0.1 / STATES), emit / emit.sum(axis=0))

    @classmethod
    def of_counts(cls, counts: np.ndarray, class_total: np.ndarray) -> Chain:
        """The model of expected ``counts``."""
        first, step = counts[:STATES], counts[STATES:STATES + STATES ** 2].reshape(STATES, STATES)
        emit = counts[STATES + STATES ** 2:].reshape(CLASSES, STATES)
        prior = (class_total + 1e-3) / (class_total + 1e-3).sum()
        return cls((first + 1) / (first + 1).sum(), (step + 0.1) / (step + 0.1).sum(axis=1, keepdims=True),
                   (emit + 50 * prior[:, None]) / (emit + 50 * prior[:, None]).sum(axis=0))

    def expected_counts(self, classes: np.ndarray, begin: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Baum-Welch counts of the sequences of ``lengths``, one at least, from ``begin`` on."""
        order = np.argsort(-lengths, kind="stable")
        begin, active = begin[order], np.searchsorted(-lengths[order], -np.arange(lengths.max()), "left").tolist()
        seen = [classes[begin[:n] + t] for t, n in enumerate(active)]
        forward, ahead = [], []
        for t, n in enumerate(active):
            emit = self.emit[seen[t]]
            now = (forward[-1][:n] @ self.step if t else self.first) * emit
            scale = now.sum(axis=1, keepdims=True)
            forward.append(now / scale)
            ahead.append(emit / scale)
        back, steps = np.ones((active[-1], STATES)), np.zeros((STATES, STATES))
        for t in range(len(active) - 1, 0, -1):
            ahead[t] *= back
            steps += forward[t - 1][:active[t]].T @ ahead[t]
            forward[t] *= back
            # Sequences that end here have nothing ahead.
            back = np.ones((active[t - 1], STATES))
            back[:active[t]] = ahead[t] @ self.step.T
        forward[0] *= back
        flat, weight = np.concatenate(seen), np.concatenate(forward)
        emitted = np.stack([np.bincount(flat, weight[:, s], CLASSES) for s in range(STATES)], axis=1)
        return np.concatenate([forward[0].sum(axis=0), (steps * self.step).ravel(), emitted.ravel()])

    def log_likelihood(self, classes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Log10 likelihood of each whole sequence classes[first[i]:first[i + 1]]."""
        lengths = np.diff(first)
        order = np.argsort(-lengths, kind="stable")
        begin, active = first[:-1][order], np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), "left")
        total = np.zeros(len(lengths))
        now = np.tile(self.first, (len(lengths), 1))
        for t, n in enumerate(active.tolist()):
            now = (now[:n] @ self.step if t else now[:n]) * self.emit[classes[begin[:n] + t]]
            scale = now.sum(axis=1)
            total[:n] += np.log10(scale)
            now /= scale[:, None]
        out = np.empty(len(lengths))
        out[order] = total
        return out


def _with_ends(values: np.ndarray, first: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's values followed by ``end``."""
    return np.insert(values, first[1:], end), first + np.arange(len(first))


def _stretches(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and length of the stretches that the texts between ``first`` are cut into."""
    lengths = np.diff(first)
    n = -(-lengths // STRETCH)
    begin = (np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)) * STRETCH + np.repeat(first[:-1], n)
    return begin, np.minimum(np.repeat(first[1:], n) - begin, STRETCH)


def train(docs: DataFrame, vocabulary: Vocabulary) -> Chain:
    """Baum-Welch over all texts of ``docs`` in each round."""
    spark = docs.sparkSession
    chain = Chain.start(vocabulary.class_total)
    words = spark.sparkContext.broadcast(vocabulary)

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = _Words()
        for batch in batches:
            hashes, endings, first = reader.read(batch.column(0))
            classes, first = _with_ends(words.value.look_up(hashes, endings)[1], first, END_CLASS)
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(classes.astype(np.int16)))],
                names=["classes"])

    texts = stored(docs.select("text").mapInArrow(classify, "classes array<short>"), "word-classes")
    for _ in range(ROUNDS):
        model = spark.sparkContext.broadcast(chain)

        def expect(batches: Iterator[pa.RecordBatch], model=model) -> Iterator[pa.RecordBatch]:
            total = np.zeros(STATES + STATES ** 2 + CLASSES * STATES)
            for batch in batches:
                column = batch.column(0)
                classes = column.values.to_numpy(zero_copy_only=False)
                begin, lengths = _stretches(column.offsets.to_numpy().astype(np.int64))
                for k in range(0, len(begin), 2048):
                    total += model.value.expected_counts(classes, begin[k:k + 2048], lengths[k:k + 2048])
            place = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total[place])], names=["place", "value"])

        found = (texts.mapInArrow(expect, "place long, value double").groupBy("place")
                 .agg(F.sum("value").alias("value")).toPandas())
        counts = np.zeros(STATES + STATES ** 2 + CLASSES * STATES)
        counts[found["place"].to_numpy(int)] = found["value"]
        chain = Chain.of_counts(counts, vocabulary.class_total)
    return chain


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """For every row of ``docs`` (``doc_id``, ``text``): ``n_tokens`` (words and one end),
    ``n_known`` (of them in the training texts), ``train_tokens``, ``base_score`` (log10
    probability by smoothed word counts) and ``score`` (log10 probability by the model
    learned from ``training``).  Null and empty texts are scored for their end alone."""
    counts = stored(count_words(training), "word-counts")
    vocabulary = _vocabulary(counts, training.count())
    chain = train(training, vocabulary)
    model = docs.sparkSession.sparkContext.broadcast((vocabulary, chain))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, chain = model.value
        reader, row = _Words(), TaskContext.get().partitionId() << 40
        class_bits, end = np.log10(np.maximum(vocabulary.class_total, UNSEEN)), np.log10(vocabulary.n_texts + UNSEEN)
        for batch in batches:
            hashes, endings, first = reader.read(batch.column(1))
            n, classes = vocabulary.look_up(hashes, endings)
            sums = np.concatenate([[0], np.cumsum(np.where(n > 0, np.log10(np.maximum(n, 0) + UNSEEN), 0))])
            known = np.concatenate([[0], np.cumsum(n > 0)])
            shares = np.concatenate([[0], np.cumsum(class_bits[classes])])
            rare = np.flatnonzero(n < 0)
            likelihood = chain.log_likelihood(*_with_ends(classes, first, END_CLASS))
            yield pa.RecordBatch.from_arrays(
                [pa.array(row + np.arange(len(batch))), batch.column(0), pa.array(np.diff(first) + 1),
                 pa.array(np.diff(known[first]) + (vocabulary.n_texts > 0)), pa.array(np.diff(sums[first]) + end),
                 pa.array(likelihood - np.diff(shares[first]) - class_bits[END_CLASS]),
                 pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, first).astype(np.int32)),
                                          pa.array(hashes[rare].view(np.int64)))],
                names=["row", "doc_id", "n_tokens", "n_known", "counted", "modelled", "rare"])
            row += len(batch)

    scored = stored(docs.select("doc_id", "text").mapInArrow(
        score, "row long, doc_id long, n_tokens long, n_known long, counted double, modelled double, rare array<long>"),
        "scored")
    # The counts of rarer words come from the table of all words.
    rare = scored.select("row", F.explode("rare").alias("word")).groupBy("word", "row").agg(F.count("*").alias("times"))
    found = rare.join(counts.select("word", "n"), "word", "left").groupBy("row").agg(
        F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("more_known"),
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + UNSEEN)).alias("more_counted"))
    whole = scored.drop("rare").join(found, "row", "left").na.fill(0, ["more_known", "more_counted"])
    counted = F.col("counted") + F.col("more_counted")
    unit = float(np.log10(vocabulary.n_tokens + UNSEEN * (vocabulary.n_words + 1)))
    return whole.select(
        "doc_id", "n_tokens", (F.col("n_known") + F.col("more_known")).alias("n_known"),
        F.lit(vocabulary.n_tokens).cast("long").alias("train_tokens"),
        (counted - F.col("n_tokens") * unit).alias("base_score"), (counted + F.col("modelled")).alias("score"))


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of all documents by a model learned from four fifths of them."""
    docs = read(spark, base_dir, "documents").select("doc_id", "text")
    held_out: Column = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    scored = score_texts(docs, docs.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
