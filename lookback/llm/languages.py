"""Language of texts by character models with interpolated Kneser-Ney smoothing.

Each language has counts of 4-character sequences from a bounded sample of labelled
texts.  A sequence is packed into one 64-bit key, 16 bits per character; a language's
model is a few arrays sorted by such keys.  A text belongs to the language with the
lowest cross-entropy per character.  Part of the sample is kept from the counts: it
calibrates the score and the cross-entropy above which a text is rejected.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lookback.llm.storage import read, stored

ORDER = 4
DISCOUNT = 0.75
# Labelled texts per language that the models learn from; a fifth of them calibrate.
SAMPLE_TEXTS = 800
CALIBRATION_PART = 5
UNKNOWN = "und"
# Characters looked at together.
GROUP_CHARS = 1 << 20
# Sequences that a worker remembers, and their values in all languages together.
KNOWN_SEQUENCES = 1_000_000
KNOWN_VALUES = 16_000_000
SHARPNESS = 2.0 ** np.arange(-1, 7)

_CHARACTER_VALUES = 1 << 16


def _letters(text: str) -> np.ndarray:
    """Lower-case letters of a text as 16-bit values, every other character a space."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    return np.where(_letter_table()[codes], codes & 0xFFFF, 32).astype(np.uint64)


def _letter_table(cache: list = []) -> np.ndarray:
    if not cache:
        cache.append(np.array([chr(c).isalpha() for c in range(sys.maxunicode + 1)]))
    return cache[0]


def sequences(text: str) -> np.ndarray:
    """Keys of the 4-character sequences that end in or behind a letter."""
    codes = np.concatenate([np.full(ORDER, 32, np.uint64), _letters(text)])
    keys = codes[ORDER:].copy()
    for k in range(1, ORDER):
        keys |= codes[ORDER - k:-k] << np.uint64(16 * k)
    return keys[(codes[ORDER:] != 32) | (codes[ORDER - 1:-1] != 32)]


def _low(keys: np.ndarray, n: int) -> np.ndarray:
    """The last ``n`` characters of each sequence."""
    return keys & np.uint64((1 << 16 * n) - 1)


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


class CharacterModel:
    """Interpolated Kneser-Ney model of one language."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        self.levels = []
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order].astype(float)
        for n in range(ORDER, 0, -1):
            contexts, which, kinds = np.unique(keys >> np.uint64(16), return_inverse=True, return_counts=True)
            total = np.bincount(which, counts)
            self.levels.insert(0, (keys, (counts - DISCOUNT) / total[which], contexts, DISCOUNT * kinds / total))
            # Shorter sequences count in how many longer ones they occur.
            keys, counts = np.unique(_low(keys, n - 1), return_counts=True)
            counts = counts.astype(float)

    def probability(self, keys: np.ndarray) -> np.ndarray:
        """Probability of each sequence's last character after the others."""
        p = np.full(len(keys), 1 / _CHARACTER_VALUES)
        for n, (known, share, contexts, rest) in enumerate(self.levels, 1):
            part = _low(keys, n)
            at, found = _find(known, part)
            near, seen = _find(contexts, part >> np.uint64(16))
            p = np.where(seen, np.where(found, share[at], 0) + rest[near] * p, p)
        return p


@dataclass
class Identifier:
    """Models of all learned languages with their calibration."""
    languages: list[str]
    models: list[CharacterModel]
    sharpness: float = 20.0
    most_bits: float = float("inf")

    def entropies(self, texts: list[str]) -> np.ndarray:
        """Bits per character of each text in each language; NaN without letters."""
        keys = [sequences(x) for x in texts]
        lengths = np.array([len(x) for x in keys])
        bits = np.full((len(texts), len(self.languages)), np.nan)
        filled = np.flatnonzero(lengths)
        if len(filled):
            code, unique = pd.factorize(np.concatenate(keys))
            table = self._bits(unique)
            start = np.cumsum(lengths[filled]) - lengths[filled]
            for i in range(len(self.languages)):
                bits[filled, i] = np.add.reduceat(table[i][code], start) / lengths[filled]
        return bits

    def _bits(self, keys: np.ndarray) -> np.ndarray:
        """Bits of each sequence by language; sequences seen before are remembered."""
        memory = self.__dict__.setdefault("memory", ({}, []))
        if len(memory[0]) > min(KNOWN_SEQUENCES, KNOWN_VALUES // len(self.models)):
            memory = self.__dict__["memory"] = ({}, [])
        place, rows = memory
        names = keys.tolist()
        new = [i for i, k in enumerate(names) if k not in place]
        if new:
            fresh = -np.log2(np.array([m.probability(keys[new]) for m in self.models]))
            base = len(place)
            place.update((names[i], base + n) for n, i in enumerate(new))
            rows[:] = [np.concatenate([*rows, fresh], axis=1)]
        return rows[0][:, [place[k] for k in names]] if names else np.empty((len(self.models), 0))

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "memory"}

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, score and whether the text is accepted."""
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), bool)
        bits = self.entropies(texts)
        none = np.isnan(bits[:, 0])
        bits[none] = 0
        best = bits.argmin(axis=1)
        least = bits.min(axis=1)
        score = 1 / np.exp2(self.sharpness * (least[:, None] - bits)).sum(axis=1)
        names = [UNKNOWN if x else self.languages[i] for i, x in zip(best, none)]
        return names, np.where(none, 0.0, score), ~none & (least <= self.most_bits)


def _text_groups(batch: pa.RecordBatch, column: int) -> Iterator[tuple[int, list[str]]]:
    texts, first, size = [], 0, 0
    for i, value in enumerate(batch.column(column)):
        texts.append(value.as_py() or "")
        size += len(texts[-1])
        if size >= GROUP_CHARS:
            yield first, texts
            texts, first, size = [], i + 1, 0
    if texts:
        yield first, texts


def learn(labelled: DataFrame) -> Identifier:
    """Models from ``labelled`` (``doc_id``, ``text``, ``lang``).  Of each language, the
    800 texts whose ids hash lowest are used, as a whole.  Rows with a null text or
    language teach nothing; without any, every text is rejected."""
    usable = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    draw = F.row_number().over(W.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    drawn = usable.select("doc_id", "lang").withColumn("nth", draw).where(F.col("nth") <= SAMPLE_TEXTS)
    sample = stored(usable.select("doc_id", "text").join(F.broadcast(drawn), "doc_id"), "labelled-sample")
    calibrates = F.col("nth") % CALIBRATION_PART == 0

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(0).to_pylist()
            for first, texts in _text_groups(batch, 1):
                keys: dict[str, list[np.ndarray]] = {}
                for lang, text in zip(langs[first:], texts):
                    keys.setdefault(lang, []).append(sequences(text))
                for lang, found in keys.items():
                    unique, n = np.unique(np.concatenate(found), return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(unique), pa.string()), pa.array(unique.view(np.int64)), pa.array(n)],
                        names=["lang", "key", "n"])

    counted = (sample.where(~calibrates).select("lang", "text").mapInArrow(count, "lang string, key long, n long")
               .groupBy("lang", "key").agg(F.sum("n").alias("n")).toPandas())
    models = {lang: CharacterModel(g["key"].to_numpy().view(np.uint64), g["n"].to_numpy())
              for lang, g in counted.groupby("lang") if len(g)}
    found = Identifier(sorted(models), [models[x] for x in sorted(models)])
    return _calibrate(found, sample.where(calibrates)) if models else found


def _calibrate(identifier: Identifier, texts: DataFrame) -> Identifier:
    """Fit the score's sharpness to how often the best language is right, and accept
    what lies within six standard deviations of the held-back texts."""
    shared = texts.sparkSession.sparkContext.broadcast(identifier)

    place = {x: i for i, x in enumerate(identifier.languages)}

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(0).to_pylist()
            for first, group in _text_groups(batch, 1):
                bits = shared.value.entropies(group)
                true = np.array([place.get(x, -1) for x in langs[first:first + len(group)]])
                usable = (true >= 0) & ~np.isnan(bits[:, 0])
                bits, true = bits[usable], true[usable]
                least = bits.min(axis=1)
                losses = []
                for sharpness in SHARPNESS:
                    p = np.exp2(sharpness * (least[:, None] - bits))
                    losses.append(-np.log(np.maximum(p[np.arange(len(true)), true] / p.sum(axis=1), 1e-12)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(least), pa.array(np.stack(losses, axis=1).tolist(), pa.list_(pa.float64()))],
                    names=["least", "losses"])

    rows = texts.select("lang", "text").mapInArrow(measure, "least double, losses array<double>").collect()
    if rows:
        least = np.array([r["least"] for r in rows])
        identifier.sharpness = float(SHARPNESS[np.mean([r["losses"] for r in rows], axis=0).argmin()])
        identifier.most_bits = float(np.quantile(least, 0.99) + 6 * least.std())
    return identifier


def identify(docs: DataFrame, identifier: Identifier, carry: list[str] | None = None) -> DataFrame:
    """The columns ``carry`` of every row of ``docs`` (default: ``doc_id``) with
    ``lang_pred`` (``und`` for null texts and texts without a letter), ``score`` from 0
    to 1 and ``accepted``.  Carried columns of these names are replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(identifier)
    carried = docs.select([c for c in carry or ["doc_id"] if c not in ("lang_pred", "score", "accepted")])
    names = [*carried.columns, "lang_pred", "score", "accepted"]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in _text_groups(batch, len(names) - 3):
                found, score, accepted = shared.value.predict(texts)
                part = batch.slice(first, len(texts)).columns[:-1]
                yield pa.RecordBatch.from_arrays([*part, pa.array(found), pa.array(score), pa.array(accepted)], names=names)

    schema = T.StructType([*carried.schema.fields, T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType()), T.StructField("accepted", T.BooleanType())])
    return docs.select(*carried.columns, F.col("text").alias("_text")).mapInArrow(predict, schema)


def fold(n: int) -> Column:
    """A fixed fold from 0 to n - 1 for each document id."""
    return F.crc32(F.col("doc_id").cast("string")) % n


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = read(spark, base_dir, "documents")
    identifier = learn(docs.where(fold(4) != 2))
    return identify(docs, identifier).select(
        "doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score", "accepted")
