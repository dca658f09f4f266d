"""Near-duplicate documents by b-bit MinHash.

A document is the set of its 5-word shingles.  Each set gets 256 minima.  Groups of
five minima form 51 band keys, and sets that share a key are candidates; two sets with a
similarity of 0.75 share none with a probability of one in a million.  Of each minimum
two bits are kept in a packed sketch; counting equal places, less those equal by chance,
estimates the similarity and drops most false candidates.  The rest are compared as full
sets.

Groups of copies are never expanded into pairs.  Equal sets are one class with one
representative.  In each band's bucket, first all members are compared with one member,
the one with the most company.  Only buckets that hold several components after that
need more: there, sketches tell which members look like one of another component, and the full
sets of these are compared inside the bucket, so only true links leave it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lookback.llm.graph import components
from lookback.llm.storage import read, selected, stored
from lookback.llm.words import WordHasher, groups, mix, random_words, shingles, text_buffer

LEAST_PERCENT = 75
BANDS, BAND_ROWS = 51, 5
MINIMA = 256
SKETCH_BITS = 2
# Four standard errors of the sketch's estimate at a similarity of 0.75.
ESTIMATE_MARGIN = 0.13
# Shingles hashed at once; their values stay in the processor's cache.
BLOCK = 32_768


def _distinct_sets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """The set of shingle hashes of each text, sorted, with the text's place."""
    hasher = WordHasher()
    data, offsets = text_buffer(texts)
    for a, b in groups(offsets):
        words, first = hasher.words(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
        runs, start = shingles(words, first)
        for i in range(b - a):
            yield a + i, np.unique(runs[start[i]:start[i + 1]])


def _minima(sets: list[np.ndarray]) -> np.ndarray:
    """One row of minima per non-empty set."""
    factors, shifts = random_words(MINIMA, seed=3) | np.uint64(1), random_words(MINIMA, seed=4)
    values = np.concatenate(sets)
    start = np.cumsum([0, *map(len, sets[:-1])])
    out, work = np.empty((MINIMA, len(sets)), np.uint64), np.empty_like(values)
    for k in range(MINIMA):
        np.multiply(values, factors[k], out=work)
        work += shifts[k]
        np.minimum.reduceat(work, start, out=out[k])
    return out.T


def _sketches(minima: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed low bits of the minima, and the band keys."""
    low = (minima >> np.uint64(32)) & np.uint64(3)
    per_long = 64 // SKETCH_BITS
    places = np.arange(per_long, dtype=np.uint64) * np.uint64(SKETCH_BITS)
    packed = (low.reshape(len(minima), -1, per_long) << places).sum(axis=2, dtype=np.uint64)
    rows = minima[:, :BANDS * BAND_ROWS].reshape(len(minima), BANDS, BAND_ROWS)
    factors = random_words(BAND_ROWS, seed=5) | np.uint64(1)
    keys = mix((rows * factors).sum(axis=2, dtype=np.uint64) + random_words(BANDS, seed=6))
    return packed, keys


def _lists(values: np.ndarray) -> pa.Array:
    flat = pa.array(np.ascontiguousarray(values).view(np.int64).ravel())
    return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]), flat)


def sketch_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, two hashes of the whole set, ``sketch`` and ``bands``
    of every row of ``docs`` (``doc_id``, ``text``) that has words."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            places, sets, size = [], [], 0
            for place, found in _distinct_sets(batch.column(1)):
                if len(found):
                    places.append(place)
                    sets.append(found)
                    size += len(found)
                if size >= BLOCK:
                    yield rows(ids[places], sets)
                    places, sets, size = [], [], 0
            if sets:
                yield rows(ids[places], sets)

    def rows(ids: np.ndarray, sets: list[np.ndarray]) -> pa.RecordBatch:
        packed, keys = _sketches(_minima(sets))
        start = np.cumsum([0, *map(len, sets[:-1])])
        values = np.concatenate(sets)
        return pa.RecordBatch.from_arrays(
            [pa.array(ids), pa.array([len(x) for x in sets], pa.int64()),
             pa.array(np.add.reduceat(mix(values), start).view(np.int64)),
             pa.array(np.add.reduceat(mix(values ^ np.uint64(0xA5A5A5A5)), start).view(np.int64)),
             _lists(packed), _lists(keys)],
            names=["doc_id", "n_shingles", "set_1", "set_2", "sketch", "bands"])

    return docs.select("doc_id", "text").where(F.col("doc_id").isNotNull()).mapInArrow(
        sketch, "doc_id long, n_shingles long, set_1 long, set_2 long, sketch array<long>, bands array<long>")


def shingle_sets(docs: DataFrame) -> DataFrame:
    """``id`` and ``shingles`` (all hashes of the set) of every row of ``docs``."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place, found in _distinct_sets(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(place, 1), _lists(found[None, :])],
                                                 names=["id", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(build, "id long, shingles array<long>")


def estimated_similarity(a: Column, b: Column) -> Column:
    """Similarity estimated from two sketches, corrected for places equal by chance."""
    pairs_of_bits = 0x5555555555555555
    unequal = F.lit(0)
    for i in range(MINIMA * SKETCH_BITS // 64):
        differ = a[i].bitwiseXOR(b[i])
        unequal = unequal + F.bit_count(differ.bitwiseOR(F.shiftrightunsigned(differ, 1)).bitwiseAND(F.lit(pairs_of_bits)))
    chance = 1 / (1 << SKETCH_BITS)
    return (1 - unequal / MINIMA - chance) / (1 - chance)


def _likely(n_a: str, n_b: str, sketch_a: str, sketch_b: str) -> Column:
    """Whether sizes and sketches leave the needed similarity possible."""
    return ((100 * F.least(n_a, n_b) >= LEAST_PERCENT * F.greatest(n_a, n_b))
            & (estimated_similarity(F.col(sketch_a), F.col(sketch_b)) >= LEAST_PERCENT / 100 - ESTIMATE_MARGIN))


def _similar(common: Column, both: Column) -> Column:
    """Whether two sets of ``both`` shingles together share enough of them."""
    return 100 * common >= LEAST_PERCENT * (both - common)


def _linked(pairs: DataFrame, sketches: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) whose full sets are similar enough."""
    def side(name: str) -> DataFrame:
        return sketches.select(F.col("doc_id").alias(name), F.col("n_shingles").alias(f"n_{name}"),
                               F.col("sketch").alias(f"sketch_{name}"))

    joined = pairs.join(side("a"), "a").join(side("b"), "b")
    likely = stored(joined.where(_likely("n_a", "n_b", "sketch_a", "sketch_b")).select("a", "b", "n_a", "n_b"),
                    "likely-pairs")
    wanted = stored(likely.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "wanted-documents")
    sets = stored(shingle_sets(selected(docs, wanted)), "shingle-sets")
    common = F.size(F.array_intersect("set_a", "set_b"))
    compared = (likely.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a")), "a")
                .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b")), "b")
                .select("a", "b", (F.col("n_a") + F.col("n_b")).alias("n"), common.alias("common")))
    return compared.where(_similar(F.col("common"), F.col("n"))).select("a", "b")


def _pair(a: Column, b: Column) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def find_groups(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): ``n_shingles``, ``component_id`` (the
    smallest ``doc_id`` that links of similar documents reach) and ``kept``, true for
    that document alone.

    Null texts and texts without words have no shingles and stay alone.  Rows that share
    a ``doc_id`` count as one document; rows without one are left out.
    """
    docs = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull())
    sketches = stored(sketch_documents(docs), "sketches")
    classes = stored(sketches.groupBy("set_1", "set_2", "n_shingles").agg(F.min("doc_id").alias("class")), "classes")
    chosen = stored(sketches.join(classes.select(F.col("class").alias("doc_id")).distinct(), "doc_id", "left_semi")
                    .dropDuplicates(["doc_id", "set_1", "set_2"]), "representatives")

    entries = chosen.select("doc_id", F.posexplode("bands").alias("band", "key"))
    shared = entries.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    buckets = stored(entries.join(shared, "key"), "buckets")
    company = buckets.groupBy("doc_id").agg(F.sum("n").alias("company"))
    centres = buckets.join(company, "doc_id").groupBy("key").agg(
        F.max(F.struct("company", (-F.col("doc_id")).alias("minus_id"))).alias("top")).select(
        "key", (-F.col("top.minus_id")).alias("centre"))
    first = stored(buckets.join(centres, "key").where(F.col("doc_id") != F.col("centre"))
                   .select(*_pair(F.col("doc_id"), F.col("centre"))).distinct(), "pairs")
    near = stored(_linked(first, chosen, docs), "links")
    groups_so_far = components(near)

    label = F.coalesce("component", "doc_id").alias("label")
    labelled = buckets.join(groups_so_far.withColumnRenamed("id", "doc_id"), "doc_id", "left").select("key", "band", "doc_id", label)
    largest = (labelled.groupBy("key", "label").agg(F.count("*").alias("n")).groupBy("key")
               .agg(F.max(F.struct("n", "label")).alias("top"), F.count("*").alias("labels"))
               .where("labels > 1").select("key", F.col("top.label").alias("largest")))
    mixed = stored(labelled.join(largest, "key"), "mixed-buckets")
    members = mixed.join(chosen.select("doc_id", "n_shingles", "sketch", "bands"), "doc_id").withColumn(
        "earlier", F.slice("bands", 1, F.col("band"))).drop("band", "bands")
    others = members.select(*[F.col(c).alias(f"x_{c}") for c in members.columns])
    # Two sets that share several buckets are compared in the first of them.
    likely = ((F.col("x_label") != F.col("label")) & _likely("x_n_shingles", "n_shingles", "x_sketch", "sketch")
              & ~F.arrays_overlap("x_earlier", "earlier"))
    # Only members that look like another one of their bucket need their full sets.
    wanted = stored(members.join(others, (F.col("x_key") == F.col("key")) & likely, "left_semi"), "likely-members")
    sets = stored(shingle_sets(selected(docs, wanted.select("doc_id").distinct())), "shingle-sets")
    members = wanted.join(sets.withColumnRenamed("id", "doc_id"), "doc_id")
    outside = members.where("label != largest").select(*[F.col(c).alias(f"x_{c}") for c in members.columns])
    once = (F.col("label") == F.col("largest")) | (F.col("x_doc_id") < F.col("doc_id"))
    similar = _similar(F.size(F.array_intersect("x_shingles", "shingles")), F.col("x_n_shingles") + F.col("n_shingles"))
    more = (outside.join(members, (F.col("x_key") == F.col("key")) & once & likely & similar)
            .select(*_pair(F.col("x_doc_id"), F.col("doc_id"))).distinct())
    final = components(near.union(more))

    grouped = (sketches.select("doc_id", "n_shingles", "set_1", "set_2")
               .join(classes, ["set_1", "set_2", "n_shingles"])
               .join(final.withColumnRenamed("id", "class"), "class", "left")
               .select("doc_id", "n_shingles", F.coalesce("component", "class").alias("component_id")))
    alone = docs.select("doc_id").join(grouped, "doc_id", "left_anti").select(
        "doc_id", F.lit(0).cast("long").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    return grouped.union(alone).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near-duplicates among all documents."""
    return find_groups(read(spark, base_dir, "documents"))
