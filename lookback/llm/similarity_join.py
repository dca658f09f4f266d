"""Similarity join of documents on word runs, with a matrix of tokens and groups.

A document is the set of its 4-word shingles, and two are linked when their sets have a
Jaccard similarity of 0.85 or more.  Equal sets are one class.  Similar classes, those with
the same smallest hash among their more common tokens, form groups, and for every group the
union of its members' tokens is kept.  A document can only be linked with a member of a group if enough of its own tokens
are in that union, so all other groups stay closed; a group that qualifies is opened and its
members are compared exactly.

Which groups to test at all follows from the rarest tokens.  Leave out all but the rarest
15% of two linked documents' tokens, plus eight more, and they still share eight.  Tokens
are ranked by counts over all documents.

Links are wanted for the components that they form, so copies are never expanded into
pairs: each task keeps only links that join two parts, and documents look only for groups
that hold members of larger components than their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookback.llm.graph import components
from lookback.llm.storage import read, selected, stored
from lookback.llm.words import WordHasher, groups, mix, shingles, text_buffer

SHINGLE_WORDS = 4
LEAST_PERCENT = 85
# Counters for token frequencies; tokens share them by hash, which only blurs the ranking.
COUNTERS = 1 << 18
# Tokens that the rarest ones of linked documents have in common at least.
SHARED = 8
# A group has about this many members and shingles at most, a task so many of the asking
# documents' shingles.
GROUP_MEMBERS, GROUP_SHINGLES = 1024, 1 << 20


def _sets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """The set of shingle hashes of each text, sorted, with the text's place."""
    hasher = WordHasher()
    data, offsets = text_buffer(texts)
    for a, b in groups(offsets):
        words, first = hasher.words(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a])
        runs, start = shingles(words, first, SHINGLE_WORDS)
        for i in range(b - a):
            yield a + i, np.unique(runs[start[i]:start[i + 1]])


def _counter(tokens: np.ndarray) -> np.ndarray:
    return (tokens % np.uint64(COUNTERS)).astype(np.int64)


def token_frequencies(docs: DataFrame) -> np.ndarray:
    """In how many documents the tokens of each counter occur."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for _, tokens in _sets(batch.column(0)):
                np.add.at(total, _counter(tokens), 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["counter", "n"])

    counts = docs.select("text").mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(COUNTERS, np.int64)
    out[counts["counter"]] = counts["n"]
    return out


def describe(docs: DataFrame, frequencies: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_shingles``, two hashes of the whole set, the ``smallest`` of its
    more common tokens and its ``rarest`` tokens, for every row of ``docs`` that has words.  Of the rarest tokens the
    low 32 bits are kept; equal ones only add candidates."""
    shared = docs.sparkSession.sparkContext.broadcast(frequencies)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(i, tokens) for i, tokens in _sets(batch.column(1)) if len(tokens)]
            if not found:
                continue
            places, sets = zip(*found)
            # A set of n tokens shares at least 85% of them with any linked set.
            ranked = [x[np.argsort(shared.value[_counter(x)], kind="stable")] for x in sets]
            cuts = [len(x) + (-LEAST_PERCENT * len(x)) // 100 + SHARED for x in sets]
            smallest = [mix(x[n:] if n < len(x) else x).min() for x, n in zip(ranked, cuts)]
            start, values = np.cumsum([0, *map(len, sets[:-1])]), np.concatenate(sets)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(places)), pa.array([len(x) for x in sets], pa.int64()),
                 *[pa.array(np.add.reduceat(mix(values ^ np.uint64(salt)), start).view(np.int64)) for salt in (0, 0xA5A5A5A5)],
                 pa.array(np.array(smallest, np.uint64).view(np.int64)),
                 _lists([x[:n] for x, n in zip(ranked, cuts)], np.int32)], names=["doc_id", "n_shingles", "set_1", "set_2", "smallest", "rarest"])

    return docs.select("doc_id", "text").mapInArrow(
        build, "doc_id long, n_shingles long, set_1 long, set_2 long, smallest long, rarest array<int>")


def _lists(sets: list[np.ndarray], kind: type = np.int64) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, sets)]), pa.int32()),
                                    pa.array(np.concatenate(sets).view(np.int64).astype(kind)))


def token_sets(docs: DataFrame) -> DataFrame:
    """``id`` and ``tokens`` (the whole set) of every row of ``docs``."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place, tokens in _sets(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(place, 1), _lists([tokens])], names=["id", "tokens"])

    return docs.select("doc_id", "text").mapInArrow(build, "id long, tokens array<long>")


class Forest:
    """Joins ids into trees and tells which links were needed for it."""

    def __init__(self):
        self.parent: dict[int, int] = {}

    def root(self, x: int) -> int:
        while self.parent.setdefault(x, x) != x:
            self.parent[x] = x = self.parent[self.parent[x]]
        return x

    def join(self, a: int, b: int) -> bool:
        a, b = self.root(a), self.root(b)
        self.parent[a] = b
        return a != b


def open_group(members: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
    """Links between a group's ``members`` (``id``, ``tokens``) and the ``asking``
    documents (``id``, ``own``), as many as are needed to connect them."""
    links = []
    if len(members) and len(asking):
        ids, sizes = members["id"].to_numpy(), members["tokens"].map(len).to_numpy()
        tokens, owner = np.concatenate(members["tokens"].to_numpy()), np.repeat(np.arange(len(ids)), sizes)
        order = np.argsort(tokens, kind="stable")
        owner = owner[order]
        union, start = np.unique(tokens[order], return_index=True)
        stop, forest = np.append(start[1:], len(owner)), Forest()
        for i, own in zip(asking["id"].tolist(), asking["own"]):
            at = np.minimum(np.searchsorted(union, own), len(union) - 1)
            at = at[union[at] == own]
            if 100 * len(at) < LEAST_PERCENT * len(own):
                continue  # no member can share enough
            size = stop[at] - start[at]
            spots = np.arange(size.sum()) + np.repeat(start[at] - np.cumsum(size) + size, size)
            common = np.bincount(owner[spots], minlength=len(ids))
            similar = 100 * common >= LEAST_PERCENT * (len(own) + sizes - common)
            links += [(i, j) for j in ids[similar].tolist() if forest.join(i, j)]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _compare(pairs: DataFrame, placed: DataFrame, docs: DataFrame) -> DataFrame:
    """Links found by opening each group (``group``) for the documents (``id``) that
    ``pairs`` names.  Many documents for one group are dealt over several tasks."""
    pairs = stored(pairs, "group-pairs")
    parts = stored(pairs.join(placed.select("id", "n_shingles"), "id").groupBy("group").agg(
        F.ceil(F.sum("n_shingles") / GROUP_SHINGLES).alias("parts")), "group-parts")
    opened = stored(placed.select("id", "group").join(parts, "group"), "opened-groups")
    wanted = stored(pairs.select("id").union(opened.select("id")).distinct().withColumnRenamed("id", "doc_id"), "wanted-documents")
    sets = stored(token_sets(selected(docs, wanted)), "token-sets")
    asking = (pairs.join(parts, "group").withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
              .join(sets, "id").select("group", "part", "id", F.col("tokens").alias("own")))
    members = (opened.join(sets, "id")
               .select("group", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), "id", "tokens"))
    return stored(members.groupBy("group", "part").cogroup(asking.groupBy("group", "part"))
                  .applyInPandas(open_group, "a long, b long"), "links")


def _within_groups(entries: DataFrame, placed: DataFrame) -> DataFrame:
    """Documents that share enough of their rarest tokens with others of their own group."""
    rows = entries.join(placed, "id")
    several = rows.groupBy("token", "group").agg(F.count("*").alias("members")).where("members > 1")
    return _sharing(rows.join(several, ["token", "group"]))


def _sharing(matches: DataFrame) -> DataFrame:
    """The pairs ``id``, ``group`` of ``matches``, one row per common token, that have
    enough of them."""
    needed = F.least(F.lit(SHARED), F.ceil(LEAST_PERCENT * F.first("n_shingles") / 100))
    return matches.groupBy("id", "group").agg((F.count("*") >= needed).alias("enough")).where("enough").select("id", "group")


def _between_groups(entries: DataFrame, placed: DataFrame, links: DataFrame, leaders_only: bool) -> DataFrame:
    """Documents and the groups to test for them: those that share enough of the rarest
    tokens, have members of a fitting size and of a larger component.  With
    ``leaders_only``, one document stands for each component of several."""
    found = stored(components(links).withColumnRenamed("component", "label"), "labels")
    sizes = found.groupBy("label").agg(F.count("*").alias("company"))
    part_of = F.struct(F.coalesce("company", F.lit(1)).alias("company"), F.coalesce("label", "id").alias("label"))
    rows = entries.join(placed.join(found.join(sizes, "label"), "id", "left").select(
        "id", "group", "n_shingles", part_of.alias("part_of")), "id")
    rows = stored(rows, "labelled-tokens")
    matrix = rows.groupBy("token", "group").agg(F.min("n_shingles").alias("least"), F.max("n_shingles").alias("most"),
                                                F.max("part_of").alias("largest"))
    asking = rows.where((F.col("part_of.company") > 1) & (F.col("part_of.label") == F.col("id"))) if leaders_only else rows
    top = rows.groupBy("token").agg(F.max("part_of").alias("top"))
    asking = asking.join(top, "token").where(F.col("top") > F.col("part_of")).select("token", "id", "n_shingles", "part_of")
    fits = ((100 * F.col("most") >= LEAST_PERCENT * F.col("n_shingles")) & (LEAST_PERCENT * F.col("least") <= 100 * F.col("n_shingles"))
            & (F.col("largest") > F.col("part_of")))
    return _sharing(asking.join(matrix, "token").where(fits))


def join_similar(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): ``n_shingles`` and ``component_id``, the
    smallest ``doc_id`` that links of similar documents reach.

    Null texts and texts without words have no shingles and no links.  Rows that share a
    ``doc_id`` count as one document; rows without one are left out.
    """
    docs = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull())
    described = stored(describe(docs, token_frequencies(docs)), "described")
    # Of equal sets one is compared for all.
    classes = stored(described.groupBy("set_1", "set_2", "n_shingles").agg(
        F.min("doc_id").alias("id"), F.min("smallest").alias("smallest"), F.min_by("rarest", "doc_id").alias("rarest")), "classes")

    splits = classes.groupBy("smallest").agg(F.ceil(F.greatest(
        F.count("*") / GROUP_MEMBERS, F.sum("n_shingles") / GROUP_SHINGLES)).alias("splits"))
    placed = stored(classes.join(splits, "smallest").select(
        "id", "n_shingles", F.xxhash64("smallest", F.pmod(F.xxhash64("id"), "splits")).alias("group")), "placed")
    tokens = classes.select("id", F.explode("rarest").alias("token"))
    entries = stored(tokens.join(tokens.groupBy("token").agg(F.count("*").alias("n")).where("n > 1"), "token").select("token", "id"), "entries")

    links = _compare(_within_groups(entries, placed), placed, docs)
    # One member of each component first: that joins most of a large group of copies.
    for leaders_only in (True, False):
        links = links.union(_compare(_between_groups(entries, placed, links, leaders_only), placed, docs))

    grouped = (described.select("doc_id", "n_shingles", "set_1", "set_2").join(classes.drop("smallest", "rarest"), ["set_1", "set_2", "n_shingles"])
               .join(components(links), "id", "left").select("doc_id", "n_shingles", F.coalesce("component", "id").alias("component_id")))
    alone = docs.select("doc_id").join(grouped, "doc_id", "left_anti").select(
        "doc_id", F.lit(0).cast("long").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    return grouped.union(alone)


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents with the component of similar ones that each belongs to."""
    return join_similar(read(spark, base_dir, "documents"))
