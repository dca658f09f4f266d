"""Packing token sequences: linear grouping, few-size configurations, then best fit.

Long items are sorted by length and cut into groups of equal size, each rounded up to
its longest item, so that few sizes remain.  For these, configurations (sizes that fill
one sequence together) are chosen and repeated as often as the counts allow.  The actual
items then take the rounded places, and the short items go wherever they leave the least
room.

All planning reads only the number of items of each length, a table no longer than a
sequence.  The plan is a list of ranges: items r, r+1, ... of one length go to sequences
s, s+1, ... at one offset.  Every item knows its rank among those of its length, so it
finds its place alone, and no task or driver ever sees all items.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lookback.llm.storage import read, stored
from lookback.llm.tokens import default_tokenizer_path, text_encoder

CAPACITY = 2048
# Items up to this part of a sequence are short.
SHORT_PART = 8
SIZE_GROUPS = 256

PIECES = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("piece", T.IntegerType()),
    T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
    T.StructField("ids", T.BinaryType()), T.StructField("task", T.IntegerType()),
    T.StructField("nth", T.LongType())])


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """Token ids of each whole text followed by ``end_id``, cut where they exceed
    ``capacity``; only the first piece of a document may then be shorter.  ``ids`` are
    little-endian unsigned 32-bit integers.  Null texts are empty.  ``nth`` counts the
    pieces of one length within their ``task``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, seen = text_encoder(tokenizer_path), np.zeros(capacity + 1, np.int64)
        task = TaskContext.get().partitionId()
        end = np.array([end_id], np.uint32)
        for batch in batches:
            rows: list[tuple] = []
            size = 0
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1))):
                ids = np.concatenate([ids, end])
                cut = len(ids) % capacity or capacity
                for piece, start in enumerate([0, *range(cut, len(ids), capacity)]):
                    part = ids[start:cut if piece == 0 else start + capacity]
                    rows.append((doc_id, piece, start, len(part), part.astype("<u4").tobytes(), task, seen[len(part)]))
                    seen[len(part)] += 1
                    size += len(part)
                if size > 1 << 20:
                    yield _batch(rows)
                    rows, size = [], 0
            yield _batch(rows)

    return docs.select("doc_id", "text").mapInArrow(encode, PIECES)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]
    columns = list(zip(*rows)) or [()] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types)], names=PIECES.names)


class _Plan:
    """Ranges of items of one length and the sequences and offset that they go to."""

    def __init__(self, capacity: int):
        self.capacity, self.sequences = capacity, 0
        self.ranges: list[tuple[int, int, int, int]] = []  # length, first rank, first sequence, offset
        self.room: dict[int, list[tuple[int, int]]] = {}  # free room -> (first sequence, count)

    def place(self, length: int, rank: int, sequence: int, offset: int) -> None:
        self.ranges.append((length, rank, sequence, offset))

    def leave(self, room: int, sequence: int, count: int) -> None:
        if room > 0:
            self.room.setdefault(room, []).append((sequence, count))


def _fullest(capacity: int, sizes: list[int], counts: list[int]) -> list[int]:
    """The sizes, as indices, whose sum comes closest to ``capacity``."""
    reach, steps, inside = 1, [], (1 << (capacity + 1)) - 1
    for i, (size, count) in enumerate(zip(sizes, counts)):
        for _ in range(min(count, capacity // size)):
            new = (reach | reach << size) & inside
            if new == reach:
                break
            steps.append((i, reach))
            reach = new
            if reach >> capacity:
                break
        if reach >> capacity:
            break
    total, chosen = reach.bit_length() - 1, []
    for i, before in reversed(steps):
        if not before >> total & 1:
            chosen.append(i)
            total -= sizes[i]
    return chosen


def _pack_long(plan: _Plan, counts: np.ndarray, shortest: int) -> None:
    lengths = np.arange(plan.capacity - 1, shortest - 1, -1)
    n = counts[lengths]
    ends = np.cumsum(n)
    if not len(ends) or not ends[-1]:
        return
    cuts = np.unique(np.linspace(0, ends[-1], min(SIZE_GROUPS, int(ends[-1])) + 1).astype(np.int64))
    used, left = cuts[:-1].tolist(), np.diff(cuts).tolist()
    sizes = lengths[np.searchsorted(ends, cuts[:-1], "right")].tolist()
    while any(left):
        head = next(i for i, x in enumerate(left) if x)
        left[head] -= 1
        chosen = [head, *_fullest(plan.capacity - sizes[head], sizes, left)]
        left[head] += 1
        times = {i: chosen.count(i) for i in chosen}
        repeat = min(left[i] // k for i, k in times.items())
        takes = []
        for i in chosen:
            takes.append(used[i])
            used[i] += repeat
            left[i] -= repeat
        _substitute(plan, takes, repeat, lengths, ends)


def _substitute(plan: _Plan, takes: list[int], repeat: int, lengths: np.ndarray, ends: np.ndarray) -> None:
    """Put the actual items into ``repeat`` copies of a configuration.  Its k-th place
    takes items takes[k], takes[k] + 1, ... of the list by falling length; wherever one
    of them changes its length, a new range begins."""
    starts = np.concatenate([[0], ends[:-1]])
    breaks = {0, repeat}
    for first in takes:
        inside = ends[np.searchsorted(ends, first, "right"):np.searchsorted(ends, first + repeat, "left")]
        breaks.update((inside - first).tolist())
    edges = sorted(breaks)
    for a, b in zip(edges, edges[1:]):
        offset = 0
        for first in takes:
            k = int(np.searchsorted(ends, first + a, "right"))
            plan.place(int(lengths[k]), int(first + a - starts[k]), plan.sequences + a, offset)
            offset += int(lengths[k])
        plan.leave(plan.capacity - offset, plan.sequences + a, b - a)
    plan.sequences += repeat


def _pack_short(plan: _Plan, counts: np.ndarray, longest: int) -> None:
    heap = sorted(plan.room)
    for length in range(longest, 0, -1):
        rank, left = 0, int(counts[length])
        waiting = []
        while left and heap:
            room = heap[0]
            if room < length or not plan.room.get(room):
                heapq.heappop(heap)
                if room < length and plan.room.get(room):
                    waiting.append(room)
                continue
            sequence, count = plan.room[room].pop()
            take = min(left, count)
            plan.place(length, rank, sequence, plan.capacity - room)
            rank, left = rank + take, left - take
            plan.leave(room, sequence + take, count - take) if take < count else None
            if room > length:
                plan.leave(room - length, sequence, take)
                heapq.heappush(heap, room - length)
        while left:
            each = plan.capacity // length
            take = max(1, left // each)
            for k in range(min(each, left)):
                plan.place(length, rank, plan.sequences, k * length)
                rank, left = rank + take, left - take
            room = plan.capacity - (k + 1) * length
            plan.leave(room, plan.sequences, take)
            heapq.heappush(heap, room)
            plan.sequences += take
        for room in waiting:
            heapq.heappush(heap, room)


def plan_packing(counts: np.ndarray, capacity: int = CAPACITY) -> np.ndarray:
    """Ranges (length, first rank, first sequence, offset), sorted, for ``counts[l]``
    items of each length l up to ``capacity``."""
    plan = _Plan(capacity)
    if counts[capacity]:
        plan.place(capacity, 0, 0, 0)
        plan.sequences = int(counts[capacity])
    longest_short = capacity // SHORT_PART
    _pack_long(plan, counts, longest_short + 1)
    _pack_short(plan, counts, longest_short)
    return np.array(sorted(plan.ranges), np.int64).reshape(-1, 4)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored ``pieces`` (``length``, ``task``,
    ``nth``; as :func:`token_pieces` makes them).  Items longer than ``capacity`` are an
    error."""
    spark = pieces.sparkSession
    by_task = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    before = F.sum("n").over(W.partitionBy("length").orderBy("task").rowsBetween(W.unboundedPreceding, -1))
    ahead = by_task.select("task", "length", F.coalesce(before, F.lit(0)).alias("ahead"))
    counts = np.zeros(capacity + 1, np.int64)
    for row in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row["length"]] = row["n"]
    plan = spark.sparkContext.broadcast(plan_packing(counts, capacity))

    @F.pandas_udf("sequence_id long, offset long")
    def locate(length, rank):
        import pandas as pd
        ranges = plan.value
        # The last range of this length that begins at or before the rank.
        keys = ranges[:, 0] * (1 << 42) + ranges[:, 1]
        found = ranges[np.searchsorted(keys, length.to_numpy() * (1 << 42) + rank.to_numpy(), "right") - 1]
        return pd.DataFrame({"sequence_id": found[:, 2] + rank.to_numpy() - found[:, 1], "offset": found[:, 3]})

    ranked = pieces.join(ahead, ["task", "length"])
    return (ranked.withColumn("_at", locate(F.col("length"), F.col("ahead") + F.col("nth")))
            .withColumns({"sequence_id": F.col("_at.sequence_id"), "offset": F.col("_at.offset")})
            .drop("_at", "ahead", "task", "nth"))


def packed_documents(spark: SparkSession, base_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Every document's token pieces with their place in the packed sequences and a
    checksum of their ids."""
    return pack_texts(read(spark, base_dir, "documents"), tokenizer_path)


def pack_texts(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Pieces of the texts of ``docs`` (``doc_id``, ``text``) packed into sequences,
    with a checksum of the ids in place of the ids themselves."""
    pieces = stored(token_pieces(docs, tokenizer_path or default_tokenizer_path()), "pieces")
    digests = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(digests).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
