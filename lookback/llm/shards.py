"""Token ids in compressed shards: Re-Pair grammars with random access to documents.

A shard holds the ids of consecutive documents.  Frequent pairs of neighbouring symbols
are replaced by new symbols again and again; the shard stores the rules, how many ids
each symbol stands for, and the remaining symbols.  The ids of one document are found by
adding up these lengths, without expanding the rest.

Layout of a shard, little-endian: the magic ``RPS1``; four unsigned 32-bit counts
(documents, rules, symbols, first rule's symbol); then document ids (signed 64-bit), ids
per document (64-bit), the rules' left and right symbols, the rules' lengths, and the
symbols (each 32-bit, symbols 16-bit where they all fit).  Shards are kept as rows of a
Parquet table, so Spark's committer decides which attempt of a task counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from lookback.llm.storage import read, stored
from lookback.llm.tokens import default_tokenizer_path, ids_crc32, ragged, text_encoder

MAGIC = b"RPS1"
END_ID = 2
SHARD_IDS = 1 << 19
RULE_BYTES = 12


@dataclass
class Shard:
    doc_ids: np.ndarray
    lengths: np.ndarray
    base: int
    left: np.ndarray
    right: np.ndarray
    sizes: np.ndarray
    symbols: np.ndarray


def _replace_pairs(symbols: np.ndarray, live: np.ndarray, new: int, least: int, room: int) -> tuple[np.ndarray, ...]:
    """Replace pairs that occur ``least`` times by up to ``room`` symbols from ``new`` on.

    ``live`` marks where pairs begin that may be so frequent.  Replacing makes other pairs
    rarer and creates only pairs with a new symbol, so the next round need count no more than
    those and the frequent ones that are left.  Returns the symbols, the new marks, and the
    left and right parts of the pairs replaced."""
    place = np.flatnonzero(live[:-1])
    pairs = symbols[place] << 32 | symbols[place + 1]
    code, unique = pd.factorize(pairs)
    joined = np.diff(place, prepend=-2) == 1
    # In a run of one symbol, only the first, third, ... pair can be replaced.
    opens = ~joined | (np.diff(pairs, prepend=-1) != 0)
    free = (place - np.maximum.accumulate(np.where(opens, place, 0))) % 2 == 0
    count = np.bincount(code[free], minlength=len(unique))
    often = np.flatnonzero(count >= least)
    often = often[np.argsort(-count[often], kind="stable")]
    rank = np.full(len(unique), len(often))
    rank[often] = np.arange(len(often))
    # Of overlapping pairs, the more frequent one is replaced, so the first always pays.
    here = np.where(free, rank[code], len(often))
    before = np.where(joined, np.roll(here, 1), len(often))
    behind = np.where(np.roll(joined, -1), np.roll(here, -1), len(often))
    at = np.flatnonzero((here < before) & (here < behind))
    chosen = here[at]
    paid = np.flatnonzero(np.bincount(chosen, minlength=len(often)) >= least)[:room]
    rule = np.full(len(often), -1)
    rule[paid] = np.arange(len(paid))
    at, chosen = place[at[rule[chosen] >= 0]], rule[chosen[rule[chosen] >= 0]]
    out, still = symbols.copy(), np.zeros(len(symbols), bool)
    out[at] = new + chosen
    still[place[count[code] >= least]] = True
    keep = np.ones(len(symbols), bool)
    keep[at + 1] = False
    out, still = out[keep], still[keep]
    moved = at - np.arange(len(at))
    still[moved] = True
    still[np.maximum(moved - 1, 0)] = True
    made = unique[often[paid]]
    return out, still, made >> 32, made & 0xFFFFFFFF


def compress(doc_ids: np.ndarray, documents: list[np.ndarray]) -> bytes:
    """A shard with the ids of ``documents``.  Pairs are replaced until none saves more
    than its rule takes.  Where ids fit 16 bits, so do all symbols: one beyond would double
    the size of every other."""
    ids = np.concatenate([*documents, np.empty(0, np.uint32)]).astype(np.int64)
    base = int(ids.max(initial=0)) + 1
    left, right = np.empty(0, np.int64), np.empty(0, np.int64)
    symbols = ids
    short = base < 1 << 16
    least = RULE_BYTES // (2 if short else 4) + 1
    # Frequent pairs come first, as rarer ones that overlap them would break them up.
    for often in (16 * least, 4 * least, 2 * least, least):
        live = np.ones(len(symbols), bool)
        while True:
            new = base + len(left)
            symbols, live, a, b = _replace_pairs(symbols, live, new, often, (1 << 16 if short else 1 << 32) - new)
            if not len(a):
                break
            left, right = np.concatenate([left, a]), np.concatenate([right, b])
    sizes = _sizes(base, left, right)
    top = int(symbols.max(initial=0))
    head = np.array([len(documents), len(left), len(symbols), base], "<u4")
    return b"".join([MAGIC, head.tobytes(), doc_ids.astype("<i8").tobytes(),
                     np.array([len(x) for x in documents], "<u8").tobytes(),
                     left.astype("<u4").tobytes(), right.astype("<u4").tobytes(), sizes.astype("<u4").tobytes(),
                     symbols.astype("<u2" if top < 1 << 16 else "<u4").tobytes()])


def _sizes(base: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Ids that each rule stands for.  Rules refer to earlier rules only."""
    sizes: list[int] = []
    for a, b in zip(left.tolist(), right.tolist()):
        sizes.append((sizes[a - base] if a >= base else 1) + (sizes[b - base] if b >= base else 1))
    return np.array(sizes, np.int64)


def open_shard(data: bytes) -> Shard:
    if data[:4] != MAGIC:
        raise ValueError("not a token shard")
    docs, rules, symbols, base = np.frombuffer(data, "<u4", 4, 4).tolist()
    at, parts = 20, []
    for kind, n in (("<i8", docs), ("<u8", docs), ("<u4", rules), ("<u4", rules), ("<u4", rules)):
        parts.append(np.frombuffer(data, kind, n, at).astype(np.int64))
        at += n * int(kind[2])
    kind = "<u2" if len(data) - at < 4 * symbols else "<u4"
    return Shard(parts[0], parts[1], base, *parts[2:], np.frombuffer(data, kind, symbols, at).astype(np.int64))


def _expand(shard: Shard, symbols: np.ndarray) -> np.ndarray:
    """The ids that ``symbols`` stand for.  The lengths of rules tell where each part belongs,
    so a round handles only the symbols that are not ids yet."""
    def sizes(part: np.ndarray) -> np.ndarray:
        rules, out = part >= shard.base, np.ones(len(part), np.int64)
        out[rules] = shard.sizes[part[rules] - shard.base]
        return out

    ends = np.cumsum(sizes(symbols))
    out = np.empty(int(ends[-1]) if len(ends) else 0, np.int64)
    place = np.concatenate([[0], ends[:-1]]).astype(np.int64)[:len(symbols)]
    while len(symbols):
        rules = symbols >= shard.base
        out[place[~rules]] = symbols[~rules]
        place, rule = place[rules], symbols[rules] - shard.base
        left = shard.left[rule]
        place = np.concatenate([place, place + sizes(left)])
        symbols = np.concatenate([left, shard.right[rule]])
    return out


def documents(shard: Shard) -> Iterator[tuple[int, np.ndarray]]:
    """All documents of a shard with their ids."""
    ids = _expand(shard, shard.symbols)
    ends = np.cumsum(shard.lengths)
    for doc_id, end, length in zip(shard.doc_ids.tolist(), ends.tolist(), shard.lengths.tolist()):
        yield doc_id, ids[end - length:end]


def document(shard: Shard, n: int) -> np.ndarray:
    """The ids of the ``n``-th document; only symbols that touch it are expanded."""
    start = int(shard.lengths[:n].sum())
    end = start + int(shard.lengths[n])
    size = np.ones(len(shard.symbols), np.int64)
    rules = shard.symbols >= shard.base
    size[rules] = shard.sizes[shard.symbols[rules] - shard.base]
    ends = np.cumsum(size)
    first, last = np.searchsorted(ends, [start, end - 1], "right") if end > start else (0, -1)
    if last < first:
        return np.empty(0, np.int64)
    skip = start - int(ends[first] - size[first])
    return _expand(shard, shard.symbols[first:last + 1])[skip:skip + end - start]


def write_shards(docs: DataFrame, tokenizer_path: str, end_id: int = END_ID) -> DataFrame:
    """Encode every whole text (null: empty), append ``end_id``, and write the ids as
    shards by ascending ``doc_id`` to the shared folder.  Returns the stored table:
    ``task`` and ``nth`` order the shards, ``n_ids`` counts their ids."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, nth = text_encoder(tokenizer_path), TaskContext.get().partitionId(), 0
        doc_ids, texts, size = [], [], 0
        end = np.array([end_id], np.uint32)

        def shard() -> pa.RecordBatch:
            data = compress(np.array(doc_ids, np.int64), texts)
            return pa.RecordBatch.from_arrays(
                [pa.array([task], pa.int32()), pa.array([nth], pa.int64()), pa.array([size], pa.int64()),
                 pa.array([data], pa.binary())], names=["task", "nth", "n_ids", "data"])

        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1))):
                doc_ids.append(doc_id)
                texts.append(np.concatenate([ids, end]))
                size += len(texts[-1])
                if size >= SHARD_IDS:
                    yield shard()
                    doc_ids, texts, size, nth = [], [], 0, nth + 1
        if texts:
            yield shard()

    ordered = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull())
    partitions = max(1, ordered.rdd.getNumPartitions())
    ordered = ordered.repartitionByRange(partitions, "doc_id").sortWithinPartitions("doc_id")
    return stored(ordered.mapInArrow(encode, "task int, nth long, n_ids long, data binary"), "shards")


def read_shards(shards: DataFrame) -> DataFrame:
    """Decode stored shards: per document its ``start`` (ids of all documents before
    it), ``n_tokens`` and a checksum of its ids."""
    by_task = shards.groupBy("task").agg(F.sum("n_ids").alias("n"))
    earlier = W.orderBy("task").rowsBetween(W.unboundedPreceding, -1)
    ahead = by_task.select("task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("ahead"))
    within = W.partitionBy("task").orderBy("nth").rowsBetween(W.unboundedPreceding, -1)
    starts = (shards.select("task", "nth", "n_ids").join(ahead, "task")
              .select("task", "nth", (F.col("ahead") + F.coalesce(F.sum("n_ids").over(within), F.lit(0))).alias("start")))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, data in zip(batch.column(0), batch.column(1)):
                shard = open_shard(data.as_py())
                sums = [ids_crc32(ids) for _, ids in documents(shard)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shard.doc_ids), pa.array(start.as_py() + np.cumsum(shard.lengths) - shard.lengths),
                     pa.array(shard.lengths), pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return (shards.join(starts, ["task", "nth"]).select("start", "data")
            .mapInArrow(decode, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def document_shards(spark: SparkSession, base_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write all documents as token shards and report them as read back."""
    return read_shards(write_shards(read(spark, base_dir, "documents"), tokenizer_path or default_tokenizer_path()))
