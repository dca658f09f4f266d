"""As-of lookup: for each probe, the last version of its key at or before the probe's
position.

Spark has no as-of join, and the two obvious forms do not scale:

* a range join on ``key`` with ``version_time <= probe_time`` emits every
  (probe, version) pair of a key before filtering;
* a window partitioned by ``key`` over probes and versions puts all rows of a busy
  key into one task.

This operator partitions by ``(key, time bucket)`` instead.  Inside a bucket a
running ``last(ignorenulls)`` over probes and versions sorted by position gives the
answer; a probe whose bucket holds no earlier version takes the last version of an
earlier bucket, which a small "carry-in" stage computes per active
``(key, bucket)``.  Every stage is linear in its input, no pairs are formed, and the
largest group one task sees is one key's traffic in one bucket.

Positions are ``(_t, _o1, _o2)`` (time, then two tie breakers, all BIGINT).  A
version whose position equals a probe's sorts before it, so "at or before" is
inclusive; give probes ``_o1 = LONG_MIN`` to make it strict, or ``LONG_MAX`` to let
every version of the same millisecond count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lookback.functions.columns import floor_div

LONG_MIN = -(2 ** 63)
LONG_MAX = 2 ** 63 - 1

# Ten minutes: a hot key's per-task window is capped at ten minutes of its traffic,
# while the carry-in stage holds at most 144 rows per key and day.
DEFAULT_BUCKET_MS = 600_000
# Keys known not to be busy are cut into 30 days: most have few rows in ten minutes, and each
# bucket needs a carried version of its own.
QUIET_BUCKET_MS = 30 * 86_400_000

_POS = ["_t", "_o1", "_o2"]


def asof_last(probes: DataFrame, versions: DataFrame, *, key: str, value: str,
              bucket_ms: int = DEFAULT_BUCKET_MS, busy: Sequence[str] | None = None,
              within_ms: int = 0, lag_ms: int | None = None) -> DataFrame:
    """Attach to every probe the ``value`` of the last version at or before it.

    ``probes`` has ``key``, ``_t``, ``_o1``, ``_o2`` and any other columns, which are
    carried through.  ``versions`` has ``key``, ``_t``, ``_o1``, ``_o2`` and ``value``
    (usually a struct).  The result has the probe columns plus ``value``, null when
    no version precedes the probe.  Rows with a null key never match.

    ``busy`` may name the keys that hold many of the rows.  Then only those are cut into
    buckets of ``bucket_ms``, and all others into much wider ones, which shuffles less.  The
    result does not depend on it.

    With ``within_ms``, the column ``later`` holds the last version up to that long after the
    probe, if it is another one than ``value``.

    ``lag_ms``, whole buckets long, says that the probes are the versions' own rows, each that
    much earlier.  Their buckets then follow from those of the versions, so the probes are read
    once less.
    """
    if lag_ms is not None and (lag_ms % bucket_ms or busy is not None):
        raise ValueError("lag_ms must be whole buckets of one width")

    def bucket(t: Column) -> Column:
        narrow = floor_div(t, bucket_ms)
        if busy is None:
            return narrow
        return F.when(F.col(key).isin(list(busy)), narrow).otherwise(floor_div(t, max(bucket_ms, QUIET_BUCKET_MS)))

    value_type = versions.schema[value].dataType
    probe_cols = [c for c in probes.columns if c not in (value, "_b", "_tag")]

    t = F.col("_t")
    p = probes.withColumn("_b", bucket(t)).withColumn("_tag", F.lit(2))
    v = (versions.select(key, *_POS, value)
         .where(F.col(key).isNotNull())
         .withColumn("_b", bucket(t))
         .withColumn("_tag", F.lit(1)))

    # Last version of every (key, bucket); partial aggregation keeps this small.
    bucket_last = (v.groupBy(key, "_b")
                   .agg(F.max_by(F.col(value), F.struct(*_POS)).alias(value))
                   .withColumn("_ctag", F.lit(1)))
    if lag_ms is None:
        # Buckets that hold probes and may need a version from an earlier bucket.
        active = (p.where(F.col(key).isNotNull()).select(key, "_b").distinct()
                  .withColumn(value, F.lit(None).cast(value_type))
                  .withColumn("_ctag", F.lit(0)))
        # Per key, at most one row per bucket: the running last of earlier buckets.  An
        # active bucket sorts before the same bucket's own versions, so the carry
        # excludes them.
        carry_w = (Window.partitionBy(key).orderBy("_b", "_ctag")
                   .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        carry = (active.unionByName(bucket_last)
                 .withColumn("_carry", F.last(value, ignorenulls=True).over(carry_w))
                 .where(F.col("_ctag") == 0))
    else:
        # A bucket's own rows probe as many buckets back, and need the last before that one.
        back = lag_ms // bucket_ms
        carry_w = Window.partitionBy(key).orderBy("_b").rangeBetween(Window.unboundedPreceding, -back - 1)
        carry = (bucket_last.withColumn("_carry", F.last(value, ignorenulls=True).over(carry_w))
                 .withColumn("_b", F.col("_b") - back))
    carry = (carry.where(F.col("_carry").isNotNull())
             .select(key, "_b",
                     F.lit(LONG_MIN).alias("_t"), F.lit(LONG_MIN).alias("_o1"),
                     F.lit(LONG_MIN).alias("_o2"),
                     F.col("_carry").alias(value), F.lit(0).alias("_tag")))

    if within_ms:  # the last probes of a bucket also look at the first versions of the next
        v = v.withColumn("_b", F.explode(F.sequence(bucket(t - within_ms), bucket(t))))
    rows = (p.unionByName(v, allowMissingColumns=True)
            .unionByName(carry, allowMissingColumns=True))
    w = (Window.partitionBy(key, "_b").orderBy(*_POS, "_tag")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = rows.withColumn("_found", F.last(value, ignorenulls=True).over(w))
    later = []
    if within_ms:
        in_time = Window.partitionBy(key, "_b").orderBy("_t").rangeBetween(Window.unboundedPreceding, within_ms)
        last = F.max_by(value, F.when(F.col(value).isNotNull(), F.struct(*_POS))).over(in_time)
        found = found.withColumn("_last", last)
        later = [F.when(~F.col("_last").eqNullSafe(F.col("_found")), F.col("_last")).alias("later")]
    return found.where(F.col("_tag") == 2).select(*probe_cols, F.col("_found").alias(value), *later)


def next_in_key(rows: DataFrame, *, key: str, time: str, order: str, carry: list[str],
                bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """For every row, the ``carry`` columns of the next row of the same key in
    ``(time, order)`` order, as a struct column ``next`` (null for the last row).

    This is :func:`asof_last` on negated positions: the next row is the last row
    before this one when time runs backwards.  The row itself is excluded because its
    probe sorts before its own version (``_o2``).  ``order`` must be unique per key.
    """
    neg_t = (-F.col(time).cast("long")).alias("_t")
    neg_o = (-F.col(order).cast("long")).alias("_o1")
    probes = rows.select("*", F.col(key).alias("_k"), neg_t, neg_o,
                         F.lit(LONG_MIN).alias("_o2"))
    versions = rows.where(F.col(key).isNotNull()).select(
        F.col(key).alias("_k"), neg_t, neg_o, F.lit(0).cast("long").alias("_o2"),
        F.struct(*carry).alias("next"))
    return (asof_last(probes, versions, key="_k", value="next", bucket_ms=bucket_ms)
            .drop("_k", "_t", "_o1", "_o2"))
