"""Lookup join of transactions against a changing customer table, with a wait.

Semantics (batch and replay streaming alike).  Customer *versions* are change-log
rows that are not deletes and have an account number.  All rows are ordered by
arrival time, customers before transactions on a tie, then by feed position.
``v(k, t)`` is the last version of account ``k`` that arrived at or before ``t``.
A transaction arriving at ``a`` has the deadline ``d = a + grace_ms``.

* Sender lookup, starting at ``a``: no key -> nothing, leaves at ``a``;
  ``v(src, a)`` exists -> *immediate*, leaves at ``a``; else ``v(src, d)`` exists ->
  *deferred* (the version current at the deadline, not the first to arrive), leaves
  at ``d``; else *unmatched*, leaves at ``d`` with null customer fields.
* Receiver lookup, starting at ``L``, the time the row left the sender lookup, and
  sharing the same deadline: ``v(dest, L)`` -> immediate; else ``v(dest, d)`` ->
  deferred; else unmatched.  Rows without a receiver pass straight through.

Because ``L`` is either ``a`` or ``d``, every answer is one of four as-of lookups:
``v(src, a)``, ``v(src, d)``, ``v(dest, a)``, ``v(dest, d)``.  One probe per side finds both
of its answers, so the transactions are exploded into up to two narrow probes, resolved
together by one bucketed as-of pass (:mod:`lookback.operators.asof`), folded back per
transaction by a hash-partitioned aggregate on the transaction id, and joined to
the transaction columns once.  One row comes out per transaction, repeats included.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lookback.functions.columns import full_name
from lookback.operators.asof import DEFAULT_BUCKET_MS, LONG_MAX, asof_last
from lookback.operators.busy_keys import busy_keys, left_join

DEFAULT_GRACE_MS = 5_000

NO_KEY, IMMEDIATE, DEFERRED, UNMATCHED = "no_key", "immediate", "deferred", "unmatched"

_SIDE_SRC, _SIDE_DEST = 0, 1


def lookup_versions(customers: DataFrame, order: Sequence[str] = ("seq",), extra: Sequence[str] = ()) -> DataFrame:
    """Customer versions the lookups may use, as as-of rows.

    Drops deletes and rows without an account number, and packs what a match hands
    out (``cif``, the trimmed full name, the version's time and feed position, and the
    columns ``extra``) into the struct ``_v``.
    """
    order = list(order)
    o1 = F.col(order[0]).cast("long")
    o2 = F.col(order[1]).cast("long") if len(order) > 1 else F.lit(0).cast("long")
    return (customers
            .where((F.col("op") != "d") & F.col("acct_number").isNotNull())
            .select(F.col("acct_number").alias("_k"),
                    F.col("arrival_ms").cast("long").alias("_t"),
                    o1.alias("_o1"), o2.alias("_o2"),
                    F.struct(F.col("cif"),
                             full_name("first_name", "last_name").alias("name"),
                             F.col("arrival_ms").cast("long").alias("version_ms"),
                             o1.alias("version_o1"), o2.alias("version_o2"), *extra).alias("_v")))


def resolve_lookups(transactions: DataFrame, customers: DataFrame, *,
                    grace_ms: int = DEFAULT_GRACE_MS,
                    id_cols: Sequence[str] = ("seq",),
                    version_order: Sequence[str] = ("seq",),
                    version_extra: Sequence[str] = (),
                    bucket_ms: int = DEFAULT_BUCKET_MS,
                    busy: Sequence[str] | None = None) -> DataFrame:
    """Both lookups for every transaction.

    ``transactions`` needs ``id_cols`` (unique per row), ``arrival_ms``, ``src_acct``
    and ``dest_acct``; other columns are carried.  ``customers`` is a change log with
    ``arrival_ms``, ``op``, ``cif``, ``acct_number``, ``first_name``, ``last_name`` and
    the ``version_order`` tie-breaker columns.

    Adds ``deadline_ms``, ``src_match``, ``src_leave_ms``, ``src_version``,
    ``dest_match``, ``emitted_ms`` and ``dest_version``.  A version struct holds
    ``cif``, ``name``, ``version_ms``, ``version_o1``, ``version_o2`` and the columns
    ``version_extra`` of ``customers``; it is null when the lookup found nothing.

    ``busy`` may name the accounts with many transactions, so that the others are looked up
    with less shuffling (see :func:`asof_last`).
    """
    if grace_ms < 0:
        raise ValueError("grace_ms must be >= 0")
    ids = list(id_cols)
    versions = lookup_versions(customers, version_order, version_extra)

    probe_array = F.array(*[F.struct(F.lit(side).alias("side"), F.col(acct).alias("_k"))
                            for side, acct in ((_SIDE_SRC, "src_acct"), (_SIDE_DEST, "dest_acct"))])
    probes = (transactions
              .select(*ids, F.col("arrival_ms").cast("long").alias("_t"), F.explode(probe_array).alias("_p"))
              .select(*ids, "_t", "_p.*")
              .where(F.col("_k").isNotNull())
              .withColumn("_o1", F.lit(LONG_MAX))
              .withColumn("_o2", F.lit(LONG_MAX)))

    found = asof_last(probes, versions, key="_k", value="_v", bucket_ms=bucket_ms, busy=busy, within_ms=grace_ms)

    def pick(side: int, version: str) -> Column:
        return F.max(F.when(F.col("side") == side, F.col(version)))

    sides = {"src": _SIDE_SRC, "dest": _SIDE_DEST}
    folded = found.groupBy(*ids).agg(
        *[pick(side, "_v").alias(f"_{name}_a") for name, side in sides.items()],
        *([pick(side, "later").alias(f"_{name}_later") for name, side in sides.items()] if grace_ms > 0 else []))
    folded = folded.select(*ids, "_src_a", "_dest_a", *[
        (F.coalesce(f"_{name}_later", f"_{name}_a") if grace_ms > 0 else F.col(f"_{name}_a")).alias(f"_{name}_d")
        for name in sides])

    joined = transactions.join(folded, on=ids, how="left")
    return classify(joined, grace_ms)


def lookup_outcomes(transactions: DataFrame, customers: DataFrame, *,
                    grace_ms: int = DEFAULT_GRACE_MS, id_cols: Sequence[str] = ("seq",)) -> DataFrame:
    """The outcomes and times of :func:`resolve_lookups` without the versions found.

    Whether a lookup finds anything by a given time depends only on when the account's
    first version arrived, so one aggregate per account and a join for each side answer
    it.  ``src_version`` and ``dest_version`` hold that arrival time.
    """
    first = lookup_versions(customers).groupBy("_k").agg(F.min("_t").alias("_first"))
    a = F.col("arrival_ms").cast("long")
    busy = busy_keys(transactions, ["src_acct", "dest_acct"])
    joined = transactions
    for side in ("src", "dest"):
        known, acct = F.col(f"_{side}_first"), f"{side}_acct"
        joined = (left_join(joined, first.select(F.col("_k").alias(acct), F.col("_first").alias(f"_{side}_first")),
                            acct, busy[acct], id_cols)
                  .withColumns({f"_{side}_a": F.when(known <= a, known),
                                f"_{side}_d": F.when(known <= a + F.lit(grace_ms), known)}))
    return classify(joined, grace_ms).drop("_src_first", "_dest_first")


def classify(df: DataFrame, grace_ms: int) -> DataFrame:
    """Turn the four as-of answers into the two lookups' outcomes and times."""
    a = F.col("arrival_ms").cast("long")
    d = a + F.lit(grace_ms)
    src_a, src_d, dest_a, dest_d = (F.col(c) for c in ("_src_a", "_src_d", "_dest_a", "_dest_d"))

    src_match = (F.when(F.col("src_acct").isNull(), F.lit(NO_KEY))
                 .when(src_a.isNotNull(), F.lit(IMMEDIATE))
                 .when(src_d.isNotNull(), F.lit(DEFERRED))
                 .otherwise(F.lit(UNMATCHED)))
    out = (df.withColumn("deadline_ms", d)
           .withColumn("src_match", src_match)
           .withColumn("_on_time", F.col("src_match").isin(NO_KEY, IMMEDIATE)))
    on_time = F.col("_on_time")
    leave = F.when(on_time, a).otherwise(d)
    # At L = a the receiver may still wait; at L = d the deadline has come.
    dest_now = F.when(on_time, dest_a).otherwise(dest_d)
    dest_match = (F.when(F.col("dest_acct").isNull(), F.lit(NO_KEY))
                  .when(dest_now.isNotNull(), F.lit(IMMEDIATE))
                  .when(on_time & dest_d.isNotNull(), F.lit(DEFERRED))
                  .otherwise(F.lit(UNMATCHED)))
    out = (out.withColumn("src_version", F.when(F.col("src_match") == IMMEDIATE, src_a)
                          .when(F.col("src_match") == DEFERRED, src_d))
           .withColumn("src_leave_ms", leave)
           .withColumn("dest_match", dest_match))
    out = (out.withColumn("dest_version", F.when(F.col("dest_match") == IMMEDIATE, dest_now)
                          .when(F.col("dest_match") == DEFERRED, dest_d))
           .withColumn("emitted_ms", F.when(F.col("dest_match").isin(NO_KEY, IMMEDIATE),
                                            F.col("src_leave_ms")).otherwise(d)))
    return out.drop("_src_a", "_src_d", "_dest_a", "_dest_d", "_on_time")


def enrich(transactions: DataFrame, customers: DataFrame, *,
           grace_ms: int = DEFAULT_GRACE_MS, id_cols: Sequence[str] = ("seq",),
           version_order: Sequence[str] = ("seq",),
           bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """The enriched transaction table: the transaction's own columns plus the
    sender's ``cif`` and name and the receiver's name, one row per transaction."""
    resolved = resolve_lookups(transactions, customers, grace_ms=grace_ms, id_cols=id_cols,
                               version_order=version_order, bucket_ms=bucket_ms)
    return resolved.select(
        *id_cols, "src_acct", "dest_acct", "trx_type", "amount",
        F.col("src_version.cif").alias("cif"),
        F.col("src_version.name").alias("src_name"),
        F.col("dest_version.name").alias("dest_name"),
        "trx_timestamp")


def side_lookups(resolved: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """One row per transaction and side (``src``/``dest``) of a resolved table:
    ``side``, ``acct``, ``outcome``, ``start_ms`` (the lookup start), ``leave_ms``,
    ``version`` and the ``extra`` columns.  A single pass: the two sides are an
    inline of a two-element array, not a union that would plan the lookups twice."""
    src = F.struct(F.lit("src").alias("side"), F.col("src_acct").alias("acct"),
                   F.col("src_match").alias("outcome"),
                   F.col("arrival_ms").cast("long").alias("start_ms"),
                   F.col("src_leave_ms").alias("leave_ms"),
                   F.col("src_version").alias("version"))
    dest = F.struct(F.lit("dest").alias("side"), F.col("dest_acct").alias("acct"),
                    F.col("dest_match").alias("outcome"),
                    F.col("src_leave_ms").alias("start_ms"),
                    F.col("emitted_ms").alias("leave_ms"),
                    F.col("dest_version").alias("version"))
    return (resolved.select(*extra, F.explode(F.array(src, dest)).alias("_s"))
            .select(*extra, "_s.*"))
