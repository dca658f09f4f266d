"""The customer table that a stream keeps: a snapshot and the upserts written after it.

The stream appends each micro-batch's changed accounts to a log under ``<root>/out``, in one
folder per hour.  :func:`compact` writes the table as it stands to a snapshot, at any time and
beside the running stream.  A read merges the newest snapshot with the later upserts only, so
it costs the table and a short log, not every change since the start.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from lookback.operators.customers import latest_by_account
from lookback.streaming.waiting_lookup import pack, unpack

HOUR_MS = 3_600_000
UPSERT = ("acct_number string, cif string, first_name string, last_name string, city string, "
          "arrival_ms long, seq long")
_COLUMNS = [column.split()[0] for column in UPSERT.split(", ")]


def _latest(rows: pd.DataFrame) -> pd.DataFrame:
    """The last row of every account by (arrival, feed position); of equal ones the last given."""
    return rows.sort_values(["arrival_ms", "seq"]).drop_duplicates("acct_number", keep="last")


class LatestCustomers(StatefulProcessor):
    """The customer row that the lookups hold for each account of a group: the last usable
    change, whatever order the changes arrive in.  Each micro-batch emits the new row of
    every account whose row changed: an upsert log whose latest entry per account is the
    current table.  A group holds many accounts, so a state call is shared by many rows."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.current = handle.getValueState("current", "data binary")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        new = None
        for part in rows:
            part = part[_COLUMNS]
            new = _latest(part if new is None else pd.concat([new, part]))
        new["changed"] = True
        held = self.current.get()
        if held is not None:
            new = _latest(pd.concat([new, unpack(held[0]).assign(changed=False)]))
        changed = new["changed"]
        if changed.any():
            self.current.update((pack(new[_COLUMNS]),))
            yield new.loc[changed, _COLUMNS]

    def close(self) -> None:
        pass


def with_write_time(upserts: DataFrame) -> DataFrame:
    """Add when a row's micro-batch began; Spark keeps that time if it repeats the batch."""
    now = F.unix_millis(F.current_timestamp())
    return upserts.withColumns({"written_ms": now, "written_hour": F.floor(now / HOUR_MS)})


def newest_snapshot(spark: SparkSession, root: str) -> tuple[int, str] | None:
    """Write time up to which the newest finished snapshot of the table holds all upserts,
    and its folder."""
    try:
        finished = spark.read.parquet(f"{root}/snapshots/finished")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return tuple(finished.orderBy(F.desc("covers_ms"), "folder").first())


def upserts_after(spark: SparkSession, root: str, covers_ms: int | None) -> DataFrame:
    """Logged upserts that a snapshot up to ``covers_ms`` lacks; None gives all."""
    log = spark.read.parquet(f"{root}/out")
    if covers_ms is None:
        return log
    return log.where((F.col("written_hour") >= covers_ms // HOUR_MS) & (F.col("written_ms") > covers_ms))


def _merged(spark: SparkSession, root: str, log_until: int | None = None) -> DataFrame:
    snapshot = newest_snapshot(spark, root)
    rows = upserts_after(spark, root, snapshot and snapshot[0])
    if log_until is not None:
        rows = rows.where(F.col("written_ms") <= log_until)
    rows = rows.drop("written_ms", "written_hour")
    if snapshot:
        rows = rows.unionByName(spark.read.parquet(snapshot[1]))
    return latest_by_account(rows.withColumn("op", F.lit("u")))


def read_table(spark: SparkSession, root: str) -> DataFrame:
    """The current row of every account."""
    return _merged(spark, root)


def compact(spark: SparkSession, root: str) -> None:
    """Write a new snapshot, if the log has grown since the last.  It counts only once its
    name is in the list of finished ones, so an interrupted run changes nothing."""
    snapshot = newest_snapshot(spark, root)
    until = upserts_after(spark, root, snapshot and snapshot[0]).agg(F.max("written_ms")).first()[0]
    if until is None:
        return
    folder = f"{root}/snapshots/{uuid.uuid4().hex}"
    _merged(spark, root, until).write.parquet(folder)
    spark.createDataFrame([(until, folder)], "covers_ms long, folder string").coalesce(1).write.mode(
        "append").parquet(f"{root}/snapshots/finished")
