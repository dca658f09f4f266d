"""The table without a key after a change log, against a list worked through in order."""

import json
import os
import random
from collections import Counter

from lookback import schemas
from lookback.operators.table_mirror import current_rows
from lookback.plans import topic_jobs
from lookback.sources.tables import transaction_records

FIELDS = ["src_acct", "dest_acct", "trx_type", "amount", "trx_timestamp"]


def _apply(changes):
    """Rows left after ``changes`` (lsn, op, old row, row)."""
    table = Counter()
    for _, op, old, new in sorted(changes, key=lambda c: (c[0], "rcud".index(c[1]) if c[1] in "ud" else 0)):
        if op in "ud" and old is not None and table[old] > 0:
            table[old] -= 1
        if op in "rcu" and new is not None:
            table[new] += 1
    return +table


def test_random_changes_in_small_log_parts(spark):
    pick = random.Random(5)
    rows = [("a", 1.0), ("a", None), (None, 1.0)]
    changes = []
    for lsn in range(400):
        op = pick.choice("cudd")
        changes.append((lsn // 2 * 7 if op == "c" else lsn * 7 + 1, op, pick.choice([*rows, None]) if op != "c" else None,
                        pick.choice([*rows, None]) if op != "d" else None))
    row = "struct<acct: string, amount: double>"
    df = spark.createDataFrame(changes, f"lsn long, op string, old_row {row}, row {row}")
    for part in (1, 50, 10_000):
        got = {(r.acct, r.amount): r.copies for r in current_rows(df, log_part=part).collect()}
        assert got == _apply(changes)


def _decoded(image):
    """The five fields of a row image, or None where it gives no row."""
    if not isinstance(image, dict):
        return None
    amount, micros = image.get("amount"), image.get("trx_timestamp")
    if isinstance(amount, str):
        try:
            amount = float(amount) if "," not in amount and amount.strip() == amount else None
        except ValueError:
            amount = None
        if amount is None:
            return None
    whole = isinstance(micros, int) and abs(micros) < 2**63
    return (*(image.get(f) for f in FIELDS[:3]), None if amount is None else float(amount),
            micros // 1_000_000 if whole else None)


def test_mirror_equals_log_worked_through_in_order(spark, data_root):
    for folder in ("sf0.001", "odd"):
        base = os.path.join(data_root, folder)
        changes = {}
        for record in transaction_records(spark, base).select("value").collect():
            try:
                payload = json.loads(bytes(record.value).decode())["payload"]
            except (TypeError, ValueError, KeyError):
                continue
            op, after = payload.get("op"), payload.get("after", "missing")
            if op in ("r", "c", "u", "d") and (after is None or _decoded(after) is not None):
                lsn = payload["source"]["lsn"]
                changes[op, lsn] = (lsn, op, _decoded(payload.get("before")), _decoded(after))
        got = {(r.src_acct, r.dest_acct, r.trx_type, r.amount, r.seconds): r.copies for r in
               topic_jobs.transaction_table_mirror(spark, base)
               .selectExpr("*", "unix_seconds(trx_timestamp) seconds").collect()}
        assert got == _apply(changes.values())


def test_only_a_corrected_schema_recovers_quarantined_records(spark, data_root):
    base = os.path.join(data_root, "odd")
    old = topic_jobs.quarantine_replay(spark, base, envelope=schemas.TRANSACTION_ENVELOPE)
    assert old.where("recovered").count() == 0
