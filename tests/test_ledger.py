"""Account-history jobs against DuckDB SQL or a plain Python version."""

import json
import os
import random

import pytest
from lookback.operators import trail
from lookback.session import work_dir


def _holders(records):
    """Current customers by account, worked through change by change."""
    changes = []
    for r in {(r.partition, r.offset): r for r in records}.values():
        try:
            payload = json.loads(bytes(r.value).decode())["payload"]
            op, lsn = payload["op"], payload["source"]["lsn"]
            image = payload["before" if op == "d" else "after"]
            if op in ("r", "c", "u", "d") and type(lsn) is int and isinstance(image.get("cif"), str):
                changes.append(((lsn, r.partition, r.offset), op, image))
        except (TypeError, ValueError, KeyError, AttributeError):
            continue
    current = {}
    for at, op, image in sorted(changes, key=lambda c: c[0]):
        current[image["cif"]] = None if op == "d" else (at, image)
    holders = {}
    for cif, (_, image) in sorted(((c, x) for c, x in current.items() if x), key=lambda c: c[1][0]):
        name = f"{image.get('first_name') or ''} {image.get('last_name') or ''}"
        holders[image.get("acct_number")] = (cif, name.strip("".join(map(chr, range(33)))))
    holders.pop(None, None)
    return holders


def _customer_record(offset, op, cif, acct, name, lsn):
    """A change record of a made-up customer."""
    image = {"cif": cif, "acct_number": acct, "first_name": name, "last_name": None, "city": None}
    payload = {"op": op, "before": image if op == "d" else None, "after": None if op == "d" else image, "source": {"lsn": lsn}}
    return (None, bytearray(json.dumps({"payload": payload}).encode()), "customers", 0, offset, None, 0)


@pytest.mark.parametrize("hold_ms", [1, 7, 50])
def test_trail_equals_a_search_transfer_by_transfer(spark, hold_ms):
    """Made-up transfers at times around zero, many of them equal or exactly ``hold_ms`` apart."""
    draw = random.Random(hold_ms)
    rows = [(i, draw.choice("abcdefgh"), draw.choice("abcdefgh"), draw.randrange(-60, 60)) for i in range(150)]
    steps = {seq: 1 for seq, sender, _, _ in rows if sender == "a"}
    step, grown = 1, True
    while grown:
        last = [r for r in rows if steps.get(r[0]) == step]
        grown = {seq for seq, sender, _, at in rows if seq not in steps
                 and any(r[2] == sender and 0 < at - r[3] <= hold_ms for r in last)}
        step += 1
        steps.update(dict.fromkeys(grown, step))
    transfers = spark.createDataFrame(rows, "seq long, src_acct string, dest_acct string, ms long").selectExpr(
        "seq", "src_acct", "dest_acct", "timestamp_millis(ms) AS trx_timestamp")
    found = trail.follow(transfers, "a", hold_ms, work_dir(spark, "test-trail")).collect()
    assert len(found) == len(steps) and dict(map(tuple, found)) == steps
    assert trail.follow(transfers, "nobody", hold_ms, work_dir(spark, "test-trail")).count() == 0


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()
