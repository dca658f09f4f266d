"""Decoding rules on hand-made change messages.  Accounts, names and amounts are made
up for the test; some messages are deliberately broken."""

import datetime as dt
import json

from pyspark.sql import functions as F

from lookback import schemas
from lookback.operators import cdc

T0 = dt.datetime(2021, 1, 1, 12, 0, tzinfo=dt.timezone.utc)


def _envelope(after, op="c", drop_after=False):
    payload = {"op": op, "source": {}, "ts_ms": "", "before": {}}
    if not drop_after:
        payload["after"] = after
    return json.dumps({"schema": {}, "payload": payload}).encode()


def _row(after=None, good=None):
    return {"src_acct": "0010", "dest_acct": "0020", "trx_type": "TRANSFER", "amount": 250.0,
            "trx_timestamp": 1609502400000000, **(good or {}), **(after or {})}


# (offset, value bytes, expected status, expected typed fields or None)
CASES = [
    (0, _envelope(_row(), op="i"), "ok", {"amount": 250.0,
                                          "trx_timestamp": dt.datetime(2021, 1, 1, 12, 0)}),
    (1, _envelope(_row(), op="u"), "ok", {}),
    (2, _envelope(None, op="d"), "delete", None),
    (3, None, "tombstone", None),
    (4, _envelope(None, drop_after=True), "no_payload", None),
    (5, b"", "malformed", None),
    (6, b'{"payload": {"after": {"src_acct"', "malformed", None),
    (7, _envelope(_row({"memo": "x", "channel": 1})), "ok", {}),
    (8, _envelope(_row({"amount": "n/a"})), "bad_field", None),
    (9, _envelope(_row({"amount": "12.5"})), "ok", {"amount": 12.5}),
    (10, _envelope(_row({"trx_timestamp": 123456789012345678901234})), "ok",
     {"trx_timestamp": None}),
    (11, _envelope(_row({"trx_timestamp": "1609502400000000"})), "ok", {"trx_timestamp": None}),
    (12, _envelope({"src_acct": "0010"}), "ok", {"dest_acct": None, "amount": None}),
    (13, _envelope(_row({"trx_timestamp": 1650000000999999})), "ok",
     {"trx_timestamp": dt.datetime(2022, 4, 15, 5, 20)}),
    (14, _envelope(_row({"trx_timestamp": -1500000})), "ok",
     {"trx_timestamp": dt.datetime(1969, 12, 31, 23, 59, 59)}),
    (15, _envelope(5), "no_payload", None),
    (16, _envelope(_row()) + b" and more", "malformed", None),
    (17, _envelope(_row()) + _envelope(_row()), "malformed", None),
    (18, _envelope(_row()) + b"}", "malformed", None),
    (19, _envelope(_row({"amount": True})), "ok", {"amount": None}),
    (20, _envelope(_row({"amount": "12.5\n"})), "bad_field", None),
    (21, _envelope(_row()) + b' ,"x":1', "malformed", None),
]


def _records(spark):
    rows = [(None, value, "t", 0, off, T0, 0) for off, value, _, _ in CASES]
    rows.append(rows[0])  # a record stored twice
    return spark.createDataFrame(rows, schemas.TOPIC_RECORD)


def test_each_message_gets_its_status_and_fields(spark):
    records = _records(spark)
    status = {r.offset: r for r in cdc.triage(records, schemas.TRANSACTION_ENVELOPE).collect()}
    assert len(status) == len(CASES)
    for off, _, want, _ in CASES:
        assert status[off].status == want, off
    assert status[7].extra_fields == ["channel", "memo"]
    assert status[0].extra_fields == [] and status[2].extra_fields is None

    typed = {r.offset: r for r in cdc.decode_transactions(records, schemas.TRANSACTION_ENVELOPE)
             .select("offset", "src_acct", "dest_acct", "amount",
                     F.date_format("trx_timestamp", "yyyy-MM-dd HH:mm:ss").alias("ts"))
             .collect()}
    assert set(typed) == {off for off, _, want, _ in CASES if want == "ok"}
    for off, _, want, fields in CASES:
        if want != "ok":
            continue
        row = typed[off]
        for name, value in fields.items():
            if name == "trx_timestamp":
                got = row.ts
                assert got == (None if value is None else value.strftime("%Y-%m-%d %H:%M:%S")), off
            else:
                assert row[name] == value, (off, name)


def test_quarantine_and_decode_split_the_records(spark):
    records = _records(spark)
    rejected = {r.offset for r in cdc.quarantine(records, schemas.TRANSACTION_ENVELOPE).collect()}
    ok = {r.offset for r in cdc.decode_transactions(records, schemas.TRANSACTION_ENVELOPE).collect()}
    assert rejected == {4, 5, 6, 8, 15, 16, 17, 18, 20, 21}
    assert not rejected & ok


def test_repeated_names_in_an_object_are_malformed(spark):
    from lookback import schemas
    from lookback.operators import cdc
    value = b'{"payload":{"op":"c","after":{"src_acct":"1","src_acct":"2"}}}'
    record = spark.createDataFrame([(value,)], "value binary")
    assert cdc.parse_records(record, schemas.TRANSACTION_ENVELOPE).first().status == cdc.MALFORMED
