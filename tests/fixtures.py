"""Small hand-made inputs for the lookup tests.  People, accounts and amounts are
made up for the tests."""

from __future__ import annotations

import datetime as dt

from lookback.schemas import CUSTOMER_VERSIONS, TRX_ROWS

T0 = dt.datetime(2021, 1, 1, 12, 0, 0, tzinfo=dt.timezone.utc)

# (label, cif, account suffix, first, last, city)
PEOPLE = {
    "A": ("010", "0010", "Ada", "Stone", "Lyon"),
    "A2": ("010", "0010", "Ada", "Reed", "Lyon"),
    "B": ("020", "0020", "Ben", "Okoro", "Accra"),
    "B2": ("020", "0020", "Ben", "Diaz", "Accra"),
    "A_noname": ("010", "0010", None, None, "Lyon"),
    "B_nolast": ("020", "0020", "Ben", None, "Accra"),
}

# case -> (arrivals, expected rows as (src_name, dest_name, emitted_ms), in seq order)
# Arrivals: (event, ms); events are people labels, "T" (0010 -> 0020), "P" (0010, no
# destination) or "delete A".
JOIN_CASES = {
    "both_immediate_tie": ([("A", 10), ("B", 10), ("T", 10)], [("Ada Stone", "Ben Okoro", 10)]),
    "source_deferred": ([("B", 0), ("T", 10), ("A", 11)], [("Ada Stone", "Ben Okoro", 5010)]),
    "source_unmatched": ([("B", 0), ("T", 10)], [(None, "Ben Okoro", 5010)]),
    "no_destination": ([("A", 0), ("P", 10)], [("Ada Stone", None, 10)]),
    "destination_deferred": ([("A", 0), ("T", 10), ("B", 11)], [("Ada Stone", "Ben Okoro", 5010)]),
    "destination_unmatched": ([("A", 0), ("T", 10)], [("Ada Stone", None, 5010)]),
    "update_before": ([("A", 0), ("A2", 5), ("P", 10)], [("Ada Reed", None, 10)]),
    "update_after": ([("A", 0), ("P", 10), ("A2", 11)], [("Ada Stone", None, 10)]),
    "update_during_wait": ([("P", 10), ("A", 20), ("A2", 30)], [("Ada Reed", None, 5010)]),
    "on_deadline": ([("P", 10), ("A", 5010)], [("Ada Stone", None, 5010)]),
    "past_deadline": ([("P", 10), ("A", 5011)], [(None, None, 5010)]),
    "dest_changes_while_source_waits": ([("B", 0), ("T", 10), ("A", 20), ("B2", 30)],
                                        [("Ada Stone", "Ben Diaz", 5010)]),
    "delete_ignored": ([("A", 0), ("delete A", 5), ("P", 10)], [("Ada Stone", None, 10)]),
    "overlapping_waits": ([("P", 10), ("P", 20), ("A", 30)],
                          [("Ada Stone", None, 5010), ("Ada Stone", None, 5020)]),
    "neither_known": ([("T", 10)], [(None, None, 5010)]),
    "null_names": ([("A_noname", 0), ("B_nolast", 0), ("T", 10)], [("", "Ben", 10)]),
}


def build_case_tables(spark, cases=JOIN_CASES, base_ms=1_000_000):
    """Both feeds for all cases at once; each case gets its own account numbers
    (``<case index><suffix>``) so the cases cannot see each other."""
    trx, cust, expected = [], [], []
    seq = 0
    for index, (name, (arrivals, want)) in enumerate(sorted(cases.items())):
        prefix = f"{index:03d}"
        outs = iter(want)
        for event, ms in arrivals:
            seq += 1
            at = base_ms + ms
            if event in ("T", "P"):
                dest = None if event == "P" else prefix + "0020"
                trx.append((seq, at, prefix + "0010", dest, "TRANSFER" if dest else "PURCHASE",
                            250.0, T0))
                src_name, dest_name, emitted = next(outs)
                expected.append((seq, name, src_name, dest_name, base_ms + emitted))
            elif event.startswith("delete "):
                cif, suffix = PEOPLE[event.split()[1]][:2]
                cust.append((seq, at, "d", prefix + cif, prefix + suffix, None, None, None))
            else:
                cif, suffix, first, last, city = PEOPLE[event]
                cust.append((seq, at, "c", prefix + cif, prefix + suffix, first, last, city))
    return (spark.createDataFrame(trx, TRX_ROWS), spark.createDataFrame(cust, CUSTOMER_VERSIONS),
            expected)
