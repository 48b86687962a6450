"""Loads as they were at a given time, against plain loops over small tables with many ties."""

import datetime as dt
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from ledgerline.operators import workload
from ledgerline.operators.as_of import as_of
from ledgerline.operators.assignment import Rules

LOG = "entry_id bigint, crm_deal_id string, ts timestamp_ntz, manager_id bigint, orgs_in_deal bigint, start_date date, end_date date, unapplied_filters array<string>"


def test_as_of_join(spark):
    day = lambda n: dt.date(2026, 12, n)
    history = spark.createDataFrame([("a", day(2), 1), ("a", day(4), None), ("a", day(6), 3), ("b", day(3), 9)], "k string, since date, v int")
    rows = spark.createDataFrame([(k, day(n), n) for k in "abc" for n in range(1, 8)] + [("a", day(2), 2)], "k string, at date, n int")
    for before in (False, True):
        found = as_of(rows, history, ["k"], "at", "since", F.col("v"), "held", before).collect()
        assert len(found) == 22
        for r in found:
            n = r["n"] - before
            expected = {"a": None if n < 2 or 4 <= n < 6 else 1 if n < 4 else 3, "b": 9 if n >= 3 else None, "c": None}[r["k"]]
            assert r["held"] == expected


def test_shortlist_sees_the_log_just_before_each_request(spark):
    rng = np.random.default_rng(6)
    base = dt.datetime(2026, 12, 1)
    at = lambda: base + dt.timedelta(hours=int(rng.integers(0, 48)))  # few distinct times, so many ties
    log = [(i, f"d{rng.integers(8)}", at(), int(rng.integers(5)), int(rng.integers(1, 4)), None, None, None) for i in range(120)]
    requests = [(i, f"d{rng.integers(8)}", [int(m) for m in rng.integers(0, 7, 4)], at(), dt.date(2026, 12, 5), dt.date(2027, 3, 1), int(rng.integers(0, 4))) for i in range(60)]
    requests.append((60, "d1", [], base, dt.date(2026, 12, 5), dt.date(2027, 3, 1), 1))
    history = [(m, dt.date(2026, 12, d), 130 + m if m else None) for m in range(6) for d in (1, 2) if (m, d) != (5, 1)]
    load = [(m, dt.date(2026, 12, 1), 14 + m, 2) for m in range(4)] + [(m, dt.date(2027, 3, 1), 1, 12 - m) for m in range(4)]
    first = [(m, base - dt.timedelta(days=100 * m)) for m in range(4)]
    found = workload.shortlist(
        spark.createDataFrame(requests, "request_id bigint, crm_deal_id string, managers array<bigint>, ts timestamp_ntz, start_date date, end_date date, orgs_in_deal bigint"),
        spark.createDataFrame(log + log[:10], LOG), spark.createDataFrame(history, "account_id bigint, valid_from date, orgs bigint"),
        spark.createDataFrame(load, "pm_id bigint, month date, start_month_orgs bigint, end_month_orgs bigint"),
        spark.createDataFrame(first, "manager_id bigint, first_ts timestamp_ntz"),
    )
    found = {r["request_id"]: (r["managers_left"], r["skipped_rules"]) for r in found.collect()}
    assert len(found) == len(requests)
    starts, ends = {r[0]: r[2] for r in load[:4]}, {r[0]: r[3] for r in load[4:]}
    for i, deal, managers, ts, _, _, k in requests:
        latest = {}
        for entry in sorted(log, key=lambda e: (e[2], e[0])):
            if entry[2].date() == ts.date() and entry[2] < ts and entry[1] != deal:
                latest[entry[1]] = entry
        today = defaultdict(int)
        for entry in latest.values():
            today[entry[3]] += entry[4]
        held = {m: orgs or 0 for m, since, orgs in sorted(history, key=lambda h: h[1]) if since <= ts.date()}
        left, skipped = sorted({*managers} & {*held}), []
        rules = [
            lambda m: starts.get(m, 0) + today[m] + k <= 20, lambda m: ends.get(m, 0) + today[m] + k <= 15, lambda m: held[m] + today[m] + k <= 140,
            lambda m: today[m] + k <= 3, lambda m: m < 4 and (ts.date() - first[m][1].date()).days < 183,
        ]
        for rule, label in zip(rules, Rules().labels, strict=True):
            passing = [m for m in left if rule(m)]
            if left and not passing:
                skipped.append(label)
            left = passing or left
        assert found[i] == (left, skipped)
