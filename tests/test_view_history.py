"""Row-level comparison, successive repairs and the drift history of derived views."""

import collections
import datetime as dt
import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerline.operators import reconcile as R
from ledgerline.plans import reconcile as jobs
from ledgerline.sources import read_table
from support import assert_same_rows

DAY = dt.date(2026, 12, 10)
VIEW_ROWS = "view_name string, event_time timestamp_ntz, event_date date, prof_id bigint, event_type string, value double"


def counted(rows, first, last):
    """Per view and day, how often each whole row occurs; NaN equals itself."""
    found = collections.defaultdict(collections.Counter)
    for r in rows.where(F.col("event_date").between(first, last)).collect():
        value = "nan" if r["value"] is not None and math.isnan(r["value"]) else r["value"]
        found[r["view_name"], r["event_date"]][r["event_time"], r["prof_id"], r["event_type"], value] += 1
    return found


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_row_differences_match_a_plain_count(spark, request, folder):
    root = request.getfixturevalue(folder)
    names = [s.name for s in R.view_specs(read_table(spark, root, "view_registry"))]
    expected = counted(jobs.expected_view_rows(spark, root), "2026-12-02", "2026-12-31")
    held = counted(read_table(spark, root, "view_rows").where(F.col("view_name").isin(names)), "2026-12-02", "2026-12-31")
    seen = {(r["view_name"], r["event_date"]) for r in jobs.hourly_mismatches(spark, root).collect()}
    rows = {key: ((expected[key] - held[key]).total(), (held[key] - expected[key]).total(), key not in seen) for key in {*expected, *held}}
    found = {(r["view_name"], r["event_date"]): (r["missing_rows"], r["extra_rows"], r["hidden"]) for r in jobs.view_row_differences(spark, root).collect()}
    assert found == {key: row for key, row in rows.items() if row[0] or row[1]} and found


def test_null_and_nan_are_equal_to_themselves(spark):
    nan, t = float("nan"), dt.datetime(2026, 12, 10, 9)
    columns = [(c, c) for c in ("event_time", "event_date", "prof_id", "event_type", "value")]
    spec = R.ViewSpec("v", None, False, tuple(columns))
    rows = [("v", t, DAY, None, "x", nan), ("v", t, DAY, None, "x", nan), ("v", t, DAY, 1, "x", None), ("v", t, DAY, 1, "x ", 0.5)]
    held = spark.createDataFrame(rows, VIEW_ROWS)
    source = held.drop("view_name")
    spine = R.Spine.ending_before("2026-12-20", 30)
    assert R.row_differences(source, held, [spec], spine).count() == 0
    changed = spark.createDataFrame([*rows[1:3], ("v", t, DAY, 1, "x", 0.5), ("w", t, DAY, 1, "x", 0.5)], VIEW_ROWS)
    assert [tuple(r) for r in R.row_differences(source, changed, [spec], spine).collect()] == [("v", DAY, 2, 1)]


def test_after_repairs_only_hidden_days_and_alert_only_views_differ(spark, sf001):
    before = jobs.view_row_differences(spark, sf001).collect()
    hidden = {(r["view_name"], r["event_date"]) for r in before if r["hidden"]}
    source, registry = read_table(spark, sf001, "stat_events"), read_table(spark, sf001, "view_registry")
    specs = R.view_specs(registry)
    alert_only = {s.name for s in specs if s.alert_only}
    repaired = jobs.repair_drifted_views(spark, sf001)
    left = R.row_differences(source, repaired, specs, R.Spine.ending_before("2027-01-01", 30)).collect()
    assert {(r["view_name"], r["event_date"]) for r in left if r["view_name"] not in alert_only} == {x for x in hidden if x[0] not in alert_only}


def test_successive_repairs(spark, sf001, tmp_path):
    folders = {"store": f"{tmp_path}/views", "outbox": f"{tmp_path}/outbox"}
    rows = jobs.successive_view_repairs(spark, sf001, **folders).collect()
    views = jobs.checkable_views(spark, sf001).count()
    assert collections.Counter(str(r["as_of"]) for r in rows) == dict.fromkeys(jobs.REPAIR_DAYS, views)
    days = collections.defaultdict(list)
    for r in sorted(rows, key=lambda r: r["as_of"]):
        days[r["view_name"], r["alert_only"]].append((r["as_of"], set(r["problem_days"])))
        assert r["repaired"] == (r["n_days"] > 0 and not r["alert_only"]) and r["n_days"] == len(r["problem_days"])
    assert any(found for runs in days.values() for _, found in runs)
    for (_, alert_only), runs in days.items():
        for i, (_, found) in enumerate(runs):
            for as_of, later in runs[i + 1 :]:
                if alert_only:  # nobody mends these, so each run that checks the day finds it
                    assert {d for d in found if as_of - dt.timedelta(days=30) <= d < as_of} <= later
                else:
                    assert not found & later
    files = {name: set(spark.read.parquet(path).inputFiles()) for name, path in folders.items()}
    again = jobs.successive_view_repairs(spark, sf001, days=jobs.REPAIR_DAYS[-1:], **folders).collect()
    assert all(r["n_days"] == 0 for r in again if not r["alert_only"])
    assert files == {name: set(spark.read.parquet(path).inputFiles()) for name, path in folders.items()}


def test_all_clear_is_sent_once(spark, tmp_path):
    problems = spark.createDataFrame([], "view_name string, days array<date>, n_days int, mismatched_hours bigint, alert_only boolean")
    messages, outbox = R.alert_messages(problems), f"{tmp_path}/outbox"
    for expected in (1, 0):
        new = jobs.unsent_messages(messages, outbox, "2027-01-01")
        assert new.count() == expected
        if expected:
            jobs.append_messages(new, outbox, "2027-01-01")
    assert jobs.unsent_messages(messages, outbox, "2027-01-02").count() == 1


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_drift_history(spark, request, folder):
    root = request.getfixturevalue(folder)
    log = read_table(spark, root, "view_mismatch_log").where("run_ts < timestamp_ntz '2027-01-01 00:00:00'").toPandas().drop_duplicates()
    now = jobs.hourly_mismatches(spark, root).toPandas().assign(run_id=-1, run_ts=pd.Timestamp("2027-01-01"))
    views = {r["name"]: r["alert_only"] for r in jobs.checkable_views(spark, root).collect()}
    found = pd.concat([log, now])
    found = found[found["view_name"].isin(list(views))]
    found["missing"] = (found["source_count"] - found["view_count"]).clip(lower=0)
    expected = found.groupby(["view_name", "event_date"], as_index=False).agg(
        runs=("run_id", "nunique"), first_run=("run_ts", "min"), last_run=("run_ts", "max"), mismatched_hours=("hour", "size"), missing_rows=("missing", "sum")
    )
    expected["alert_only"] = expected["view_name"].map(views)
    expected["times_drifted_again"] = (expected["runs"] - 1).where(~expected["alert_only"].astype(bool), 0)
    assert (expected["runs"] > 1).any()
    assert_same_rows(jobs.view_drift_history(spark, root), expected)
