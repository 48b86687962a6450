"""View reconciliation: brute-force counts from SQL generated per view, and the repair laws."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import reconcile as R
from ledgerline.plans import reconcile as jobs
from support import assert_same_rows, duck

FIRST, LAST = "2026-12-02", "2026-12-31"


def _brute_force_counts(root):
    """Per view, count source and view rows per hour with one SQL statement per view."""
    con = duck(root)
    views = con.execute(
        "SELECT name, predicate FROM view_registry WHERE materialized AND NOT own_partitioning AND NOT starts_with(name, '.')"
    ).fetchall()
    parts = []
    for name, predicate in views:
        where = f"coalesce(({predicate}), false)" if predicate else "true"
        parts.append(f"""
          SELECT '{name}' AS view_name, event_date, date_trunc('hour', event_time) AS hour, count(*) AS n, 'source' AS side
          FROM stat_events WHERE {where} AND event_date BETWEEN DATE '{FIRST}' AND DATE '{LAST}' GROUP BY ALL
          UNION ALL
          SELECT view_name, event_date, date_trunc('hour', event_time), count(*), 'view'
          FROM view_rows WHERE view_name = '{name}' AND event_date BETWEEN DATE '{FIRST}' AND DATE '{LAST}' GROUP BY ALL""")
    sql = f"""SELECT view_name, event_date, hour,
                     CAST(coalesce(sum(n) FILTER (WHERE side = 'source'), 0) AS BIGINT) AS source_count,
                     CAST(coalesce(sum(n) FILTER (WHERE side = 'view'), 0) AS BIGINT) AS view_count
              FROM ({' UNION ALL '.join(parts)}) GROUP BY view_name, event_date, hour"""
    return con.execute(sql).fetchdf()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_hourly_counts_match_brute_force(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same_rows(jobs.hourly_counts(spark, root), _brute_force_counts(root))


def test_expected_rows_match_brute_force(spark, sf001):
    con = duck(sf001)
    views = con.execute(
        "SELECT name, predicate, columns FROM view_registry WHERE materialized AND NOT own_partitioning AND NOT starts_with(name, '.')"
    ).fetchall()
    parts = []
    for name, predicate, columns in views:
        exprs = {c["name"]: c["expr"] for c in columns}
        cols = ", ".join(f"CAST({exprs.get(c, 'NULL')} AS {t}) AS {c}" for c, t in
                         [("event_time", "TIMESTAMP"), ("event_date", "DATE"), ("prof_id", "BIGINT"), ("event_type", "VARCHAR"), ("value", "DOUBLE")])
        where = f"coalesce(({predicate}), false)" if predicate else "true"
        parts.append(f"SELECT '{name}' AS view_name, {cols} FROM stat_events WHERE {where}")
    expected = con.execute(" UNION ALL ".join(parts)).fetchdf()
    assert_same_rows(jobs.expected_view_rows(spark, sf001), expected)


@pytest.mark.parametrize("kind", ["table", "overlay"])
def test_repair_laws(spark, sf001, kind):
    source, views, registry = jobs._inputs(spark, sf001)
    work = jobs.run_dir(spark, "reconcile-test")
    if kind == "table":
        store = jobs.ViewStore.stage(spark, views, f"{work}/views")
    else:
        store = jobs.ViewStore.over(spark, views, f"{work}/views")
    first = {r["view_name"]: r for r in jobs.reconcile_views(spark, source, registry, store, work_dir=f"{work}/1").collect()}
    assert any(r["repaired"] for r in first.values())
    assert all(not r["repaired"] for r in first.values() if r["alert_only"])
    specs = R.view_specs(registry)
    after = R.hourly_mismatches(R.hourly_counts(source, store.read(), specs, R.Spine.ending_before("2027-01-01")))
    alert_only = {s.name for s in specs if s.alert_only}
    assert {r["view_name"] for r in after.select("view_name").distinct().collect()} <= alert_only
    before_rows = store.read().count()
    second = {r["view_name"]: r for r in jobs.reconcile_views(spark, source, registry, store, work_dir=f"{work}/2").collect()}
    assert all(r["n_days"] == 0 for r in second.values() if not r["alert_only"])
    assert store.read().count() == before_rows
    # Alert-only views and views that cannot be checked keep exactly their original rows.
    untouched = views.where(~F.col("view_name").isin([s.name for s in specs if not s.alert_only]))
    kept = store.read().where(~F.col("view_name").isin([s.name for s in specs if not s.alert_only]))
    assert untouched.exceptAll(kept).count() == 0 and kept.exceptAll(untouched).count() == 0


def test_second_run_on_lasting_folders_changes_nothing(spark, sf001):
    work = jobs.run_dir(spark, "reconcile-test")
    folders = {"store": f"{work}/views", "outbox": f"{work}/outbox"}
    first = jobs.reconcile_and_repair_views(spark, sf001, **folders).collect()
    assert any(r["repaired"] for r in first)
    held = {name: set(spark.read.parquet(path).inputFiles()) for name, path in folders.items()}
    second = jobs.reconcile_and_repair_views(spark, sf001, **folders).collect()
    assert all(r["n_days"] == 0 for r in second if not r["alert_only"])
    assert {name: set(spark.read.parquet(path).inputFiles()) for name, path in folders.items()} == held


def _registry(spark, predicate, alert_only=False):
    columns = [("event_time", "event_time"), ("event_date", "event_date"), ("prof_id", "object_id"), ("event_type", "event_type")]
    return spark.createDataFrame(
        [("v", True, False, predicate, columns, alert_only)],
        "name string, materialized boolean, own_partitioning boolean, predicate string, "
        "columns array<struct<name:string,expr:string>>, alert_only boolean",
    )


def _events(spark, rows):
    return spark.createDataFrame(
        [(i, ts, ts.date(), "prof", 7, None, kind, None, None, None, None, None, ts) for i, (ts, kind) in enumerate(rows)],
        "event_id bigint, event_time timestamp_ntz, event_date date, object_type string, object_id bigint, ev_source_id bigint, "
        "event_type string, user_id bigint, exp_id bigint, exp_arm string, value double, referrer string, ingested_at timestamp_ntz",
    )


def test_view_only_hours_and_missing_predicate(spark):
    t1, t2 = dt.datetime(2026, 12, 10, 9, 15), dt.datetime(2026, 12, 10, 11, 5)
    source = _events(spark, [(t1, "click"), (t1, "view")])
    stored = spark.createDataFrame(
        [("v", t1, t1.date(), 7, "click", None), ("v", t2, t2.date(), 7, "click", None)],
        "view_name string, event_time timestamp_ntz, event_date date, prof_id bigint, event_type string, value double",
    )
    spine = R.Spine.ending_before("2026-12-20", 30)
    # No predicate: the view should hold every source row, so hour 9 is one row short.
    specs = R.view_specs(_registry(spark, None))
    counts = R.hourly_counts(source, stored, specs, spine)
    default = {(r["hour"].hour, r["source_count"], r["view_count"]) for r in R.hourly_mismatches(counts).collect()}
    strict = {(r["hour"].hour, r["source_count"], r["view_count"]) for r in R.hourly_mismatches(counts, strict=True).collect()}
    assert default == {(9, 2, 1)}
    assert strict == {(9, 2, 1), (11, 0, 1)}
    # A predicate that is NULL for a row selects nothing from it.
    specs = R.view_specs(_registry(spark, "NULL AND event_type = 'click'"))
    assert R.source_hourly_counts(source, specs, spine).count() == 0


def test_messages(spark):
    problems = spark.createDataFrame(
        [("b", [dt.date(2026, 12, 1)], 1, 3, False), ("a", [dt.date(2026, 12, 1), dt.date(2026, 12, 2)], 2, 5, False),
         ("w", [dt.date(2026, 12, 3)], 1, 1, True)],
        "view_name string, days array<date>, n_days int, mismatched_hours bigint, alert_only boolean",
    )
    got = {r["kind"]: (r["views"], r["text"]) for r in R.alert_messages(problems).collect()}
    assert got["reloaded"] == (["a", "b"], "Views reloaded: a (2 days), b (1 day)")
    assert got["missing"] == (["w"], "Missing data in w for 1 day")
    clear = R.alert_messages(problems.limit(0)).collect()
    assert [(r["kind"], r["views"], r["text"]) for r in clear] == [("all_clear", [], "All views are up to date")]


def test_alerts_are_appended_to_the_outbox(spark, sf001):
    outbox = jobs.outbox_path(spark)
    before = spark.read.parquet(outbox).count() if _exists(spark, outbox) else 0
    messages = jobs.reconciliation_alerts(spark, sf001).collect()
    after = spark.read.parquet(outbox)
    assert after.count() == before + len(messages)
    problems = jobs.problem_days(spark, sf001).collect()
    expected = set()
    if any(not p["alert_only"] for p in problems):
        expected.add("reloaded")
    if any(p["alert_only"] for p in problems):
        expected.add("missing")
    assert {r["kind"] for r in messages} == (expected or {"all_clear"})


def _exists(spark, path):
    try:
        spark.read.parquet(path)
        return True
    except Exception:
        return False


def test_no_days_are_checked_without_days_back(spark, sf001):
    from ledgerline.plans.reconcile import check_date_spine

    assert check_date_spine(spark, sf001, days_back=0).count() == 0
