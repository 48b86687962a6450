"""Experiments followed day by day, and views grown from arriving events."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from ledgerline.operators import experiments as X
from ledgerline.operators import reconcile as R
from ledgerline.plans import reconcile
from ledgerline.plans.experiments import experiment_progress, sample_size_absolute, ztest_proportions
from ledgerline.sources import read_table


def test_progress_equals_the_test_over_the_days_so_far(spark):
    rng = np.random.default_rng(3)
    day = lambda n: dt.date(2026, 12, 1) + dt.timedelta(days=int(n))
    rows = [  # made-up events; no event on the fourth day, some users without id or in both arms
        (i, int(rng.integers(1, 3)), "ab"[rng.integers(2)], int(u) if (u := rng.integers(0, 90)) else None, ["view", "booking"][int(rng.random() < 0.2)],
         1.0, day(rng.choice([0, 1, 2, 4, 5])))
        for i in range(500)
    ] + [(900, 3, "a", 1, "view", 1.0, day(0)), (901, None, "b", 1, "view", 1.0, day(0))]
    events = spark.createDataFrame(rows + rows[:50], "event_id bigint, exp_id bigint, exp_arm string, user_id bigint, event_type string, value double, event_date date")
    found = {(r["exp_id"], r["day"]): r for r in X.daily_progress(events, mde=0.3).collect()}
    assert set(found) == {(e, day(n)) for e in (1, 2) for n in range(6)}
    whole = X.group_summary(X.experiment_rows(events)).where("exp_arm = 'a'").select("exp_id", F.col("conversion_rate").alias("p1"))
    sizes = {r["exp_id"]: r["n1"] for r in X.sample_sizes(whole, [0.3], relative=False).collect()}
    verdicts = {}
    for n in range(6):
        for r in X.ztest_proportions(X.group_summary(X.experiment_rows(events.where(F.col("event_date") <= day(n))))).collect():
            exp, row = r["exp_id"], found[r["exp_id"], day(n)]
            users = [{u for _, e, arm, u, _, _, d in rows if e == exp and arm == a and d <= day(n) and u} for a in "ab"]
            assert [row["users_a"], row["users_b"], row["users_both"]] == [len(users[0]), len(users[1]), len(users[0] & users[1])]
            assert row["z"] == r["z"] or abs(row["z"] - r["z"]) < 1e-9
            assert row["planned_size"] == sizes[exp]
            assert row["size_reached"] == (min(map(len, users)) >= sizes[exp])
            if row["size_reached"]:
                verdicts.setdefault(exp, r["reject"])
            assert row["reject"] == verdicts.get(exp)
    assert verdicts


def test_progress_ends_with_the_whole_test(spark, sf0001):
    last = experiment_progress(spark, sf0001).groupBy("exp_id").agg(F.max_by(F.struct("z", "planned_size"), "day").alias("r"))
    last = {r["exp_id"]: r["r"] for r in last.collect()}
    whole = {r["exp_id"]: r["z"] for r in ztest_proportions(spark, sf0001).collect()}
    plans = {r["exp_id"]: r["n1"] for r in sample_size_absolute(spark, sf0001).where("mde = 0.03").collect()}
    assert set(last) == set(whole)
    for exp, r in last.items():
        assert r["z"] == whole[exp] or abs(r["z"] - whole[exp]) < 1e-9
        assert r["planned_size"] == plans[exp]


def test_views_grow_to_what_they_should_hold(spark, odd, tmp_path):
    store = str(tmp_path / "views")
    first = {tuple(r) for r in reconcile.incremental_view_refresh(spark, odd, store).collect()}
    source, registry = read_table(spark, odd, "stat_events"), read_table(spark, odd, "view_registry")
    specs = R.view_specs(registry)
    held = spark.read.schema(reconcile.ARRIVALS).parquet(store).select(*reconcile.VIEW_ORDER)
    expected = R.expected_rows(source, specs).select(*reconcile.VIEW_ORDER)
    assert expected.count() > 0 and held.exceptAll(expected).isEmpty() and expected.exceptAll(held).isEmpty()

    seen, rows = {}, set()
    by_day = source.withColumn("day", F.to_date("ingested_at"))
    for arrival in sorted(r["day"] for r in by_day.select("day").distinct().collect())[:4]:
        for r in R.expected_rows(by_day.where(F.col("day") == arrival), specs).groupBy("view_name", "event_date").count().collect():
            key = r["view_name"], r["event_date"]
            seen[key] = seen.get(key, 0) + r["count"]
            rows.add((key[0], arrival, key[1], r["count"], seen[key]))
    assert rows and rows <= first

    again = {tuple(r) for r in reconcile.incremental_view_refresh(spark, odd, store).collect()}
    reconcile.add_arrivals(source, specs, min(r[1] for r in first), store)  # an early day once more
    assert again == first == {tuple(r) for r in reconcile.view_growth(spark.read.schema(reconcile.ARRIVALS).parquet(store)).collect()}
