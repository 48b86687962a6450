"""Forecast laws, the hourly stream across restarts, and approximate renewal loads."""

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerline.plans import deals, pacing, reference_sql
from ledgerline.sources import read_table
from ledgerline.streaming.hourly_counts import compact_counts, current_counts, run_hourly_counts
from support import assert_same_rows, run_sql


def versions_in(models):
    """The version folders of a model registry, beside its table of entries."""
    return [name for name in os.listdir(models) if name != "entries"]


def test_model_beats_weekday_baseline_on_holdout(spark, sf001):
    models = tempfile.mkdtemp(prefix="run-")
    rows = pacing.train_revenue_model(spark, sf001, models=models).collect()
    assert {r["metric"] for r in rows} == {"total", "reputation"}
    for r in rows:
        assert r["holdout_rows"] > 0 and r["train_rows"] > 0
        assert r["model_mae"] <= r["baseline_mae"]
    versions = versions_in(models)
    assert len(versions) == 1 and os.path.isdir(os.path.join(models, versions[0], "total", "pipeline"))


def test_forecast_rows_are_horizon_plus_anchor(spark, sf001):
    forecast = pacing.pacing_forecast(spark, sf001, models=tempfile.mkdtemp(prefix="run-"))
    horizon = pacing.forecast_horizon(spark, sf001)
    days = forecast.where(~F.col("is_anchor")).select("segment_id", "metric", "day")
    assert days.exceptAll(horizon.select("segment_id", "metric", "day")).count() == 0
    assert horizon.select("segment_id", "metric", "day").exceptAll(days).count() == 0
    anchors = {(r["segment_id"], r["metric"]): r for r in forecast.where("is_anchor").collect()}
    last = {(r["segment_id"], r["metric"]): r for r in pacing.data_freshness(spark, sf001).collect()}
    for key, anchor in anchors.items():
        assert anchor["day"] == last[key]["last_settled_day"] and anchor["predicted_amount"] is None
    # The running total starts from the anchor and adds each day's prediction.
    for key, anchor in anchors.items():
        ordered = [r for r in forecast.where(~F.col("is_anchor")).collect() if (r["segment_id"], r["metric"]) == key]
        ordered.sort(key=lambda r: r["day"])
        total = anchor["forecast_total"]
        for r in ordered:
            total += r["predicted_amount"]
            assert abs(r["forecast_total"] - total) < 1e-6 * max(1.0, abs(total))


def test_stream_survives_restart_without_double_counting(spark, sf0001):
    work = tempfile.mkdtemp(prefix="run-")
    events = read_table(spark, sf0001, "stat_events").withColumn("_part", F.ntile(4).over(Window.orderBy("ingested_at", "event_id")))
    parts = sorted(r["_part"] for r in events.select("_part").distinct().collect())
    source = f"{work}/events"
    sink, checkpoint = f"{work}/sink", f"{work}/checkpoint"
    for i, part in enumerate(parts):
        # Files land in arrival order; the stream is stopped and restarted between them.
        events.where(F.col("_part") == part).drop("_part").coalesce(1).write.mode("append").parquet(source)
        if i in (1, len(parts) - 1):
            run_hourly_counts(spark, source, sink, checkpoint, max_files_per_trigger=1)
    # One more restart with no new files writes nothing new.
    run_hourly_counts(spark, source, sink, checkpoint)
    expected = run_sql(sf0001, reference_sql("hourly_counts_stream"))
    assert_same_rows(current_counts(spark, sink), expected)
    assert_same_rows(compact_counts(spark, sink, f"{work}/compacted"), expected)


def test_approximate_renewal_load_within_five_percent(spark, sf001):
    exact = {(r["pm_id"], r["month"]): r for r in deals.renewal_load(spark, sf001).collect()}
    approx = {(r["pm_id"], r["month"]): r for r in deals.renewal_load_approx(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for key, r in exact.items():
        for column in ("start_month_orgs", "end_month_orgs"):
            assert abs(approx[key][f"approx_{column}"] - r[column]) <= 0.05 * r[column]


def test_chart_keeps_workdays_of_report_and_forecast(spark, sf001):
    chart = pacing.pacing_chart(spark, sf001, models=tempfile.mkdtemp(prefix="run-"))
    report = pacing.pacing_report(spark, sf001).select("segment_id", "metric", "workday")
    keys = chart.select("segment_id", "metric", "workday")
    assert keys.distinct().count() == keys.count()
    assert report.exceptAll(keys).count() == 0
    rows = chart.collect()
    budgets = {(r["segment_id"], r["metric"]): r["budget"] for r in pacing.budget_for_period(spark, sf001).collect()}
    forecast_rows = [r for r in rows if r["forecast_total"] is not None]
    assert forecast_rows
    for r in forecast_rows:
        assert r["forecast_pct_of_budget"] == round(r["forecast_total"] / float(budgets[(r["segment_id"], r["metric"])]) * 100, 1)
    assert all(r["best_pct_shown"] is None for r in rows if r["is_padded"])


def test_forecast_from_saved_models_matches_fresh_fit(spark, sf001):
    models = tempfile.mkdtemp(prefix="run-")
    fresh = pacing.pacing_forecast(spark, sf001, models=models)
    version = os.path.join(models, *versions_in(models))
    again = pacing.pacing_forecast(spark, sf001, saved=version)
    assert_same_rows(again, fresh.toPandas())


def test_stream_counts_events_in_any_file_order(spark, sf0001):
    work = tempfile.mkdtemp(prefix="run-")
    read_table(spark, sf0001, "stat_events").repartition(12).write.parquet(f"{work}/events")
    run_hourly_counts(spark, f"{work}/events", f"{work}/sink", f"{work}/checkpoint", max_files_per_trigger=3)
    assert_same_rows(current_counts(spark, f"{work}/sink"), run_sql(sf0001, reference_sql("hourly_counts_stream")))
