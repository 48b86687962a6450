"""Pacing rules on small series built here: the settled-tail rule, best years, padding and labels."""

import datetime as dt
import decimal
import random

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.numbers import pct_deviation, signed_label
from ledgerline.operators import pacing as P

SERIES_SCHEMA = (
    "segment_id bigint, metric string, day date, year int, month int, new_work_day_num int, "
    "days_before_month_end int, days_in_data int, amount decimal(18,2), cum_amount decimal(18,2)"
)


def _series(spark, amounts, year=2026, month=3, segment=1, shuffle_seed=None):
    rows, cum = [], decimal.Decimal(0)
    for i, a in enumerate(amounts):
        day = dt.date(year, month, i + 1)
        amt = None if a is None else decimal.Decimal(str(a))
        cum = cum + (amt or 0)
        rows.append((segment, "total", day, year, month, i + 1, 28 - i, i, amt, None if a is None else cum))
    if shuffle_seed is not None:
        random.Random(shuffle_seed).shuffle(rows)
    return spark.createDataFrame(rows, SERIES_SCHEMA)


def _settled_days(df):
    return sorted(r["day"].day for r in P.settled_rows(df).collect())


def test_tail_rule_drops_one_or_two(spark):
    # Mean of all five is 100; the last (2.00) is exactly mean / 50, so only it is dropped.
    assert _settled_days(_series(spark, [120, 130, 100, 146, 2])) == [1, 2, 3, 4]
    # Strictly below mean / 50: the last two go.
    assert _settled_days(_series(spark, [120, 130, 100, 148.5, 1.5])) == [1, 2, 3]


def test_tail_rule_ignores_nulls_and_order(spark):
    amounts = [50, -20, 0, 75, 60, None, None]
    assert _settled_days(_series(spark, amounts)) == _settled_days(_series(spark, amounts, shuffle_seed=3)) == [1, 2, 3, 4]


def test_short_series_may_keep_nothing(spark):
    assert _settled_days(_series(spark, [10, 0.01])) == []


def test_best_year_tie_goes_to_earliest_and_later_years_never_count(spark):
    df = (_series(spark, [10, 10, 10, 1], year=2023)
          .unionByName(_series(spark, [15, 5, 10, 1], year=2024))
          .unionByName(_series(spark, [50, 50, 50, 1], year=2026)))
    # Each year keeps its first three days here only because each year is its own series segment.
    df = df.withColumn("segment_id", F.lit(1))
    settled = P.settled_rows(df)
    best = P.best_years(settled, 2026).collect()
    assert [(r["month"], r["best_year"]) for r in best] == [(3, 2023)]


def test_padding_uses_best_year_month_peak(spark):
    best = _series(spark, [10, 20, 30, 1], year=2025)
    current = _series(spark, [11, 21, 31, 41, 51, 1], year=2026)
    flagged = P.flag_settled(best.unionByName(current))
    budgets = spark.createDataFrame([(1, "total", decimal.Decimal("200.00"))], "segment_id bigint, metric string, budget decimal(18,2)")
    rows = {r["workday"]: r for r in P.pacing_rows(flagged, budgets, 2026, 3).collect()}
    # The tail rule applies to the series as a whole, so all four days of 2025 are settled
    # and the fifth workday of 2026 is padded with the 2025 month peak.
    assert sorted(rows) == [1, 2, 3, 4, 5]
    assert rows[5]["is_padded"] and float(rows[5]["best_year_total"]) == 61.0 and rows[5]["day_diff"] is None
    assert not rows[4]["is_padded"] and float(rows[4]["best_year_total"]) == 61.0
    assert rows[3]["day_diff"] == pytest.approx(3.33)
    assert rows[1]["current_pct_of_budget"] == 5.5


def test_deviation_and_labels(spark):
    df = spark.createDataFrame([(110.0, 100.0), (1.0, 0.0), (None, 5.0), (99.3, 100.0), (100.0, 100.0)], "a double, b double")
    got = df.select(pct_deviation(F.col("a"), F.col("b")).alias("d")).select("d", signed_label(F.col("d")).alias("s")).collect()
    assert [(r["d"], r["s"]) for r in got] == [(10.0, "+ 10"), (None, None), (None, None), (-0.7, "- 0"), (0.0, "- 0")]


def test_chart_labels(spark):
    from ledgerline.functions.numbers import headline_label, millions_label

    df = spark.createDataFrame([(12345678.0, -8.69), (950000.0, 1.2)], "amount double, pct double")
    got = df.select(millions_label(F.col("amount")).alias("m"), headline_label(F.col("amount"), F.col("pct")).alias("h")).collect()
    assert [(r["m"], r["h"]) for r in got] == [("12.3", "12.3 (- 8%)"), ("1.0", "1.0 (+ 1%)")]


def test_chart_texts(spark):
    figures = spark.createDataFrame(
        [(1, "total", 2024, 12340000.0, 4.9, True), (2, "total", None, 12350000.0, None, True), (3, "total", 2025, None, -3.2, False)],
        "segment_id bigint, metric string, best_year int, peak_total double, last_cumsum_diff double, show_forecast_label boolean",
    )
    forecast = spark.createDataFrame(
        [(1, "total", dt.date(2026, 12, 30), 9e6), (1, "total", dt.date(2026, 12, 31), 20e6), (3, "total", dt.date(2026, 12, 31), 5e6)],
        "segment_id bigint, metric string, day date, forecast_total double",
    )
    got = {r["segment_id"]: tuple(r)[2:] for r in P.chart_texts(figures, forecast, 2026, 12).collect()}
    assert got == {
        1: ("December 2026 metric", "December 2024 metric", "12.3 (+ 4%)", "20.0"),
        2: ("December 2026 metric", None, None, None),
        3: ("December 2026 metric", "December 2025 metric", None, None),
    }
