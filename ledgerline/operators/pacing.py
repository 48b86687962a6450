"""Revenue pacing operators over long daily series keyed by (segment_id, metric).

Every operator here keeps the series layout that :func:`metric_series` sets up:
exact copies are removed first (map-side partial de-duplication, so even a
huge group of copies collapses before any task sees it), the rows are then
hash-partitioned by ``segment_id`` once, and all later windows and
aggregates group by keys that contain ``segment_id``, so Spark reuses that
partitioning instead of shuffling again.  A series holds at most one row per
calendar day, so no window partition grows with the number of series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.calendar import parse_iso_date, weekday
from ledgerline.functions.numbers import headline_label, millions_label, pct_deviation, pct_of_budget, signed_label

SERIES = ["segment_id", "metric"]
MONEY = "decimal(18,2)"
CALENDAR_COLUMNS = ["year", "month", "new_work_day_num", "days_before_month_end", "days_in_data"]
FEATURES = ["year", "month", "new_work_day_num", "days_before_month_end", "weekday", "days_in_data"]

# Report columns of each metric: (daily amount, month-to-date amount).
METRIC_COLUMNS = {"total": ("total", "cum_total"), "reputation": ("reputation", "cum_reputation")}


def metric_series(report: DataFrame) -> DataFrame:
    """Reshape the daily revenue report into one long series per segment and metric.

    Exact repeated rows count once; a (segment, day) restated with other
    amounts takes the mean of its distinct rows, rounded half up to cents.
    """
    rows = report.dropDuplicates().repartition("segment_id")
    day = parse_iso_date(F.col("day"))
    money = [c for pair in METRIC_COLUMNS.values() for c in pair]
    daily = rows.groupBy("segment_id", day.alias("day")).agg(
        *[F.min(c).alias(c) for c in CALENDAR_COLUMNS],
        *[F.round(F.avg(c), 2).cast(MONEY).alias(c) for c in money],
    )
    pairs = ", ".join(f"'{m}', {a}, {c}" for m, (a, c) in METRIC_COLUMNS.items())
    stacked = daily.select(
        "segment_id",
        F.expr(f"stack({len(METRIC_COLUMNS)}, {pairs}) as (metric, amount, cum_amount)"),
        "day",
        *CALENDAR_COLUMNS,
    )
    return stacked.select(*SERIES, "day", *CALENDAR_COLUMNS, "amount", "cum_amount")


def flag_settled(series: DataFrame, divisor: int = 50) -> DataFrame:
    """Add ``settled``: the row has an amount and is not part of the still-loading tail.

    Per series, over the rows with an amount: drop the latest row, or the
    latest two when the latest amount is strictly below ``mean / divisor``.
    The comparison is exact in decimals (``latest * divisor * n < sum``).
    """
    whole = Window.partitionBy(*SERIES)
    newest_first = whole.orderBy(F.col("day").desc())
    everything = newest_first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    so_far = newest_first.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    amount = F.col("amount")
    n = F.count(amount).over(whole)
    total = F.sum(amount).over(whole)
    latest = F.first(amount, ignorenulls=True).over(everything)
    rank = F.count(amount).over(so_far)
    tail = F.when(latest * F.lit(divisor) * n < total, F.lit(2)).otherwise(F.lit(1))
    return series.withColumn("settled", amount.isNotNull() & (rank > tail))


def settled_rows(series: DataFrame, divisor: int = 50) -> DataFrame:
    """The settled rows of each series (see :func:`flag_settled`)."""
    return flag_settled(series, divisor).where("settled").drop("settled")


def _latest_first(ordering: Column, day: Column) -> Column:
    """Ordering that prefers larger ``ordering`` and then the earlier day; NULL ordering never wins."""
    return F.when(ordering.isNotNull(), F.struct(ordering, -F.unix_date(day)))


def monthly_peaks(settled: DataFrame) -> DataFrame:
    """Highest month-to-date amount per series and month, the earliest day reaching it, and the row count."""
    cum = F.col("cum_amount")
    return settled.groupBy(*SERIES, "year", "month").agg(
        F.max(cum).alias("peak_cum"),
        F.max_by(F.col("day"), _latest_first(cum, F.col("day"))).alias("peak_day"),
        F.count(F.lit(1)).alias("n_settled"),
    )


def best_years(settled: DataFrame, before_year: int) -> DataFrame:
    """Per series and calendar month, the year before ``before_year`` with the highest monthly peak.

    A tie goes to the earliest year; years from ``before_year`` on never count.
    """
    peaks = monthly_peaks(settled.where(F.col("year") < before_year)).where(F.col("peak_cum").isNotNull())
    return peaks.groupBy(*SERIES, "month").agg(
        F.max_by(F.col("year"), F.struct(F.col("peak_cum"), -F.col("year"))).alias("best_year"),
        F.max("peak_cum").alias("peak_cum"),
    )


def last_settled(settled: DataFrame) -> DataFrame:
    """The latest settled row of each series, which anchors the forecast."""
    row = F.struct("day", "new_work_day_num", "amount", "cum_amount")
    return settled.groupBy(*SERIES).agg(F.max_by(row, F.col("day")).alias("r")).select(
        *SERIES, "r.day", "r.new_work_day_num", "r.amount", "r.cum_amount"
    )


def in_month(year: int, month: int) -> Column:
    return (F.col("year") == year) & (F.col("month") == month)


def peak_point(settled: DataFrame, year: int, month: int) -> DataFrame:
    """Highest month-to-date amount of the month so far and the first workday reaching it."""
    cum = F.col("cum_amount")
    rows = settled.where(in_month(year, month) & cum.isNotNull())
    first_reach = F.struct(cum, -F.col("new_work_day_num"), -F.unix_date(F.col("day")))
    return rows.groupBy(*SERIES).agg(
        F.max(cum).alias("peak_cum"),
        F.max_by(F.struct("new_work_day_num", "day"), first_reach).alias("p"),
    ).select(*SERIES, "peak_cum", F.col("p.new_work_day_num").alias("peak_workday"), F.col("p.day").alias("peak_day"))


def data_freshness(flagged: DataFrame, year: int, month: int) -> DataFrame:
    """Per series, the latest settled day of the month, as a date, as 'dd' text and as a workday number."""
    mine = F.col("settled") & in_month(year, month)
    fresh = flagged.groupBy(*SERIES).agg(
        F.max(F.when(mine, F.col("day"))).alias("last_settled_day"),
        F.max_by(F.col("new_work_day_num"), F.when(mine, F.col("day"))).alias("last_settled_workday"),
    )
    return fresh.select(
        *SERIES,
        "last_settled_day",
        F.date_format("last_settled_day", "dd").alias("day_of_month"),
        F.col("last_settled_workday").cast("int").alias("last_settled_workday"),
    )


def forecast_horizon(flagged: DataFrame, year: int, month: int) -> DataFrame:
    """Unsettled days of the month after the series' last settled day there, with the model features."""
    whole = Window.partitionBy(*SERIES)
    here = in_month(year, month)
    last_day = F.max(F.when(F.col("settled") & here, F.col("day"))).over(whole)
    rows = flagged.where(here).withColumn("_last", last_day)
    todo = rows.where(~F.col("settled") & (F.col("_last").isNull() | (F.col("day") > F.col("_last"))))
    return todo.select(
        *SERIES,
        "day",
        "year",
        "month",
        "new_work_day_num",
        "days_before_month_end",
        weekday(F.col("day")).alias("weekday"),
        "days_in_data",
    )


def month_budgets(budget: DataFrame, year: int, month: int) -> DataFrame:
    """One month's budget per segment and metric, from the budget table alone.

    The month filter reaches the Parquet scan; copies of a (segment, month)
    row collapse to one.
    """
    month_rows = budget.where((F.col("year") == year) & (F.col("month") == month)).groupBy("segment_id").agg(
        F.max("total_budget").alias("total_budget"), F.max("reputation_budget").alias("reputation_budget")
    )
    pairs = ", ".join(f"'{m}', {m}_budget" for m in METRIC_COLUMNS)
    return month_rows.select(
        "segment_id", F.expr(f"stack({len(METRIC_COLUMNS)}, {pairs}) as (metric, budget)")
    ).select("segment_id", "metric", F.col("budget").cast(MONEY).alias("budget"))


def budget_for_period(segments: DataFrame, budget: DataFrame, year: int, month: int) -> DataFrame:
    """The budget of one month for each segment in ``segments`` and each metric; NULL when absent."""
    keys = segments.select("segment_id").distinct().select(
        "segment_id", F.explode(F.array(*[F.lit(m) for m in METRIC_COLUMNS])).alias("metric")
    )
    return keys.join(month_budgets(budget, year, month), ["segment_id", "metric"], "left").select(
        "segment_id", "metric", F.lit(year).alias("report_year"), F.lit(month).alias("report_month"), "budget"
    )


def pacing_rows(flagged: DataFrame, budgets: DataFrame, year: int, month: int) -> DataFrame:
    """Per series and workday of the month: current and best earlier year's figures side by side.

    The best year, its monthly peak (used to pad workdays it lacks) and the
    pivot into current/best columns are windows and one aggregate over the
    month's settled rows, all within the series partitioning.
    """
    rows = flagged.where(F.col("settled") & (F.col("month") == month) & (F.col("year") <= year))
    by_series = Window.partitionBy(*SERIES)
    by_year = Window.partitionBy(*SERIES, "year")
    earlier = F.col("year") < year
    rows = rows.withColumn("_peak", F.max("cum_amount").over(by_year))
    best = F.max_by(F.when(earlier, F.col("year")), F.when(earlier & F.col("_peak").isNotNull(), F.struct(F.col("_peak"), -F.col("year"))))
    rows = rows.withColumn("best_year", best.over(by_series))
    is_best = F.col("year") == F.col("best_year")
    is_current = F.col("year") == year
    rows = rows.withColumn("_best_peak", F.max(F.when(is_best, F.col("_peak"))).over(by_series))
    rows = rows.where(is_current | is_best)
    pivot = rows.groupBy(*SERIES, F.col("new_work_day_num").alias("workday")).agg(
        F.max("best_year").alias("best_year"),
        F.max("_best_peak").alias("_best_peak"),
        F.avg(F.when(is_current, F.col("cum_amount"))).cast(MONEY).alias("current_total"),
        F.avg(F.when(is_best, F.col("cum_amount"))).cast(MONEY).alias("_best_cum"),
        F.avg(F.when(is_current, F.col("amount"))).alias("_current_amount"),
        F.avg(F.when(is_best, F.col("amount"))).alias("_best_amount"),
    )
    has_best = F.col("best_year").isNotNull()
    padded = has_best & F.col("_best_cum").isNull()
    best_total = F.when(has_best, F.coalesce(F.col("_best_cum"), F.col("_best_peak"))).cast(MONEY)
    shaped = pivot.select(
        *SERIES,
        "workday",
        "best_year",
        "current_total",
        best_total.alias("best_year_total"),
        padded.alias("is_padded"),
        pct_deviation(F.col("_current_amount"), F.col("_best_amount")).alias("day_diff"),
        pct_deviation(F.col("current_total"), best_total).alias("cumsum_diff"),
    )
    withbudget = shaped.join(budgets.select(*SERIES, "budget"), SERIES, "left")
    return withbudget.select(
        *SERIES,
        F.col("workday").cast("int").alias("workday"),
        F.col("best_year").cast("int").alias("best_year"),
        "current_total",
        "best_year_total",
        "is_padded",
        "day_diff",
        "cumsum_diff",
        pct_of_budget(F.col("current_total"), F.col("budget")).alias("current_pct_of_budget"),
        pct_of_budget(F.col("best_year_total"), F.col("budget")).alias("best_pct_of_budget"),
    )


def headline(report: DataFrame, workdays_in_month: int | None) -> DataFrame:
    """Headline figures of the pacing chart per series, from :func:`pacing_rows`."""
    current = F.col("current_total")
    wd = F.col("workday")
    agg = report.groupBy(*SERIES).agg(
        F.max("best_year").alias("best_year"),
        F.max(F.when(current.isNotNull(), wd)).alias("last_workday"),
        F.max_by(current, F.when(current.isNotNull(), wd)).alias("current_total"),
        F.max(current).alias("peak_total"),
        F.max_by(wd, F.when(current.isNotNull(), F.struct(current, -wd))).alias("peak_workday"),
        F.max_by(F.col("cumsum_diff"), F.when(F.col("cumsum_diff").isNotNull(), wd)).alias("last_cumsum_diff"),
        F.max_by(F.col("current_pct_of_budget"), F.when(current.isNotNull(), wd)).alias("current_pct_of_budget"),
    )
    last = F.col("last_workday")
    size = F.lit(workdays_in_month).cast("int")
    return agg.select(
        *SERIES,
        F.col("best_year").cast("int").alias("best_year"),
        last.cast("int").alias("last_workday"),
        F.col("current_total").cast(MONEY).alias("current_total"),
        F.col("peak_total").cast(MONEY).alias("peak_total"),
        F.col("peak_workday").cast("int").alias("peak_workday"),
        "last_cumsum_diff",
        signed_label(F.col("last_cumsum_diff")).alias("diff_label"),
        "current_pct_of_budget",
        size.alias("workdays_in_month"),
        F.coalesce((last >= 5) & (last < size), F.lit(False)).alias("show_forecast_line"),
        F.coalesce(last >= 5, F.lit(False)).alias("show_forecast_label"),
    )


def chart_texts(figures: DataFrame, forecast: DataFrame, year: int, month: int) -> DataFrame:
    """The texts on each series' chart, from its :func:`headline` figures and the forecast's latest day."""

    def line_label(of_year: Column) -> Column:
        return F.date_format(F.make_date(of_year, F.lit(month), F.lit(1)), "MMMM yyyy' metric'")

    ends = forecast.groupBy(*SERIES).agg(F.max_by("forecast_total", "day").alias("month_end"))
    return figures.join(ends, SERIES, "left").select(
        *SERIES,
        line_label(F.lit(year)).alias("current_label"),
        line_label(F.col("best_year")).alias("best_label"),
        headline_label(F.col("peak_total"), F.col("last_cumsum_diff")).alias("headline"),
        F.when(F.col("show_forecast_label"), millions_label(F.col("month_end"))).alias("forecast_label"),
    )


def attach_forecast(report: DataFrame, forecast: DataFrame, budgets: DataFrame) -> DataFrame:
    """The chart table: pacing rows and forecast rows merged on (series, workday), keeping workdays of either.

    The forecast's budget share uses the reporting month's budget, like the
    current and best-year shares.  ``best_pct_shown`` hides padded best-year
    points, which the chart leaves out.
    """
    fc = forecast.select(*SERIES, "workday", F.col("forecast_total"))
    merged = report.join(fc, [*SERIES, "workday"], "full_outer").join(budgets.select(*SERIES, "budget"), SERIES, "left")
    by_series = Window.partitionBy(*SERIES)
    return merged.select(
        *SERIES,
        "workday",
        F.max("best_year").over(by_series).alias("best_year"),
        "current_total",
        "best_year_total",
        F.coalesce(F.col("is_padded"), F.lit(False)).alias("is_padded"),
        "day_diff",
        "cumsum_diff",
        "current_pct_of_budget",
        "best_pct_of_budget",
        F.when(~F.coalesce(F.col("is_padded"), F.lit(False)), F.col("best_pct_of_budget")).alias("best_pct_shown"),
        "forecast_total",
        pct_of_budget(F.col("forecast_total"), F.col("budget")).alias("forecast_pct_of_budget"),
    )


def budget_catch_up(settled: DataFrame, budgets: DataFrame, month_sizes: DataFrame, year: int, month: int, workdays: int | None) -> DataFrame:
    """What each series with a budget must still earn per remaining workday, and whether it ever earned that much.

    ``budgets`` holds the month's budget per series, ``month_sizes`` the workdays of every month, ``workdays`` those of
    this one.  The finish of an earlier month is what came in on as many last workdays as are left now.
    """
    zero = F.lit(0).cast(MONEY)
    latest = last_settled(settled.where(in_month(year, month) & F.col("cum_amount").isNotNull()))
    left = F.greatest(F.lit(workdays) - F.coalesce("new_work_day_num", F.lit(0)), F.lit(0)).cast("int")
    now = budgets.where("budget is not null").join(latest, SERIES, "left").select(
        *SERIES, "budget", F.coalesce("cum_amount", zero).alias("earned"), left.alias("workdays_left")
    )
    earlier = settled.where((F.col("year") < year) | ((F.col("year") == year) & (F.col("month") < month)))
    last_days = earlier.join(month_sizes.select("year", "month", "workdays"), ["year", "month"]).join(now.select(*SERIES, "workdays_left"), SERIES)
    finishes = last_days.where("new_work_day_num > workdays - workdays_left").groupBy(*SERIES, "year", "month").agg(F.sum("amount").cast(MONEY).alias("finish"))
    best = finishes.groupBy(*SERIES).agg(F.max(F.struct("finish", F.make_date("year", "month", F.lit(1)).alias("month"))).alias("best"))
    gap = F.greatest(F.col("budget") - F.col("earned"), zero).cast(MONEY)
    return now.withColumn("gap", gap).join(best, SERIES, "left").select(
        *SERIES, "budget", "earned", "gap", "workdays_left",
        F.when(F.col("workdays_left") > 0, F.col("gap").cast("double") / F.col("workdays_left")).alias("needed_per_workday"),
        F.col("best.finish").alias("best_finish"), F.col("best.month").alias("best_finish_month"),
        ((F.col("gap") == 0) | F.coalesce(F.col("best.finish") >= F.col("gap"), F.lit(False))).alias("reachable"),
    )
