"""Revenue pacing jobs: read the report, calendar and budgets, return one result table.

Each job takes a Spark session and the folder holding the Parquet tables.
``as_of`` stands in for the wall clock: the run day whose reporting month is
analysed.  All series are handled in one job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import forecast as FC
from ledgerline.operators import pacing as P
from ledgerline.operators import reshape
from ledgerline.operators.model_registry import fitted_models
from ledgerline.operators.workdays import Period, calendar_parts, month_workdays as _month_workdays, period_for
from ledgerline.operators.workdays import reporting_period as _reporting_period
from ledgerline.session import checkpoint_root, prepare, run_dir
from ledgerline.sources import read_table, table_path
from ledgerline.sources.exports import load_revenue_export

DEFAULT_AS_OF = "2026-12-16"


def _series(spark: SparkSession, root: str) -> DataFrame:
    return P.metric_series(read_table(spark, root, "revenue_daily"))


def _period(spark: SparkSession, root: str, as_of: str) -> Period | None:
    return period_for(read_table(spark, root, "work_calendar"), as_of)


def _when_working(df: DataFrame, period: Period | None) -> DataFrame:
    """No rows when the run day is a day off."""
    return df if period is not None else df.where(F.lit(False))


def _or_placeholder(period: Period | None) -> Period:
    return period or Period("1900-01-01", 0, 1900, 1, None)


def metric_series_long(spark: SparkSession, root: str) -> DataFrame:
    """One long daily series per segment and metric ('total', 'reputation')."""
    prepare(spark)
    return _series(spark, root)


def trim_unsettled(spark: SparkSession, root: str) -> DataFrame:
    """Settled days of every series: the still-loading tail is dropped."""
    prepare(spark)
    return P.settled_rows(_series(spark, root))


def monthly_peak(spark: SparkSession, root: str) -> DataFrame:
    """Highest month-to-date revenue per series and month over settled rows."""
    prepare(spark)
    peaks = P.monthly_peaks(P.settled_rows(_series(spark, root)))
    return peaks.select(*P.SERIES, "year", "month", "peak_cum", "peak_day", "n_settled")


def last_settled_row(spark: SparkSession, root: str) -> DataFrame:
    """The latest settled row of each series."""
    prepare(spark)
    return P.last_settled(P.settled_rows(_series(spark, root)))


def month_workdays(spark: SparkSession, root: str) -> DataFrame:
    """Working days per calendar month."""
    prepare(spark)
    return _month_workdays(read_table(spark, root, "work_calendar"))


def reporting_period(spark: SparkSession, root: str) -> DataFrame:
    """The month each working run day reports on."""
    prepare(spark)
    return _reporting_period(read_table(spark, root, "work_calendar"))


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    """Date parts of every calendar date."""
    prepare(spark)
    return calendar_parts(read_table(spark, root, "work_calendar"))


def best_year(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per series and calendar month, the earlier year with the highest month-to-date revenue."""
    prepare(spark)
    period = _period(spark, root, as_of)
    # The reporting year of a day off is still well defined by its calendar month.
    year = period.year if period else int(as_of[:4])
    best = P.best_years(P.settled_rows(_series(spark, root)), year)
    return best.select(*P.SERIES, "month", F.col("best_year").cast("int").alias("best_year"), "peak_cum")


def data_freshness(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per series, the latest settled day of the reporting month and its workday number."""
    prepare(spark)
    period = _or_placeholder(_period(spark, root, as_of))
    return P.data_freshness(P.flag_settled(_series(spark, root)), period.year, period.month)


def peak_point(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per series, the month-to-date peak of the reporting month and the first workday reaching it."""
    prepare(spark)
    period = _or_placeholder(_period(spark, root, as_of))
    return P.peak_point(P.settled_rows(_series(spark, root)), period.year, period.month)


def forecast_horizon(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per series, the days of the reporting month still to forecast, with the model features."""
    prepare(spark)
    period = _or_placeholder(_period(spark, root, as_of))
    return P.forecast_horizon(P.flag_settled(_series(spark, root)), period.year, period.month)


def budget_for_period(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The budget of the reporting month for each revenue series and metric."""
    prepare(spark)
    period = _period(spark, root, as_of)
    p = _or_placeholder(period)
    segments = read_table(spark, root, "revenue_daily").select("segment_id")
    budgets = P.budget_for_period(segments, read_table(spark, root, "month_budget"), p.year, p.month)
    return _when_working(budgets, period)


def budget_catch_up(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """What each series must still earn per workday to meet the month's budget, and whether an earlier month's end brought that much."""
    prepare(spark)
    p = _or_placeholder(_period(spark, root, as_of))
    sizes = _month_workdays(read_table(spark, root, "work_calendar"))
    return P.budget_catch_up(P.settled_rows(_series(spark, root)), budget_for_period(spark, root, as_of), sizes, p.year, p.month, p.workdays)


def pacing_report(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per series and workday of the reporting month: current against best earlier year, and budget shares."""
    prepare(spark)
    period = _period(spark, root, as_of)
    p = _or_placeholder(period)
    budgets = P.month_budgets(read_table(spark, root, "month_budget"), p.year, p.month)
    return _when_working(P.pacing_rows(P.flag_settled(_series(spark, root)), budgets, p.year, p.month), period)


def pacing_headline(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per series, the headline figures of the pacing chart."""
    prepare(spark)
    period = _period(spark, root, as_of)
    p = _or_placeholder(period)
    budgets = P.month_budgets(read_table(spark, root, "month_budget"), p.year, p.month)
    report = _when_working(P.pacing_rows(P.flag_settled(_series(spark, root)), budgets, p.year, p.month), period)
    return P.headline(report, period.workdays if period else None)


def with_totals_row(spark: SparkSession, root: str) -> DataFrame:
    """The budget table with a totals row of its money columns."""
    prepare(spark)
    return reshape.with_totals_row(read_table(spark, root, "month_budget"), ["total_budget", "reputation_budget"])


def model_registry(spark: SparkSession, models: str | None = None) -> str:
    """The folder of fitted models: ``models``, or one below the checkpoint root that all runs share."""
    return (models or f"{checkpoint_root(spark)}/pacing/models").rstrip("/")


def train_revenue_model(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, models: str | None = None) -> DataFrame:
    """Fit each metric's revenue model on settled history and score it on the month before the reporting month.

    The fitted models are kept in the registry ``models`` (by default below
    the checkpoint folder), where a run over the same data finds them.
    """
    prepare(spark)
    period = _period(spark, root, as_of)
    p = period or Period(as_of, 0, int(as_of[:4]), int(as_of[5:7]), None)
    hold_year, hold_month = p.previous
    settled = P.settled_rows(_series(spark, root)).checkpoint()
    holdout_start = F.make_date(F.lit(hold_year), F.lit(hold_month), F.lit(1))
    train = settled.where(F.col("day") < holdout_start)
    holdout = settled.where(P.in_month(hold_year, hold_month))
    results = None
    for metric, model in fitted_models(train, P.METRIC_COLUMNS, model_registry(spark, models)).items():
        rows = train.where(F.col("metric") == metric).agg(F.count(F.lit(1)).alias("train_rows")).withColumn("metric", F.lit(metric))
        errors = FC.holdout_errors(model, holdout).withColumn("metric", F.lit(metric))
        row = rows.join(errors, "metric")
        results = row if results is None else results.unionByName(row)
    return results.select("metric", "train_rows", "holdout_rows", "model_mae", "baseline_mae")


def pacing_forecast(
    spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, models: str | None = None, saved: str | None = None
) -> DataFrame:
    """Forecast the rest of the reporting month per series, accumulated from the last settled month-to-date value.

    One model per metric is fitted on the settled rows of all series and
    kept in the registry ``models``, so a later forecast over the same rows
    fits nothing.  With ``saved`` (a version folder written earlier) those
    models are used, whatever they were fitted on.
    """
    prepare(spark)
    period = _period(spark, root, as_of)
    p = _or_placeholder(period)
    forecast = _forecast(spark, P.flag_settled(_series(spark, root)).checkpoint(), p, models, saved)
    return _when_working(forecast, period)


def _forecast(spark: SparkSession, flagged: DataFrame, p: Period, models: str | None, saved: str | None) -> DataFrame:
    settled = flagged.where("settled").drop("settled")
    horizon = P.forecast_horizon(flagged, p.year, p.month)
    anchors = P.last_settled(settled.where(P.in_month(p.year, p.month)))
    if saved:
        fitted = {metric: FC.RevenueModel.load(spark, saved, metric) for metric in P.METRIC_COLUMNS}
    else:
        fitted = fitted_models(settled, P.METRIC_COLUMNS, model_registry(spark, models))
    predicted = None
    for metric, model in fitted.items():
        scored = model.predict(horizon.where(F.col("metric") == metric))
        predicted = scored if predicted is None else predicted.unionByName(scored)
    return FC.accumulate_forecast(predicted, anchors)


def forecast_backtest(
    spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, cut_workdays: tuple[int, ...] = (5, 10, 15), months: int = 12, models: str | None = None
) -> DataFrame:
    """How well the month-end forecast would have done at several workdays of the months before the reporting month.

    The daily profile of each metric is fitted on the days before the first of these months; the levels of a series are
    those at each cut.  So no amount dated after a cut, in any series, reaches its forecast.
    """
    prepare(spark)
    period = _period(spark, root, as_of)
    p = period or Period(as_of, 0, int(as_of[:4]), int(as_of[5:7]), None)
    last = 12 * p.year + p.month - 1
    replayed = [divmod(m, 12) for m in range(last - months, last)]
    replayed = [(year, month + 1) for year, month in replayed]
    settled = P.settled_rows(_series(spark, root)).checkpoint()
    # Settled or not is decided by later rows too, so the profile takes every amount before the first month.
    train = _series(spark, root).where(F.col("amount").isNotNull() & (F.col("day") < F.make_date(*map(F.lit, (*replayed[0], 1)))))
    cuts = FC.forecast_cuts(settled, replayed, list(cut_workdays))
    calendar = read_table(spark, root, "work_calendar")
    found = None
    for metric, model in fitted_models(train, P.METRIC_COLUMNS, model_registry(spark, models)).items():
        part = FC.backtest(cuts.where(F.col("metric") == metric), calendar, model.pipeline)
        found = part if found is None else found.unionByName(part)
    return found


def revenue_export_load(spark: SparkSession, root: str) -> DataFrame:
    """Load the saved daily revenue report: accepted rows as a typed table, rejected rows quarantined with a reason.

    Both tables are written to a new folder below the checkpoint root; the
    accepted table is returned.
    """
    prepare(spark)
    work = run_dir(spark, "revenue_export")
    calendar = read_table(spark, root, "work_calendar")
    return load_revenue_export(spark, table_path(root, "revenue_daily"), calendar, f"{work}/accepted", f"{work}/quarantine")


def pacing_chart(
    spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, models: str | None = None, saved: str | None = None
) -> DataFrame:
    """The table behind the pacing chart: per series and workday, actuals, best year, forecast and budget shares."""
    prepare(spark)
    checkpoint_root(spark)
    period = _period(spark, root, as_of)
    p = _or_placeholder(period)
    budgets = P.month_budgets(read_table(spark, root, "month_budget"), p.year, p.month)
    # The report, the model fit and the horizon all read the flagged series; compute it once.
    flagged = P.flag_settled(_series(spark, root)).checkpoint()
    report = P.pacing_rows(flagged, budgets, p.year, p.month)
    forecast = _forecast(spark, flagged, p, models, saved)
    chart = P.attach_forecast(report, forecast, budgets)
    return _when_working(chart, period).orderBy(*P.SERIES, "workday")


def pacing_chart_texts(
    spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, models: str | None = None, saved: str | None = None
) -> DataFrame:
    """Per series, the texts on the pacing chart: line labels, headline with its deviation, and forecast label."""
    prepare(spark)
    checkpoint_root(spark)
    period = _period(spark, root, as_of)
    p = _or_placeholder(period)
    budgets = P.month_budgets(read_table(spark, root, "month_budget"), p.year, p.month)
    flagged = P.flag_settled(_series(spark, root)).checkpoint()
    figures = P.headline(P.pacing_rows(flagged, budgets, p.year, p.month), period.workdays if period else None)
    forecast = _forecast(spark, flagged, p, models, saved)
    return _when_working(P.chart_texts(figures, forecast, p.year, p.month), period)
