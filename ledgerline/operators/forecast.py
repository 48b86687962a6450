"""Month-end revenue forecast: one gradient-boosted model per metric, shared by all series.

A day's amount is modelled as the series' level times a calendar profile:
``amount = level(series, weekday) * f(year, month, workday, days before
month end, weekday, days in data)``.  The level is the series' mean
training amount on that weekday (else its overall mean, else 1), computed by
Spark; ``f`` is an MLlib GBT fitted on the ratio ``amount / level`` over all
series at once, so the segment is never a feature and one model serves
series of any size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.calendar import weekday
from ledgerline.operators.pacing import FEATURES, SERIES

LEVEL_KEYS = [*SERIES, "weekday"]


def with_weekday(rows: DataFrame) -> DataFrame:
    return rows if "weekday" in rows.columns else rows.withColumn("weekday", weekday(F.col("day")))


def series_levels(train: DataFrame) -> DataFrame:
    """Per series and weekday: mean training amount, and the series' overall mean as a fallback."""
    rows = with_weekday(train).withColumn("amount", F.col("amount").cast("double"))
    per_weekday = rows.groupBy(*LEVEL_KEYS).agg(F.avg("amount").alias("weekday_mean"))
    overall = rows.groupBy(*SERIES).agg(F.avg("amount").alias("series_mean"))
    return per_weekday.join(overall, SERIES, "right")


def attach_level(rows: DataFrame, levels: DataFrame) -> DataFrame:
    """Add ``baseline`` (weekday mean, else series mean, else 0) and ``level`` (a positive scale)."""
    overall = levels.select(*SERIES, "series_mean").distinct()
    weekly = levels.select(*LEVEL_KEYS, "weekday_mean").where(F.col("weekday").isNotNull())
    joined = with_weekday(rows).join(weekly, LEVEL_KEYS, "left").join(overall, SERIES, "left")
    baseline = F.coalesce(F.col("weekday_mean"), F.col("series_mean"), F.lit(0.0))
    level = F.when(baseline > 0, baseline).when(F.col("series_mean") > 0, F.col("series_mean")).otherwise(F.lit(1.0))
    return joined.withColumn("baseline", baseline).withColumn("level", level).drop("weekday_mean", "series_mean")


@dataclass
class RevenueModel:
    """A fitted profile model of one metric and the series levels it scales by."""

    metric: str
    pipeline: PipelineModel
    levels: DataFrame

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``predicted_amount`` (double) to rows carrying the six features and the series keys."""
        scored = self.pipeline.transform(attach_level(rows, self.levels))
        return scored.withColumn("predicted_amount", F.col("prediction") * F.col("level")).drop("features", "prediction")

    def save(self, path: str) -> None:
        """Write the model under ``path``/metric; ``path`` must be new, so earlier models are never replaced."""
        self.pipeline.write().save(f"{path}/{self.metric}/pipeline")
        self.levels.write.mode("errorifexists").parquet(f"{path}/{self.metric}/levels")

    @classmethod
    def load(cls, spark: SparkSession, path: str, metric: str) -> RevenueModel:
        return cls(metric, PipelineModel.load(f"{path}/{metric}/pipeline"), spark.read.parquet(f"{path}/{metric}/levels"))


def fit_revenue_model(train: DataFrame, metric: str, seed: int = 42, max_iter: int = 100, max_depth: int = 2) -> RevenueModel:
    """Fit the profile model of ``metric`` on its settled training rows (all series).

    Shallow trees with absolute loss: the report has zero, negative and
    still-loading days, and the error that matters is the mean absolute one.
    """
    rows = with_weekday(train.where(F.col("metric") == metric))
    levels = series_levels(rows)
    labelled = attach_level(rows, levels).withColumn("label", F.col("amount").cast("double") / F.col("level"))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep")
    gbt = GBTRegressor(
        featuresCol="features", labelCol="label", maxIter=max_iter, maxDepth=max_depth, seed=seed, stepSize=0.05, lossType="absolute"
    )
    pipeline = Pipeline(stages=[assembler, gbt]).fit(labelled.select(*SERIES, *FEATURES, "label", "level"))
    return RevenueModel(metric, pipeline, levels)


def holdout_errors(model: RevenueModel, holdout: DataFrame) -> DataFrame:
    """Mean absolute error of the model and of the weekday-mean baseline on ``holdout`` rows."""
    scored = model.predict(holdout.where(F.col("metric") == model.metric))
    amount = F.col("amount").cast("double")
    return scored.agg(
        F.count(F.lit(1)).alias("holdout_rows"),
        F.avg(F.abs(amount - F.col("predicted_amount"))).alias("model_mae"),
        F.avg(F.abs(amount - F.col("baseline"))).alias("baseline_mae"),
    )


def forecast_cuts(settled: DataFrame, months: list[tuple[int, int]], cut_workdays: list[int]) -> DataFrame:
    """Per series, month and cut workday: what was known at the cut, how the month ended, and the levels at the cut.

    A cut is the month's latest settled row with that workday number, if a later one follows.  ``weekday_means`` (Monday
    first) and ``series_mean`` cover the amounts of the series up to the cut, all from one pass over its days.
    """
    so_far = Window.partitionBy(*SERIES).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    amount = F.col("amount").cast("double")
    rows = with_weekday(settled).select(
        *SERIES, "day", "year", "month", F.col("new_work_day_num").alias("workday"), "cum_amount",
        F.array(*[F.avg(F.when(F.col("weekday") == w, amount)).over(so_far) for w in range(7)]).alias("weekday_means"),
        F.avg(amount).over(so_far).alias("series_mean"),
    )
    wanted = F.struct("year", "month").isin(*[F.struct(F.lit(y).alias("year"), F.lit(m).alias("month")) for y, m in months])
    rows = rows.where(wanted & F.col("cum_amount").isNotNull())
    ends = rows.groupBy(*SERIES, "year", "month").agg(F.max_by(F.struct("day", "workday", "cum_amount"), "day").alias("last"))
    cuts = rows.where(F.col("workday").isin(cut_workdays)).groupBy(*SERIES, "year", "month", F.col("workday").alias("cut_workday")).agg(
        F.max_by(F.struct("day", "cum_amount", "weekday_means", "series_mean"), "day").alias("cut")
    )
    return cuts.join(ends, [*SERIES, "year", "month"]).where(F.col("cut.day") < F.col("last.day")).select(
        *SERIES, "year", "month", F.col("cut_workday").cast("int").alias("cut_workday"), F.col("cut.cum_amount").alias("known_total"),
        F.col("last.workday").cast("int").alias("last_workday"), F.col("last.cum_amount").alias("actual_total"), "cut.weekday_means", "cut.series_mean",
    )


def backtest(cuts: DataFrame, calendar: DataFrame, profile: PipelineModel, prior_workdays: int = 20) -> DataFrame:
    """Forecast the end of each month from each of its ``cuts`` (see :func:`forecast_cuts`).

    ``profile`` is the model of a day's amount as a multiple of the series' level; it must have been fitted on days
    before all cuts.  It predicts every working day of the month from the levels at the cut.  The days after the cut
    are then scaled by how the days before it turned out, against ``prior_workdays`` days as predicted.  Nothing
    dated after a cut takes part, not even which days have rows: the month's days come from the work calendar.
    """
    date, first = F.col("cal_date"), F.make_date(F.lit(2019), F.lit(1), F.lit(1))
    days = calendar.where("work_day_flag = 1").select(
        "year", "month", F.col("work_day_num").alias("new_work_day_num"), F.datediff(F.last_day(date), date).alias("days_before_month_end"),
        weekday(date).alias("weekday"), F.datediff(date, first).alias("days_in_data"),
    )
    keys = [*SERIES, "year", "month", "cut_workday"]
    level = F.coalesce(F.get("weekday_means", F.col("weekday")), F.col("series_mean"), F.lit(0.0))
    level = F.when(level > 0, level).when(F.col("series_mean") > 0, F.col("series_mean")).otherwise(1.0)
    rows = cuts.join(F.broadcast(days), ["year", "month"]).withColumn("level", level)  # a calendar has a row per date
    predicted = profile.transform(rows).withColumn("amount", F.col("prediction") * F.col("level"))
    before = F.col("new_work_day_num") <= F.col("cut_workday")
    sums = predicted.groupBy(*keys).agg(
        F.first("known_total").alias("known_total"), F.first("last_workday").alias("last_workday"), F.first("actual_total").alias("actual_total"),
        F.coalesce(F.sum(F.when(before, F.col("amount"))), F.lit(0.0)).alias("so_far"), F.coalesce(F.sum(F.when(~before, F.col("amount"))), F.lit(0.0)).alias("to_come"),
    )
    known, actual = F.col("known_total").cast("double"), F.col("actual_total").cast("double")
    turned_out = F.when(F.col("so_far") > 0, F.greatest(known, F.lit(0.0)) / F.col("so_far")).otherwise(1.0)
    scale = (turned_out * F.col("cut_workday") + prior_workdays) / (F.col("cut_workday") + prior_workdays)
    found = sums.withColumn("forecast_total", known + F.col("to_come") * scale)
    return found.select(
        *keys, "known_total", "last_workday", "actual_total", "forecast_total",
        F.when(actual != 0, (F.col("forecast_total") / actual - 1) * 100).alias("error_pct"),
    )


def accumulate_forecast(horizon: DataFrame, anchors: DataFrame) -> DataFrame:
    """Running month-to-date forecast from each series' anchor, plus the anchor rows themselves.

    ``horizon`` carries ``predicted_amount`` per unsettled day; ``anchors``
    holds the last settled row of the month (day, workday, cum_amount).
    A series without an anchor starts from 0.
    """
    w = Window.partitionBy(*SERIES).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    base = anchors.select(*SERIES, F.col("cum_amount").cast("double").alias("_anchor"))
    days = horizon.join(base, SERIES, "left").select(
        *SERIES,
        "day",
        F.col("new_work_day_num").alias("workday"),
        F.lit(False).alias("is_anchor"),
        F.col("predicted_amount"),
        (F.coalesce(F.col("_anchor"), F.lit(0.0)) + F.sum("predicted_amount").over(w)).alias("forecast_total"),
    )
    anchor_rows = anchors.select(
        *SERIES,
        "day",
        F.col("new_work_day_num").alias("workday"),
        F.lit(True).alias("is_anchor"),
        F.lit(None).cast("double").alias("predicted_amount"),
        F.col("cum_amount").cast("double").alias("forecast_total"),
    )
    return days.unionByName(anchor_rows).withColumn("workday", F.col("workday").cast("int"))
