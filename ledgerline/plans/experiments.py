"""Experiment jobs over the tracked events: arm summaries, tests and sample-size plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import experiments as X
from ledgerline.session import checkpoint_root, prepare
from ledgerline.sources import read_table

# The traffic month used for planning, and the two halves compared by the paired test.
TRAFFIC_MONTH = ("2026-12-02", "2026-12-31")
FIRST_HALF = ("2026-12-01", "2026-12-15")
SECOND_HALF = ("2026-12-16", "2026-12-31")


def _rows(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return X.experiment_rows(read_table(spark, root, "stat_events"))


def _summary(spark: SparkSession, root: str) -> DataFrame:
    return X.group_summary(_rows(spark, root))


def group_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per experiment arm: events, users, converted users, conversion and time-on-page moments."""
    return _summary(spark, root)


def ttest_one_sample(spark: SparkSession, root: str, mu: float = 30.0) -> DataFrame:
    """Per arm, a one-sample t-test of mean time on page against ``mu``."""
    return X.ttest_one_sample(_summary(spark, root), mu)


def ttest_two_sample(spark: SparkSession, root: str) -> DataFrame:
    """Per experiment, a pooled-variance two-sample t-test of time on page, arm a against b."""
    return X.ttest_two_sample(_summary(spark, root), equal_var=True)


def welch_ttest(spark: SparkSession, root: str) -> DataFrame:
    """Per experiment, Welch's t-test of time on page, arm a against b."""
    return X.ttest_two_sample(_summary(spark, root), equal_var=False)


def ztest_proportions(spark: SparkSession, root: str) -> DataFrame:
    """Per experiment, a pooled two-proportion z-test of conversion, arm a against b."""
    return X.ztest_proportions(_summary(spark, root))


def ttest_paired(spark: SparkSession, root: str) -> DataFrame:
    """Per experiment, a paired t-test of users' time on page, first half of December against the second."""
    return X.ttest_paired(X.paired_differences(_rows(spark, root), FIRST_HALF, SECOND_HALF))


def experiment_readout(spark: SparkSession, root: str) -> DataFrame:
    """Per experiment, both arms' conversion and time on page with their z-test and pooled t-test.

    The arm summary (one row per arm) is checkpointed, so the three parts of
    the readout read it instead of scanning the events three times.
    """
    checkpoint_root(spark)
    summary = _summary(spark, root).checkpoint()
    z = X.ztest_proportions(summary).select(
        "exp_id", "z", F.col("p_value").alias("z_p_value"), F.col("reject").alias("reject_conversion")
    )
    t = X.ttest_two_sample(summary, equal_var=True).select(
        "exp_id", "t", F.col("p_value").alias("t_p_value"), F.col("reject").alias("reject_value")
    )
    arms = X._arms(summary, ["users", "conversion_rate", "mean_value"])
    out = arms.join(z, "exp_id", "left").join(t, "exp_id", "left")
    return out.select(
        "exp_id",
        "users_a",
        "users_b",
        F.col("conversion_rate_a").alias("rate_a"),
        F.col("conversion_rate_b").alias("rate_b"),
        "z",
        "z_p_value",
        "reject_conversion",
        "mean_value_a",
        "mean_value_b",
        "t",
        "t_p_value",
        "reject_value",
    ).withColumnRenamed("mean_value_a", "mean_a").withColumnRenamed("mean_value_b", "mean_b")


def experiment_progress(spark: SparkSession, root: str) -> DataFrame:
    """Per experiment and day, users and conversion test so far, with a verdict only from the planned size on."""
    return X.daily_progress(read_table(prepare(spark), root, "stat_events"))


def _baseline(spark: SparkSession, root: str) -> DataFrame:
    checkpoint_root(spark)
    summary = _summary(spark, root).checkpoint()
    rates = summary.where(F.col("exp_arm") == "a").select("exp_id", F.col("conversion_rate").alias("p1"))
    # Every experiment gets a plan; one without an arm 'a' has no baseline, so its sizes are NULL.
    return summary.select("exp_id").distinct().join(rates, "exp_id", "left")


def _sizes(spark: SparkSession, root: str, relative: bool) -> DataFrame:
    effects = X.RELATIVE_EFFECTS if relative else X.ABSOLUTE_EFFECTS
    return X.sample_sizes(_baseline(spark, root), effects, relative=relative).select(
        "exp_id", "mde", "p1", "p2", "n1", "n2", "total"
    )


def sample_size_absolute(spark: SparkSession, root: str) -> DataFrame:
    """Group sizes to detect absolute conversion lifts, baseline measured per experiment."""
    return _sizes(spark, root, relative=False)


def sample_size_relative(spark: SparkSession, root: str) -> DataFrame:
    """Group sizes to detect relative conversion lifts, baseline measured per experiment."""
    return _sizes(spark, root, relative=True)


def _traffic(spark: SparkSession, root: str) -> DataFrame:
    return X.monthly_traffic(read_table(spark, root, "stat_events"), *TRAFFIC_MONTH)


def experiment_duration(spark: SparkSession, root: str) -> DataFrame:
    """Days each absolute-lift plan needs at the experiment's measured monthly traffic."""
    sizes = _sizes(spark, root, relative=False)
    joined = sizes.join(_traffic(spark, root), "exp_id", "left")
    traffic = F.coalesce(F.col("traffic"), F.lit(0)).cast("bigint")
    return joined.select("exp_id", "mde", "total", traffic.alias("traffic"), X.duration_days(F.col("total"), traffic).alias("days"))


def experiment_sizing_plan(spark: SparkSession, root: str) -> DataFrame:
    """Per experiment, sizes and days for a grid of absolute and relative effects."""
    base = _baseline(spark, root)
    absolute = X.sample_sizes(base, X.ABSOLUTE_EFFECTS, relative=False).withColumn("kind", F.lit("absolute"))
    relative = X.sample_sizes(base, X.RELATIVE_EFFECTS, relative=True).withColumn("kind", F.lit("relative"))
    plans = absolute.unionByName(relative).join(_traffic(spark, root), "exp_id", "left")
    traffic = F.coalesce(F.col("traffic"), F.lit(0))
    return plans.select(
        "exp_id", "kind", "mde", "p1", "n1", "n2", "total", X.duration_days(F.col("total"), traffic).alias("days")
    )
