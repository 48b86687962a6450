"""Grouped A/B test statistics over tracked events.

Spark reduces each experiment arm to counts, means and variances (partial
aggregates, so a huge arm costs no more than a small one); the test formulas
then run as column expressions on one row per experiment, and only the tail
probability crosses to Python (:mod:`ledgerline.functions.stats`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.stats import power_constant, t_test_p_value, z_test_p_value

ALPHA = 0.05
# d for alpha 0.05 and power 0.8, the root of Phi(d - z) + Phi(-d - z) = power.
DEFAULT_POWER_D = 2.801581787013578
ABSOLUTE_EFFECTS = (0.01, 0.02, 0.03, 0.05)
RELATIVE_EFFECTS = (0.05, 0.1, 0.2)
VALUE_EVENT = "view"
SUCCESS_EVENT = "booking"


def experiment_rows(events: DataFrame) -> DataFrame:
    """Rows inside an experiment, each delivered event once; repeated deliveries are copies of the whole row."""
    rows = events.where(F.col("exp_id").isNotNull() & F.col("exp_arm").isNotNull()).select(
        "event_id", "exp_id", "exp_arm", "user_id", "event_type", "value", "event_date"
    )
    return rows.distinct()


def value_sample(rows: DataFrame) -> Column:
    """The value of a row when it belongs to the time-on-page sample, else NULL."""
    return F.when(F.col("event_type") == VALUE_EVENT, F.col("value"))


def group_summary(rows: DataFrame) -> DataFrame:
    """Per experiment arm: events, users, converted users, conversion, and the value sample's moments.

    Users are reduced per (experiment, arm, user) first; partial aggregation
    collapses the anonymous NULL user, the largest group, on the map side.
    The sample's mean and variance come from the values themselves, so a
    constant sample has a variance of exactly 0.
    """
    arm = ["exp_id", "exp_arm"]
    value = value_sample(rows)
    values = rows.groupBy(*arm).agg(
        F.count(F.lit(1)).alias("events"),
        F.count(value).alias("n_values"),
        F.avg(value).alias("mean_value"),
        F.when(F.count(value) >= 2, F.var_samp(value)).alias("var_value"),
    )
    booked = (F.col("event_type") == SUCCESS_EVENT).cast("int")
    per_user = rows.groupBy(*arm, "user_id").agg(F.max(booked).alias("_conv"))
    known = F.col("user_id").isNotNull()
    users = per_user.groupBy(*arm).agg(
        F.count_if(known).alias("users"),
        F.coalesce(F.sum(F.when(known, F.col("_conv"))), F.lit(0)).cast("bigint").alias("converted"),
    )
    return values.join(users, arm).select(
        *arm,
        "events",
        "users",
        "converted",
        F.try_divide(F.col("converted").cast("double"), F.col("users").cast("double")).alias("conversion_rate"),
        "n_values",
        "mean_value",
        "var_value",
    )


def _arms(summary: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per experiment with both arms 'a' and 'b', their columns suffixed _a and _b."""
    both = summary.where(F.col("exp_arm").isin("a", "b"))
    aggs = [F.max(F.when(F.col("exp_arm") == arm, F.col(c))).alias(f"{c}_{arm}") for c in columns for arm in ("a", "b")]
    seen = [F.max((F.col("exp_arm") == arm).cast("int")).alias(f"has_{arm}") for arm in ("a", "b")]
    return both.groupBy("exp_id").agg(*aggs, *seen).where((F.col("has_a") == 1) & (F.col("has_b") == 1)).drop("has_a", "has_b")


def _reject_flag(p: Column, alpha: float = ALPHA) -> Column:
    return F.when(p.isNotNull(), p < F.lit(alpha))


def ttest_one_sample(summary: DataFrame, mu: float = 30.0, alpha: float = ALPHA) -> DataFrame:
    """One-sample t-test of each arm's mean value against ``mu``."""
    n, mean, var = F.col("n_values"), F.col("mean_value"), F.col("var_value")
    ok = (n >= 2) & (var > 0)
    t = F.when(ok, (mean - F.lit(mu)) / (F.sqrt(var) / F.sqrt(n.cast("double"))))
    df = (n - 1).cast("double")
    rows = summary.where(n > 0).select("exp_id", "exp_arm", n.alias("n"), mean.alias("mean"), t.alias("t"), df.alias("df"))
    p = t_test_p_value(F.col("t"), F.col("df"))
    return rows.select("*", p.alias("p_value")).select("*", _reject_flag(F.col("p_value"), alpha).alias("reject"))


def ttest_two_sample(summary: DataFrame, equal_var: bool = True, alpha: float = ALPHA) -> DataFrame:
    """Two-sample t-test of arm a against arm b: pooled variance, or Welch's test when ``equal_var`` is false."""
    arms = _arms(summary.where(F.col("n_values") > 0), ["n_values", "mean_value", "var_value"])
    na, nb = F.col("n_values_a").cast("double"), F.col("n_values_b").cast("double")
    ma, mb = F.col("mean_value_a"), F.col("mean_value_b")
    va, vb = F.col("var_value_a"), F.col("var_value_b")
    enough = (na >= 2) & (nb >= 2)
    if equal_var:
        pooled = ((na - 1) * va + (nb - 1) * vb) / (na + nb - 2)
        ok = enough & (pooled > 0)
        t = F.when(ok, (ma - mb) / F.sqrt(pooled * (F.lit(1.0) / na + F.lit(1.0) / nb)))
        df = na + nb - 2
    else:
        sa, sb = va / na, vb / nb
        ok = enough & ((va > 0) | (vb > 0))
        t = F.when(ok, (ma - mb) / F.sqrt(sa + sb))
        df = F.when(ok, (sa + sb) * (sa + sb) / (sa * sa / (na - 1) + sb * sb / (nb - 1)))
    rows = arms.select(
        "exp_id",
        F.col("n_values_a").alias("n_a"),
        F.col("n_values_b").alias("n_b"),
        ma.alias("mean_a"),
        mb.alias("mean_b"),
        t.alias("t"),
        df.alias("df"),
    )
    p = t_test_p_value(F.col("t"), F.col("df"))
    return rows.select("*", p.alias("p_value")).select("*", _reject_flag(F.col("p_value"), alpha).alias("reject"))


def pooled_z(na: Column, nb: Column, xa: Column, xb: Column) -> Column:
    """The z statistic of two proportions xa/na and xb/nb with pooled proportion; NULL where it is not defined."""
    na, nb, xa, xb = (c.cast("double") for c in (na, nb, xa, xb))
    p = F.try_divide(xa + xb, na + nb)
    ok = (na > 0) & (nb > 0) & (p > 0) & (p < 1)
    return F.when(ok, (xa / na - xb / nb) / F.sqrt(p * (F.lit(1.0) - p) * (F.lit(1.0) / na + F.lit(1.0) / nb)))


def ztest_proportions(summary: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Two-proportion z-test of conversion, arm a against arm b, with pooled proportion."""
    arms = _arms(summary, ["users", "converted"])
    z = pooled_z(F.col("users_a"), F.col("users_b"), F.col("converted_a"), F.col("converted_b"))
    rows = arms.select(
        "exp_id",
        F.col("users_a").alias("n_a"),
        F.col("users_b").alias("n_b"),
        F.col("converted_a").alias("x_a"),
        F.col("converted_b").alias("x_b"),
        z.alias("z"),
    )
    pv = z_test_p_value(F.col("z"))
    return rows.select("*", pv.alias("p_value")).select("*", _reject_flag(F.col("p_value"), alpha).alias("reject"))


def paired_differences(rows: DataFrame, before: tuple[str, str], after: tuple[str, str]) -> DataFrame:
    """Per experiment and user, mean value in ``before`` minus mean value in ``after`` (date ranges, inclusive)."""
    value = value_sample(rows)
    day = F.col("event_date")
    in_before = day.between(F.lit(before[0]).cast("date"), F.lit(before[1]).cast("date"))
    in_after = day.between(F.lit(after[0]).cast("date"), F.lit(after[1]).cast("date"))
    per_user = rows.where(F.col("user_id").isNotNull() & value.isNotNull()).groupBy("exp_id", "user_id").agg(
        F.avg(F.when(in_before, value)).alias("before"), F.avg(F.when(in_after, value)).alias("after")
    )
    return per_user.where(F.col("before").isNotNull() & F.col("after").isNotNull()).select(
        "exp_id", "user_id", (F.col("before") - F.col("after")).alias("d")
    )


def ttest_paired(pairs: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Paired t-test: the per-user differences against zero."""
    agg = pairs.groupBy("exp_id").agg(
        F.count(F.lit(1)).alias("n_pairs"), F.avg("d").alias("mean_diff"), F.stddev_samp("d").alias("s_d")
    )
    n = F.col("n_pairs")
    ok = (n >= 2) & (F.col("s_d") > 0)
    t = F.when(ok, F.col("mean_diff") / (F.col("s_d") / F.sqrt(n.cast("double"))))
    rows = agg.select("exp_id", "n_pairs", "mean_diff", t.alias("t"), (n - 1).cast("double").alias("df"))
    p = t_test_p_value(F.col("t"), F.col("df"))
    return rows.select("*", p.alias("p_value")).select("*", _reject_flag(F.col("p_value"), alpha).alias("reject"))


def _power_d(alpha: float, power: float) -> float:
    return DEFAULT_POWER_D if (alpha, power) == (0.05, 0.8) else power_constant(alpha, power)


def sample_sizes(
    baseline: DataFrame,
    effects: Sequence[float],
    relative: bool,
    alpha: float = ALPHA,
    power: float = 0.8,
    ratio: float = 1.0,
) -> DataFrame:
    """Group sizes to detect each effect in ``effects`` from the baseline rate ``p1`` of each row.

    Absolute effects use ``p2 = p1 + mde`` and truncate n1; relative effects
    use ``p2 = p1 (1 + mde)`` and round n1 half to even.  The effect grid is
    a literal array exploded per row, not a join.
    """
    d = _power_d(alpha, power)
    grid = baseline.select("*", F.explode(F.array(*[F.lit(float(e)) for e in effects])).alias("mde"))
    p1 = F.col("p1")
    p2 = p1 * (F.lit(1.0) + F.col("mde")) if relative else p1 + F.col("mde")
    grid = grid.withColumn("p2", p2)
    h = F.lit(2.0) * F.asin(F.sqrt(F.col("p2"))) - F.lit(2.0) * F.asin(F.sqrt(p1))
    ok = p1.isNotNull() & (F.col("p2") <= 1) & (F.col("p2") >= 0) & (p1 >= 0) & (h != 0)
    raw = F.pow(F.lit(d) / h, F.lit(2.0)) * F.lit(1.0 + 1.0 / ratio)
    n1 = F.when(ok, F.rint(raw) if relative else F.floor(raw)).cast("bigint")
    sized = grid.withColumn("n1", n1)
    n2 = (F.col("n1") * F.lit(ratio)).cast("bigint")
    return sized.withColumn("n2", n2).withColumn("total", F.col("n1") + F.col("n2"))


def monthly_traffic(events: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Distinct users per experiment (either arm) with rows in [first_day, last_day]."""
    rows = events.where(
        F.col("exp_id").isNotNull()
        & F.col("exp_arm").isNotNull()
        & F.col("user_id").isNotNull()
        & F.col("event_date").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))
    )
    per_user = rows.groupBy("exp_id", "user_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_user.groupBy("exp_id").agg(F.count(F.lit(1)).alias("traffic"))


def duration_days(total: Column, traffic: Column, month_days: int = 30) -> Column:
    """Days to collect ``total`` units from ``traffic`` per month, rounded half to even; NULL without traffic."""
    per_day = traffic.cast("double") / F.lit(float(month_days))
    return F.when((traffic > 0) & total.isNotNull(), F.rint(total.cast("double") / per_day)).cast("bigint")


def daily_progress(events: DataFrame, mde: float = 0.03, alpha: float = ALPHA) -> DataFrame:
    """Per experiment and calendar day, users and conversion test so far, and the verdict once the planned size is reached.

    The plan is the group size that detects an absolute lift of ``mde``.  The verdict falls on the first day with that
    many users in both arms and stays; a test stopped as soon as p is small would find too many effects.

    Events are reduced to the days on which each user first appeared and first booked in either arm, so every later
    step works on one row per experiment and day.  Repeated events change nothing.
    """
    rows = events.where(F.col("exp_id").isNotNull() & F.col("exp_arm").isin("a", "b"))
    arm, booked = F.col("exp_arm"), F.col("event_type") == SUCCESS_EVENT
    day = lambda when: F.min(F.when(when, F.col("event_date")))
    users = rows.groupBy("exp_id", "user_id").agg(
        F.min("event_date").alias("first"), F.max("event_date").alias("last"), day(arm == "a").alias("users_a"), day(arm == "b").alias("users_b"),
        day((arm == "a") & booked).alias("converted_a"), day((arm == "b") & booked).alias("converted_b"),
    )
    spans = users.groupBy("exp_id").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.max("users_a").alias("a"), F.max("users_b").alias("b"))
    days = spans.where("a is not null and b is not null").select("exp_id", F.explode(F.sequence("first", "last")).alias("day"))
    in_both = F.when(F.col("users_a").isNotNull() & F.col("users_b").isNotNull(), F.greatest("users_a", "users_b"))
    counted = ["users_a", "users_b", "users_both", "converted_a", "converted_b"]
    firsts = users.where("user_id is not null").withColumn("users_both", in_both)
    firsts = firsts.select("exp_id", F.inline(F.array(*[F.struct(F.col(c).alias("day"), F.lit(c).alias("what")) for c in counted])))
    new = firsts.where("day is not null").groupBy("exp_id", "day").agg(*[F.count_if(F.col("what") == c).alias(c) for c in counted])

    of_test = Window.partitionBy("exp_id").orderBy("day")
    so_far, whole = of_test.rowsBetween(Window.unboundedPreceding, Window.currentRow), Window.partitionBy("exp_id")
    known = days.join(new, ["exp_id", "day"], "left")
    rate = F.try_divide(F.sum("converted_a").over(whole).cast("double"), F.sum("users_a").over(whole).cast("double"))
    known = known.select("exp_id", "day", rate.alias("p1"), *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in counted])
    known = sample_sizes(known, [mde], relative=False).withColumn("z", pooled_z(*map(F.col, ("users_a", "users_b", "converted_a", "converted_b"))))
    reached = F.coalesce((F.col("users_a") >= F.col("n1")) & (F.col("users_b") >= F.col("n1")), F.lit(False))
    known = known.select("*", z_test_p_value(F.col("z")).alias("p_value"), reached.alias("size_reached"))
    verdict = F.when(F.col("size_reached"), F.struct(_reject_flag(F.col("p_value"), alpha).alias("reject")))
    return known.select(
        "exp_id", "day", "users_a", "users_b", "users_both", "z", "p_value", F.col("n1").alias("planned_size"), "size_reached",
        F.first(verdict, ignorenulls=True).over(so_far)["reject"].alias("reject"),
    )
