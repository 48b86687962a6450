"""Experiment statistics against textbook values on two five-row example samples."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import experiments as X
from ledgerline.operators import reshape

AGES_A = [27, 23, 32, 30, 33]
AGES_B = [22, 23, 30, 20, 23]
WEIGHT_MAY = [52, 67, 58, 76, 49]
WEIGHT_NOV = [53, 58, 59, 79, 51]

EVENT_SCHEMA = "event_id bigint, exp_id bigint, exp_arm string, user_id bigint, event_type string, value double, event_date date"


def _rows(spark, samples):
    """Event rows: one 'view' per sample value, each from its own user."""
    rows, eid = [], 0
    for arm, values in samples.items():
        for v in values:
            eid += 1
            rows.append((eid, 1, arm, eid, "view", float(v), dt.date(2026, 12, 1)))
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def test_one_sample_t(spark):
    got = X.ttest_one_sample(X.group_summary(_rows(spark, {"a": AGES_A})), mu=31).collect()[0]
    assert got["t"] == pytest.approx(-1.100964, abs=1e-6)
    assert got["df"] == 4
    assert got["p_value"] == pytest.approx(0.332711, abs=1e-6)
    assert got["reject"] is False


def test_two_sample_pooled_and_welch(spark):
    summary = X.group_summary(_rows(spark, {"a": AGES_A, "b": AGES_B}))
    pooled = X.ttest_two_sample(summary, equal_var=True).collect()[0]
    assert pooled["t"] == pytest.approx(2.175722, abs=1e-6)
    assert pooled["df"] == 8
    assert pooled["p_value"] == pytest.approx(0.061270, abs=1e-6)
    welch = X.ttest_two_sample(summary, equal_var=False).collect()[0]
    assert welch["df"] == pytest.approx(7.959391, abs=1e-6)
    assert welch["p_value"] == pytest.approx(0.061440, abs=1e-6)


def test_paired_t(spark):
    rows, eid = [], 0
    for user, (before, after) in enumerate(zip(WEIGHT_MAY, WEIGHT_NOV)):
        for value, day in ((before, dt.date(2026, 12, 3)), (after, dt.date(2026, 12, 20))):
            eid += 1
            rows.append((eid, 1, "a", user, "view", float(value), day))
    pairs = X.paired_differences(spark.createDataFrame(rows, EVENT_SCHEMA), ("2026-12-01", "2026-12-15"), ("2026-12-16", "2026-12-31"))
    got = X.ttest_paired(pairs).collect()[0]
    assert got["n_pairs"] == 5
    assert got["t"] == pytest.approx(0.183340, abs=1e-6)
    assert got["p_value"] == pytest.approx(0.863450, abs=1e-6)


def test_two_proportion_z(spark):
    summary = spark.createDataFrame(
        [(1, "a", 1156, 55), (1, "b", 1096, 74)], "exp_id bigint, exp_arm string, users bigint, converted bigint"
    )
    got = X.ztest_proportions(summary).collect()[0]
    assert got["z"] == pytest.approx(-2.035318, abs=1e-6)
    assert got["p_value"] == pytest.approx(0.041819, abs=1e-6)
    assert got["reject"] is True


@pytest.mark.parametrize(
    "relative, n1, n2, total, days",
    [(False, 1960, 5880, 7840, 8), (True, 47030, 141090, 188120, 188)],
)
def test_sample_size_and_duration(spark, relative, n1, n2, total, days):
    base = spark.createDataFrame([(1, 0.2)], "exp_id bigint, p1 double")
    sized = X.sample_sizes(base, [0.03], relative=relative, ratio=3)
    got = sized.select("n1", "n2", "total", X.duration_days(F.col("total"), F.lit(30000)).alias("days")).collect()[0]
    assert (got["n1"], got["n2"], got["total"], got["days"]) == (n1, n2, total, days)


def test_sizes_are_null_for_unreachable_or_zero_effects(spark):
    base = spark.createDataFrame([(1, 0.99), (2, None), (3, 0.0)], "exp_id bigint, p1 double")
    absolute = {r["exp_id"]: r["n1"] for r in X.sample_sizes(base, [0.05], relative=False).collect()}
    assert absolute[1] is None and absolute[2] is None
    relative = {r["exp_id"]: r["n1"] for r in X.sample_sizes(base, [0.1], relative=True).collect()}
    assert relative[3] is None


def test_degenerate_samples_give_null_tests(spark):
    single = X.ttest_one_sample(X.group_summary(_rows(spark, {"a": [5.0]})), mu=1).collect()[0]
    assert single["t"] is None and single["p_value"] is None and single["reject"] is None
    flat = X.ttest_two_sample(X.group_summary(_rows(spark, {"a": [2.0, 2.0], "b": [2.0, 2.0, 2.0]}))).collect()[0]
    assert flat["t"] is None and flat["reject"] is None


def test_repeated_delivery_counts_once(spark):
    rows = _rows(spark, {"a": AGES_A})
    twice = rows.unionByName(rows)
    got = X.group_summary(X.experiment_rows(twice)).collect()[0]
    assert got["events"] == 5 and got["n_values"] == 5 and got["users"] == 5


def test_totals_row_and_list_explosion(spark):
    people = spark.createDataFrame(
        [("a1", 27, ["right"], 226, 11), ("a2", 23, ["left"], 243, 15), ("a3", 32, ["right", "left"], 251, 0),
         ("a4", 30, ["right"], 189, 7), ("a5", 33, ["left", "right"], 247, 22)],
        "name string, ages bigint, strong_hand array<string>, work_days bigint, lateness bigint",
    )
    totals = reshape.with_totals_row(people, ["ages", "work_days", "lateness"]).collect()
    assert len(totals) == 6
    extra = [r for r in totals if r["name"] is None][0]
    assert (extra["ages"], extra["work_days"], extra["lateness"]) == (145, 1156, 55)
    assert reshape.explode_list(people, "strong_hand", "hand", ["name"]).count() == 7
    empty = spark.createDataFrame([("x", [])], "name string, strong_hand array<string>")
    assert reshape.explode_list(empty, "strong_hand", "hand", ["name"]).collect()[0]["hand"] is None


def test_constant_samples_have_no_t_test(spark):
    rows = [(i, 1, arm, i, "view", v) for i, (arm, v) in enumerate([("a", 30.1)] * 7 + [("b", 0.1)] * 7)]
    rows = spark.createDataFrame(rows, "event_id long, exp_id long, exp_arm string, user_id long, event_type string, value double")
    summary = X.group_summary(rows)
    assert [r["var_value"] for r in summary.collect()] == [0.0, 0.0]
    tests = [X.ttest_one_sample(summary), X.ttest_two_sample(summary), X.ttest_two_sample(summary, equal_var=False)]
    assert all(r["t"] is None and r["p_value"] is None and r["reject"] is None for t in tests for r in t.collect())


def test_traffic_needs_an_arm(spark):
    rows = spark.createDataFrame([(1, "a", 1), (1, None, 2)], "exp_id long, exp_arm string, user_id long").withColumn("event_date", F.lit("2026-12-05").cast("date"))
    assert [r["traffic"] for r in X.monthly_traffic(rows, "2026-12-01", "2026-12-31").collect()] == [1]
