"""Managers' loads as they were at a given time, from the assignment log and the dated holdings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.as_of import as_of
from ledgerline.operators.assignment import Rules


def _or_zero(column: str) -> Column:
    return F.coalesce(F.col(column), F.lit(0)).cast("bigint")


def _month_load(rows: DataFrame, renewal_load: DataFrame, date: str, orgs: str) -> DataFrame:
    """Add the renewal load ``orgs`` of the manager in the month of ``date``."""
    load = renewal_load.select(F.col("pm_id").alias("manager_id"), F.col("month").alias("_month"), orgs)
    return rows.withColumn("_month", F.trunc(date, "month")).join(load, ["manager_id", "_month"], "left").drop("_month")


def _holdings(history: DataFrame) -> DataFrame:
    return history.select(F.col("account_id").alias("manager_id"), "valid_from", "orgs").distinct()


def daily_load(log: DataFrame, history: DataFrame, renewal_load: DataFrame, rules: Rules | None = None) -> DataFrame:
    """Per manager and day with assignments: the load against each limit, limits reached, and how often rules were skipped.

    Of several entries of a deal on one day, the latest counts (by time, then entry id); repeated rows count once.
    """
    rules = rules or Rules()
    latest = log.groupBy("crm_deal_id", F.to_date("ts").alias("day")).agg(
        F.max_by(F.struct("manager_id", "orgs_in_deal", "start_date", "end_date", "unapplied_filters"), F.struct("ts", "entry_id")).alias("entry")
    )
    entries = latest.select("day", "entry.*")
    entries = _month_load(_month_load(entries, renewal_load, "start_date", "start_month_orgs"), renewal_load, "end_date", "end_month_orgs")
    names = ["skipped_start_month", "skipped_end_month", "skipped_total", "skipped_today", "skipped_novice"]
    loads = entries.groupBy("manager_id", "day").agg(
        F.count(F.lit(1)).alias("deals"), F.sum("orgs_in_deal").alias("today_orgs"),
        F.max("start_month_orgs").alias("start_month_orgs"), F.max("end_month_orgs").alias("end_month_orgs"),
        *[F.count_if(F.array_contains("unapplied_filters", label)).alias(name) for name, label in zip(names, rules.labels, strict=True)],
    )
    loads = as_of(loads, _holdings(history), ["manager_id"], "day", "valid_from", F.col("orgs"), "orgs")
    totals = {
        "start_month_load": (_or_zero("start_month_orgs"), rules.start_month), "end_month_load": (_or_zero("end_month_orgs"), rules.end_month),
        "total_load": (_or_zero("orgs"), rules.total), "today_orgs": (F.lit(0), rules.today),
    }
    reached = F.array(*[F.when(F.col("today_orgs") + held >= limit, F.lit(label)) for (held, limit), label in zip(totals.values(), rules.labels)])
    return loads.select(
        "manager_id", "day", "deals", "today_orgs", *[(F.col("today_orgs") + totals[c][0]).alias(c) for c in list(totals)[:3]],
        F.array_compact(reached).alias("limits_reached"), *names,
    )


def load_changes(log: DataFrame) -> DataFrame:
    """The log as changes of managers' loads: (day, manager_id, crm_deal_id, ts, orgs).

    An entry adds its organizations to the manager; the deal's next entry on that day takes them away again.
    """
    entries = log.select("entry_id", "crm_deal_id", "ts", "manager_id", "orgs_in_deal").distinct().withColumn("day", F.to_date("ts"))
    following = F.lead("ts").over(Window.partitionBy("crm_deal_id", "day").orderBy("ts", "entry_id"))
    steps = F.array(F.struct(F.col("ts"), F.col("orgs_in_deal").alias("orgs")), F.struct(F.col("following").alias("ts"), (-F.col("orgs_in_deal")).alias("orgs")))
    changes = entries.withColumn("following", following).select("day", "manager_id", "crm_deal_id", F.inline(steps))
    return changes.where(F.col("ts").isNotNull())


def _load_before(rows: DataFrame, changes: DataFrame, on: list[str], name: str) -> DataFrame:
    """Add the sum of all changes before each row's ``ts`` that agree with it in ``on``."""
    line = Window.partitionBy(*on).orderBy("ts").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = changes.groupBy(*on, "ts").agg(F.sum("orgs").alias("orgs")).withColumn("orgs", F.sum("orgs").over(line))
    return as_of(rows, running, on, "ts", "ts", F.col("orgs"), name, before=True)


def shortlist(requests: DataFrame, log: DataFrame, history: DataFrame, renewal_load: DataFrame, first_log: DataFrame, rules: Rules | None = None) -> DataFrame:
    """Per request, the managers that the load rules leave, given the assignments logged that day before it.

    ``requests`` holds request_id, crm_deal_id, managers, ts, start_date, end_date and orgs_in_deal; ``first_log`` each
    manager's first account log entry (manager_id, first_ts).  Managers without holdings up to that day are no
    candidates.  What the request's own deal was assigned earlier that day does not count.  A rule that nobody
    left would pass is skipped.
    """
    rules = rules or Rules()
    rows = requests.select("*", F.to_date("ts").alias("day"), F.explode(F.array_distinct("managers")).alias("manager_id")).drop("managers")
    rows = as_of(rows, _holdings(history), ["manager_id"], "day", "valid_from", F.coalesce("orgs", F.lit(0)), "total").where("total is not null")
    changes = load_changes(log)
    rows = _load_before(rows, changes, ["day", "manager_id"], "today")
    rows = _load_before(rows, changes, ["day", "manager_id", "crm_deal_id"], "own")
    rows = _month_load(_month_load(rows, renewal_load, "start_date", "start_month_orgs"), renewal_load, "end_date", "end_month_orgs")
    rows = rows.join(first_log, "manager_id", "left")
    added = _or_zero("today") - _or_zero("own") + F.col("orgs_in_deal")
    novice = F.coalesce(F.datediff("day", F.to_date("first_ts")) < rules.novice_days, F.lit(False))
    passes = F.array(
        _or_zero("start_month_orgs") + added <= rules.start_month, _or_zero("end_month_orgs") + added <= rules.end_month,
        F.col("total") + added <= rules.total, added <= rules.today, novice,
    )
    # Skipping every rule that nobody left passes leaves those with the greatest list of passes.
    candidates = rows.groupBy("request_id").agg(F.collect_list(F.struct(passes.alias("passes"), "manager_id")).alias("all"), F.max(passes).alias("best"))
    left = F.transform(F.filter("all", lambda c: c["passes"] == F.col("best")), lambda c: c["manager_id"])
    skipped = F.array_compact(F.array(*[F.when(~F.get("best", F.lit(i)), F.lit(label)) for i, label in enumerate(rules.labels)]))
    found = candidates.select("request_id", F.array_sort(left).alias("managers_left"), skipped.alias("skipped_rules"))
    return requests.select("request_id", "crm_deal_id").join(found, "request_id", "left").select(
        "request_id", "crm_deal_id", F.coalesce("managers_left", F.array().cast("array<bigint>")).alias("managers_left"),
        F.coalesce("skipped_rules", F.array().cast("array<string>")).alias("skipped_rules"),
    )


def unlisted_breaches(log: DataFrame, history: DataFrame, renewal_load: DataFrame, first_log: DataFrame, rules: Rules | None = None) -> DataFrame:
    """Logged assignments that broke a load rule which the log does not list as skipped, as overlapping calls do.

    Entries count in order of time, then entry id; repeated rows count once.  A deal's next entry of the day takes its
    organizations from the manager it had before, so a manager's load after an entry is the sum of all such changes up
    to it.  ``first_log`` holds each manager's first account log entry (manager_id, first_ts).
    """
    rules = rules or Rules()
    entries = log.distinct().withColumns({"day": F.to_date("ts"), "added": _or_zero("orgs_in_deal")})
    of_deal = Window.partitionBy("crm_deal_id", "day").orderBy("ts", "entry_id")
    entries = entries.withColumns({"before": F.lag("manager_id").over(of_deal), "taken": F.lag("added").over(of_deal)})
    steps = F.array(
        F.struct(F.col("manager_id"), F.col("added").alias("change"), F.lit(True).alias("is_entry")),
        F.struct(F.col("before").alias("manager_id"), (-F.col("taken")).alias("change"), F.lit(False).alias("is_entry")),
    )
    kept = ["entry_id", "crm_deal_id", "ts", "day", "start_date", "end_date", "unapplied_filters"]
    changes = entries.select(*kept, F.inline(steps)).where("change is not null")
    line = Window.partitionBy("day", "manager_id").orderBy("ts", "entry_id").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rows = changes.withColumn("today_load", F.sum("change").over(line)).where("is_entry")
    rows = as_of(rows, _holdings(history), ["manager_id"], "day", "valid_from", F.col("orgs"), "held")
    rows = _month_load(_month_load(rows, renewal_load, "start_date", "start_month_orgs"), renewal_load, "end_date", "end_month_orgs")
    rows = rows.join(first_log, "manager_id", "left").withColumns({
        "start_month_load": F.col("today_load") + _or_zero("start_month_orgs"), "end_month_load": F.col("today_load") + _or_zero("end_month_orgs"),
        "total_load": F.col("today_load") + _or_zero("held"),
    })
    passes = [
        F.col("start_month_load") <= rules.start_month, F.col("end_month_load") <= rules.end_month, F.col("total_load") <= rules.total,
        F.col("today_load") <= rules.today, F.coalesce(F.datediff("day", F.to_date("first_ts")) < rules.novice_days, F.lit(False)),
    ]
    failed = F.array_compact(F.array(*[F.when(~ok, F.lit(label)) for ok, label in zip(passes, rules.labels, strict=True)]))
    listed = F.coalesce("unapplied_filters", F.array().cast("array<string>"))
    return rows.withColumn("broken_rules", F.array_except(failed, listed)).where(F.size("broken_rules") > 0).select(
        "entry_id", "crm_deal_id", "manager_id", "ts", "start_month_load", "end_month_load", "total_load", "today_load", "broken_rules"
    )
