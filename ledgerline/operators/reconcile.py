"""Reconciliation of derived event views against their source table.

A view is a predicate plus column expressions over the source (kept in the
view registry).  The registry is small metadata and is read to the driver;
all event rows stay in Spark.  One scan of the source serves every view:
each view contributes a conditional count to a single hourly aggregate, so
the work does not multiply with the number of views.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.numbers import day_count_label

VIEW_COLUMNS = [
    ("event_time", "timestamp_ntz"),
    ("event_date", "date"),
    ("prof_id", "bigint"),
    ("event_type", "string"),
    ("value", "double"),
]
COUNT_KEYS = ["view_name", "event_date", "hour"]


@dataclass(frozen=True)
class ViewSpec:
    name: str
    predicate: str | None
    alert_only: bool
    columns: tuple[tuple[str, str], ...]

    def selects(self) -> Column:
        """True for source rows the view holds; a NULL predicate result counts as false."""
        if self.predicate is None or not self.predicate.strip():
            return F.lit(True)
        return F.coalesce(F.expr(f"({self.predicate})"), F.lit(False))

    def column(self, name: str) -> Column | None:
        for col_name, expr in self.columns:
            if col_name == name:
                return F.expr(expr)
        return None


def checkable_views(registry: DataFrame) -> DataFrame:
    """Materialized views without their own partitioning whose names do not start with a dot."""
    keep = F.col("materialized") & ~F.col("own_partitioning") & ~F.col("name").startswith(".")
    return registry.where(keep).select(
        "name", "predicate", "alert_only", F.transform("columns", lambda c: c["name"]).alias("column_names")
    )


def view_specs(registry: DataFrame) -> list[ViewSpec]:
    """The checkable views as driver-side specs (the registry is metadata, one row per view)."""
    keep = F.col("materialized") & ~F.col("own_partitioning") & ~F.col("name").startswith(".")
    rows = registry.where(keep).select("name", "predicate", "alert_only", "columns").collect()
    return sorted(
        (
            ViewSpec(r["name"], r["predicate"], bool(r["alert_only"]), tuple((c["name"], c["expr"]) for c in (r["columns"] or [])))
            for r in rows
        ),
        key=lambda s: s.name,
    )


@dataclass(frozen=True)
class Spine:
    """The checked days: ``days_back`` days ending the day before ``as_of``."""

    first: dt.date
    last: dt.date

    @classmethod
    def ending_before(cls, as_of: str, days_back: int = 30) -> Spine:
        day = dt.date.fromisoformat(as_of)
        return cls(day - dt.timedelta(days=days_back), day - dt.timedelta(days=1))

    def covers(self, day: Column) -> Column:
        return day.between(F.lit(self.first), F.lit(self.last))


def date_spine(registry: DataFrame, spine: Spine) -> DataFrame:
    """One row per checkable view and checked day, whether or not either side has rows that day."""
    # A sequence whose end lies before its start counts down, so it runs one day further and is then cut.
    days = F.sequence(F.lit(spine.first), F.lit(spine.last + dt.timedelta(days=1)))
    views = checkable_views(registry).select(F.col("name").alias("view_name"), F.explode(days).alias("day"))
    return views.where(spine.covers(F.col("day")))


def source_hourly_counts(source: DataFrame, specs: list[ViewSpec], spine: Spine) -> DataFrame:
    """Rows each view should hold, per event_date and hour, from one scan of the source."""
    if not specs:
        return source.sparkSession.createDataFrame([], "view_name string, event_date date, hour timestamp_ntz, source_count bigint")
    rows = source.where(spine.covers(F.col("event_date")))
    counts = [F.count_if(s.selects()).alias(f"n{i}") for i, s in enumerate(specs)]
    hourly = rows.groupBy("event_date", F.date_trunc("hour", F.col("event_time")).alias("hour")).agg(*counts)
    per_view = F.array(*[F.struct(F.lit(s.name).alias("view_name"), F.col(f"n{i}").alias("n")) for i, s in enumerate(specs)])
    return (
        hourly.select("event_date", "hour", F.inline(per_view))
        .where(F.col("n") > 0)
        .select("view_name", "event_date", F.col("hour").cast("timestamp_ntz").alias("hour"), F.col("n").alias("source_count"))
    )


def stored_hourly_counts(views: DataFrame, specs: list[ViewSpec], spine: Spine) -> DataFrame:
    """Rows the views hold now, per view, event_date and hour."""
    names = [s.name for s in specs]
    rows = views.where(F.col("view_name").isin(names) & spine.covers(F.col("event_date")))
    return rows.groupBy(
        "view_name", "event_date", F.date_trunc("hour", F.col("event_time")).cast("timestamp_ntz").alias("hour")
    ).agg(F.count(F.lit(1)).alias("view_count"))


def hourly_counts(source: DataFrame, views: DataFrame, specs: list[ViewSpec], spine: Spine) -> DataFrame:
    """Source and view counts side by side; a side without rows counts 0.

    Both inputs are already reduced to one row per (view, day, hour), so the
    full outer join works on a few thousand rows per view.
    """
    joined = source_hourly_counts(source, specs, spine).join(stored_hourly_counts(views, specs, spine), COUNT_KEYS, "full_outer")
    return joined.select(
        *COUNT_KEYS,
        F.coalesce(F.col("source_count"), F.lit(0)).cast("bigint").alias("source_count"),
        F.coalesce(F.col("view_count"), F.lit(0)).cast("bigint").alias("view_count"),
    )


def hourly_mismatches(counts: DataFrame, strict: bool = False) -> DataFrame:
    """Hours whose view count differs from the source count.

    By default only hours the source has are checked (a missing view hour
    counts as zero); ``strict`` also reports hours found only in the view.
    """
    differs = F.col("source_count") != F.col("view_count")
    return counts.where(differs if strict else differs & (F.col("source_count") > 0))


def problem_days(mismatches: DataFrame, specs: list[ViewSpec]) -> DataFrame:
    """Per view, its mismatched days in ascending order, their number and the mismatched hours.

    A view has at most ``days_back`` problem days, so the collected day list is bounded.
    """
    alert = F.create_map(*[x for s in specs for x in (F.lit(s.name), F.lit(s.alert_only))]) if specs else None
    per_view = mismatches.groupBy("view_name").agg(
        F.array_sort(F.collect_set("event_date")).alias("days"),
        F.count(F.lit(1)).alias("mismatched_hours"),
    )
    alert_col = alert[F.col("view_name")] if alert is not None else F.lit(None).cast("boolean")
    return per_view.select(
        "view_name",
        "days",
        F.size("days").cast("int").alias("n_days"),
        "mismatched_hours",
        alert_col.alias("alert_only"),
    )


def expected_rows(source: DataFrame, specs: list[ViewSpec], days: dict[str, list[dt.date]] | None = None) -> DataFrame:
    """The rows each view should hold, projected through its column expressions.

    One scan: every source row is tagged with the views that select it and
    exploded once per such view.  With ``days``, only those (view, day)
    pairs are produced, and the scan is pruned to the union of the days.
    """
    if days is not None:
        specs = [s for s in specs if days.get(s.name)]
    schema = "view_name string, " + ", ".join(f"{c} {t}" for c, t in VIEW_COLUMNS)
    if not specs:
        return source.sparkSession.createDataFrame([], schema)

    def wanted(s: ViewSpec) -> Column:
        cond = s.selects()
        if days is not None:
            cond = cond & F.col("event_date").isin(sorted(days[s.name]))
        return cond

    rows = source
    if days is not None:
        rows = rows.where(F.col("event_date").isin(sorted({d for s in specs for d in days[s.name]})))
    tags = F.filter(F.array(*[F.when(wanted(s), F.lit(s.name)) for s in specs]), lambda x: x.isNotNull())
    tagged = rows.select("*", F.explode(tags).alias("view_name"))
    projected = []
    for col_name, col_type in VIEW_COLUMNS:
        branches = None
        for s in specs:
            expr = s.column(col_name)
            if expr is None:
                continue
            branches = (F.when(F.col("view_name") == s.name, expr) if branches is None
                        else branches.when(F.col("view_name") == s.name, expr))
        value = branches if branches is not None else F.lit(None)
        projected.append(value.cast(col_type).alias(col_name))
    return tagged.select("view_name", *projected)


def row_differences(source: DataFrame, views: DataFrame, specs: list[ViewSpec], spine: Spine) -> DataFrame:
    """Per view and checked day with any difference: rows that the view lacks, and rows that it holds beyond the expected.

    Whole rows are compared as often as they occur; NULL equals NULL and NaN equals NaN.  Both sides go through one
    aggregate, in which equal rows cancel out before they are shuffled.
    """
    if all(dict(s.columns).get("event_date") == "event_date" for s in specs):
        source = source.where(spine.covers(F.col("event_date")))  # views that keep the source's date need no other days
    columns = ["view_name", *[c for c, _ in VIEW_COLUMNS]]
    held = views.where(F.col("view_name").isin([s.name for s in specs]))
    both = expected_rows(source, specs).select(*columns, F.lit(1).alias("n")).unionByName(held.select(*columns, F.lit(-1).alias("n")))
    unequal = both.where(spine.covers(F.col("event_date"))).groupBy(*columns).agg(F.sum("n").alias("n")).where("n <> 0")
    return unequal.groupBy("view_name", "event_date").agg(
        F.sum(F.greatest("n", F.lit(0))).alias("missing_rows"), F.sum(F.greatest(-F.col("n"), F.lit(0))).alias("extra_rows")
    )


def drift_history(findings: DataFrame, registry: DataFrame) -> DataFrame:
    """Per checkable view and day with findings: the runs that found drift there, and how often it came back.

    ``findings`` holds one row per run and differing hour (run_id, run_ts, view_name, event_date, hour, source_count,
    view_count), each once.  Every run repairs what it finds but in alert-only views, so each later finding is new drift.
    """
    views = checkable_views(registry).select(F.col("name").alias("view_name"), "alert_only")
    lacking = F.greatest(F.col("source_count") - F.col("view_count"), F.lit(0))
    found = findings.groupBy("view_name", "event_date").agg(
        F.count_distinct(F.struct("run_id", "run_ts")).alias("runs"), F.min("run_ts").alias("first_run"), F.max("run_ts").alias("last_run"),
        F.count(F.lit(1)).alias("mismatched_hours"), F.sum(lacking).alias("missing_rows"),
    )
    again = F.when(F.col("alert_only"), F.lit(0)).otherwise(F.col("runs") - 1).cast("bigint")
    return found.join(views, "view_name").select(
        "view_name", "event_date", "alert_only", "runs", "first_run", "last_run", "mismatched_hours", "missing_rows", again.alias("times_drifted_again")
    )


def alert_messages(problems: DataFrame) -> DataFrame:
    """Messages of a run: one 'reloaded' summary, a 'missing' warning per alert-only view, or an all-clear.

    ``problems`` has one row per drifting view, so these global aggregates are tiny.
    """
    repaired = problems.where(~F.col("alert_only"))
    items = F.array_sort(F.collect_list(F.struct("view_name", "n_days")))
    reloaded = repaired.agg(items.alias("items")).where(F.size("items") > 0).select(
        F.lit("reloaded").alias("kind"),
        F.transform("items", lambda x: x["view_name"]).alias("views"),
        F.concat(
            F.lit("Views reloaded: "),
            F.array_join(F.transform("items", lambda x: day_count_label(x["view_name"], x["n_days"])), ", "),
        ).alias("text"),
    )
    unit = F.when(F.col("n_days") == 1, F.lit("day")).otherwise(F.lit("days"))
    missing = problems.where(F.col("alert_only")).select(
        F.lit("missing").alias("kind"),
        F.array(F.col("view_name")).alias("views"),
        F.format_string("Missing data in %s for %d %s", F.col("view_name"), F.col("n_days"), unit).alias("text"),
    )
    clear = problems.agg(F.count(F.lit(1)).alias("n")).where(F.col("n") == 0).select(
        F.lit("all_clear").alias("kind"),
        F.array().cast("array<string>").alias("views"),
        F.lit("All views are up to date").alias("text"),
    )
    return reloaded.unionByName(missing).unionByName(clear)
