"""View reconciliation jobs: find drifting days of every derived view, reload them, report.

``as_of`` replaces the wall clock: the checked days are the ``days_back``
days that end the day before it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.operators import reconcile as R
from ledgerline.session import checkpoint_root, prepare, run_dir
from ledgerline.sources import SCHEMAS, read_table

DEFAULT_AS_OF = "2027-01-01"
DAYS_BACK = 30
#: The weekly runs that follow each other by default.
REPAIR_DAYS = ("2026-12-11", "2026-12-18", "2026-12-25", "2027-01-01")
VIEW_ORDER = ["view_name", "event_time", "event_date", "prof_id", "event_type", "value"]


class ViewStore:
    """Derived views kept as Parquet partitioned by (view_name, event_date).

    Repairs replace whole (view, day) partitions with dynamic partition
    overwrite, so a repair writes only the problem days it reloads.  Adaptive
    execution sizes the writing tasks: a large view day is split, small ones
    share a task.

    A store is either a writable table (``ViewStore(spark, path)``), or a
    read-only ``base`` plus an overlay table at ``path`` that holds the
    replaced days (:meth:`over`): then reads take the base without the
    replaced (view, day) pairs, plus the overlay, and nothing is copied.
    """

    def __init__(self, spark: SparkSession, path: str, base: DataFrame | None = None):
        self.spark = spark
        self.path = path
        self.base = base

    @classmethod
    def over(cls, spark: SparkSession, base: DataFrame, path: str) -> ViewStore:
        """A store whose rows are ``base`` with the days replaced so far under ``path``."""
        return cls(spark, path, base.select(*VIEW_ORDER))

    def _written(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(SCHEMAS["view_rows"]).parquet(self.path).select(*VIEW_ORDER)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def read(self) -> DataFrame:
        written = self._written()
        if self.base is None:
            if written is None:
                raise FileNotFoundError(self.path)
            return written
        if written is None:
            return self.base
        replaced = written.select("view_name", "event_date").distinct()
        kept = self.base.join(replaced, ["view_name", "event_date"], "left_anti")
        return kept.unionByName(written).select(*VIEW_ORDER)

    def replace_days(self, rows: DataFrame) -> None:
        (
            rows.select(*VIEW_ORDER)
            .hint("rebalance", "view_name", "event_date")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("view_name", "event_date")
            .parquet(self.path)
        )

    @classmethod
    def stage(cls, spark: SparkSession, rows: DataFrame, path: str) -> ViewStore:
        """Write ``rows`` as a new writable store at ``path``."""
        rows.select(*VIEW_ORDER).write.mode("errorifexists").partitionBy("view_name", "event_date").parquet(path)
        return cls(spark, path)


def outbox_path(spark: SparkSession) -> str:
    return f"{checkpoint_root(spark)}/reconcile/outbox"


def append_messages(messages: DataFrame, path: str, as_of: str) -> None:
    """Append a run's messages to the outbox table, stamped with the run time and the day that the run stands for."""
    stamped = messages.select(F.current_timestamp().alias("sent_at"), F.lit(as_of).alias("as_of"), "kind", "views", "text")
    stamped.write.mode("append").parquet(path)


def unsent_messages(messages: DataFrame, path: str, as_of: str) -> DataFrame:
    """The messages that the outbox does not hold yet for ``as_of``, so that a repeated run sends nothing twice.

    An all-clear is news only where nothing was sent for that day, not after its own repairs.
    """
    try:
        outbox = messages.sparkSession.read.schema("as_of string, kind string, views array<string>, text string").parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return messages
    sent = outbox.where(F.col("as_of") == as_of)
    if not sent.isEmpty():
        messages = messages.where("kind <> 'all_clear'")
    return messages.join(sent, ["kind", "views", "text"], "left_anti")


def reconcile_views(
    spark: SparkSession,
    source: DataFrame,
    registry: DataFrame,
    store: ViewStore,
    as_of: str = DEFAULT_AS_OF,
    days_back: int = DAYS_BACK,
    outbox: str | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Check every view, reload the problem days of repairable ones, write the messages.

    The mismatches are written to ``work_dir`` before anything is repaired,
    so the returned summary describes the state found, not the state left.
    A second run over repaired contents finds nothing to reload and writes
    no view data.
    """
    specs = R.view_specs(registry)
    spine = R.Spine.ending_before(as_of, days_back)
    work_dir = work_dir or run_dir(spark, "reconcile")
    counts = R.hourly_counts(source, store.read(), specs, spine)
    R.hourly_mismatches(counts).write.mode("errorifexists").parquet(f"{work_dir}/mismatches")
    found = spark.read.parquet(f"{work_dir}/mismatches")
    problems = R.problem_days(found, specs)

    to_reload: dict[str, list[dt.date]] = {
        r["view_name"]: list(r["days"]) for r in problems.where(~F.col("alert_only")).select("view_name", "days").collect()
    }
    if to_reload:
        store.replace_days(R.expected_rows(source, specs, to_reload))
    outbox = outbox or outbox_path(spark)
    messages = unsent_messages(R.alert_messages(problems), outbox, as_of)
    if not messages.isEmpty():
        append_messages(messages, outbox, as_of)

    views = R.checkable_views(registry).select(F.col("name").alias("view_name"), "alert_only")
    summary = views.join(problems.drop("alert_only"), "view_name", "left")
    n_days = F.coalesce(F.col("n_days"), F.lit(0)).cast("int")
    return summary.select(
        "view_name",
        "alert_only",
        F.coalesce(F.col("days"), F.array().cast("array<date>")).alias("problem_days"),
        n_days.alias("n_days"),
        F.coalesce(F.col("mismatched_hours"), F.lit(0)).cast("bigint").alias("mismatched_hours"),
        ((n_days > 0) & ~F.col("alert_only")).alias("repaired"),
    )


def _inputs(spark: SparkSession, root: str):
    prepare(spark)
    return read_table(spark, root, "stat_events"), read_table(spark, root, "view_rows"), read_table(spark, root, "view_registry")


def _staged_store(spark: SparkSession, views: DataFrame, work_dir: str, store: str | None) -> ViewStore:
    # The view contents in ``root`` are read-only input; repaired days go to an overlay beside it.
    return ViewStore.over(spark, views, store or f"{work_dir}/views")


def checkable_views(spark: SparkSession, root: str) -> DataFrame:
    """The registry's views that can be checked."""
    prepare(spark)
    return R.checkable_views(read_table(spark, root, "view_registry"))


def check_date_spine(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, days_back: int = DAYS_BACK) -> DataFrame:
    """The days that a reconciliation run checks for each view."""
    prepare(spark)
    return R.date_spine(read_table(spark, root, "view_registry"), R.Spine.ending_before(as_of, days_back))


def expected_view_rows(spark: SparkSession, root: str) -> DataFrame:
    """The rows every checkable view should hold, over all days of the source."""
    source, _, registry = _inputs(spark, root)
    return R.expected_rows(source, R.view_specs(registry))


def hourly_counts(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, days_back: int = DAYS_BACK) -> DataFrame:
    """Source and view row counts per view, checked day and hour."""
    source, views, registry = _inputs(spark, root)
    return R.hourly_counts(source, views, R.view_specs(registry), R.Spine.ending_before(as_of, days_back))


def hourly_mismatches(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, days_back: int = DAYS_BACK) -> DataFrame:
    """Source hours whose view count differs from the source count."""
    return R.hourly_mismatches(hourly_counts(spark, root, as_of, days_back))


def hourly_mismatches_strict(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, days_back: int = DAYS_BACK) -> DataFrame:
    """Every view hour whose count differs from the source, view-only hours included."""
    return R.hourly_mismatches(hourly_counts(spark, root, as_of, days_back), strict=True)


def problem_days(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, days_back: int = DAYS_BACK) -> DataFrame:
    """Per drifting view, its mismatched days and how many there are."""
    source, views, registry = _inputs(spark, root)
    specs = R.view_specs(registry)
    counts = R.hourly_counts(source, views, specs, R.Spine.ending_before(as_of, days_back))
    return R.problem_days(R.hourly_mismatches(counts), specs)


def reconciliation_alerts(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, days_back: int = DAYS_BACK) -> DataFrame:
    """The messages of a reconciliation run, also appended to the outbox table."""
    source, views, registry = _inputs(spark, root)
    specs = R.view_specs(registry)
    work_dir = run_dir(spark, "reconcile")
    counts = R.hourly_counts(source, views, specs, R.Spine.ending_before(as_of, days_back))
    R.problem_days(R.hourly_mismatches(counts), specs).write.parquet(f"{work_dir}/problems")
    messages = R.alert_messages(spark.read.parquet(f"{work_dir}/problems"))
    append_messages(messages, outbox_path(spark), as_of)
    return messages


def repair_drifted_views(
    spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, days_back: int = DAYS_BACK, store: str | None = None, outbox: str | None = None
) -> DataFrame:
    """The whole view contents after reloading the problem days of every repairable view.

    Repaired days stay in the folder ``store``, where later runs find them; without it each run starts from the
    view contents in ``root``.
    """
    source, views, registry = _inputs(spark, root)
    work_dir = run_dir(spark, "reconcile")
    held = _staged_store(spark, views, work_dir, store)
    reconcile_views(spark, source, registry, held, as_of, days_back, outbox, work_dir)
    return held.read()


def reconcile_and_repair_views(
    spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, days_back: int = DAYS_BACK, store: str | None = None, outbox: str | None = None
) -> DataFrame:
    """Per checkable view: the problem days found, and whether they were reloaded.

    ``store`` and ``outbox`` name lasting folders for repaired days and messages, as in :func:`repair_drifted_views`.
    A repeated run over them reloads nothing and sends no message again for the same ``as_of``.
    """
    source, views, registry = _inputs(spark, root)
    work_dir = run_dir(spark, "reconcile")
    held = _staged_store(spark, views, work_dir, store)
    return reconcile_views(spark, source, registry, held, as_of, days_back, outbox, work_dir)


def successive_view_repairs(
    spark: SparkSession, root: str, days: Sequence[str] = REPAIR_DAYS, days_back: int = DAYS_BACK, store: str | None = None, outbox: str | None = None
) -> DataFrame:
    """Reconcile and repair the views on several dates in turn; one row per date and checkable view.

    All runs share the view contents in the folder ``store``, so each starts from what the one before it left.  Without
    ``store`` they start from the contents in ``root``, in a new folder.
    """
    source, views, registry = _inputs(spark, root)
    work_dir = run_dir(spark, "reconcile")
    held = _staged_store(spark, views, work_dir, store)
    found = None
    for day in days:
        run = reconcile_views(spark, source, registry, held, day, days_back, outbox, f"{work_dir}/{day}")
        run = run.select(F.lit(day).cast("date").alias("as_of"), "*")
        found = run if found is None else found.unionByName(run)
    return found


def view_row_differences(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, days_back: int = DAYS_BACK) -> DataFrame:
    """Per view and checked day whose rows differ from the source: rows missing, rows too many, and if counts hide it."""
    source, views, registry = _inputs(spark, root)
    specs, spine = R.view_specs(registry), R.Spine.ending_before(as_of, days_back)
    seen = R.hourly_mismatches(R.hourly_counts(source, views, specs, spine)).select("view_name", "event_date").distinct()
    found = R.row_differences(source, views, specs, spine).join(seen.withColumn("seen", F.lit(True)), ["view_name", "event_date"], "left")
    return found.select("view_name", "event_date", "missing_rows", "extra_rows", F.col("seen").isNull().alias("hidden"))


def view_drift_history(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, days_back: int = DAYS_BACK) -> DataFrame:
    """Per view and day, the drift found by all logged runs before ``as_of`` and by one more on that day."""
    now = F.lit(f"{as_of} 00:00:00").cast("timestamp_ntz")
    log = read_table(prepare(spark), root, "view_mismatch_log").where(F.col("run_ts") < now).distinct()
    run = hourly_mismatches(spark, root, as_of, days_back).select(F.lit(None).cast("bigint").alias("run_id"), now.alias("run_ts"), "*")
    return R.drift_history(log.unionByName(run), read_table(spark, root, "view_registry"))


ARRIVALS = SCHEMAS["view_rows"] + ", arrival_day date"


def add_arrivals(source: DataFrame, specs: list[R.ViewSpec], day: dt.date, store: str) -> None:
    """Add to every checkable view the rows that it selects from the events that arrived on ``day``.

    In the folder ``store`` the rows of each view and arrival day are a partition of their own.  A repeated run, after a
    lost cluster for example, replaces them by the same rows, so it adds nothing.
    """
    start, end = (F.lit(str(d)).cast("timestamp_ntz") for d in (day, day + dt.timedelta(days=1)))
    arrived = source.where((F.col("ingested_at") >= start) & (F.col("ingested_at") < end))
    rows = R.expected_rows(arrived, specs).withColumn("arrival_day", F.lit(day))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("view_name", "arrival_day").parquet(store)


def view_growth(held: DataFrame) -> DataFrame:
    """Per view, arrival day and event date: rows added that day, and rows of that date held since."""
    added = held.groupBy("view_name", "arrival_day", "event_date").agg(F.count(F.lit(1)).alias("added_rows"))
    so_far = Window.partitionBy("view_name", "event_date").orderBy("arrival_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return added.withColumn("held_rows", F.sum("added_rows").over(so_far))


def incremental_view_refresh(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Keep the views current from newly arrived events alone, one run per arrival day; what each run added.

    The views are in the folder ``store``.  Arrival days before its latest one are taken as done, so a later call adds
    only what came since; the latest is taken again, as more may have arrived on it.  Without ``store`` the views start empty.
    """
    source, _, registry = _inputs(spark, root)
    store = store or f"{run_dir(spark, 'reconcile')}/arrivals"
    spark.createDataFrame([], ARRIVALS).write.mode("append").partitionBy("view_name", "arrival_day").parquet(store)
    held = spark.read.schema(ARRIVALS).parquet(store)
    done = held.agg(F.max("arrival_day")).first()[0]
    arrival, specs = F.to_date("ingested_at"), R.view_specs(registry)
    days = source.where(F.lit(done is None) | (arrival >= F.lit(done))).select(arrival.alias("day")).where("day is not null").distinct()
    for row in days.orderBy("day").collect():  # one row per calendar day
        add_arrivals(source, specs, row["day"], store)
    return view_growth(spark.read.schema(ARRIVALS).parquet(store))
