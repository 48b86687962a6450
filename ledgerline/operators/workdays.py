"""Working-day calendar operators: month sizes and the month a run reports on."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.calendar import calendar_features


def month_workdays(calendar: DataFrame) -> DataFrame:
    """Working days per calendar month: the highest workday number, first and last working date."""
    is_work = F.col("work_day_flag") == 1
    return calendar.groupBy("year", "month").agg(
        F.coalesce(F.max("work_day_num"), F.lit(0)).cast("int").alias("workdays"),
        F.min(F.when(is_work, F.col("cal_date"))).alias("first_work_date"),
        F.max(F.when(is_work, F.col("cal_date"))).alias("last_work_date"),
    )


def reporting_period(calendar: DataFrame) -> DataFrame:
    """For each working day, the month the pacing report covers.

    Workdays 1 and 2 report on the previous calendar month (December of the
    previous year for a January run); later workdays on their own month.
    The calendar holds one row per date, so its month table is small and
    fixed-size and is broadcast.
    """
    runs = calendar.where(F.col("work_day_flag") == 1)
    own = F.trunc("cal_date", "month")
    covered = F.when(F.col("work_day_num").isin(1, 2), F.add_months(own, -1)).otherwise(own)
    periods = runs.select(
        F.col("cal_date").alias("run_date"),
        F.col("work_day_num").alias("run_workday"),
        F.year(covered).alias("report_year"),
        F.month(covered).alias("report_month"),
    )
    sizes = month_workdays(calendar).select(
        F.col("year").alias("report_year"),
        F.col("month").alias("report_month"),
        F.col("workdays").alias("report_workdays"),
    )
    return periods.join(F.broadcast(sizes), ["report_year", "report_month"], "left").select(
        "run_date", "run_workday", "report_year", "report_month", "report_workdays"
    )


def calendar_parts(calendar: DataFrame) -> DataFrame:
    """Date parts of every calendar date (year, month, day, month name, weekday, month start, ISO text)."""
    parts = calendar_features(F.col("cal_date"))
    return calendar.select(
        "cal_date",
        parts["year"].alias("year"),
        parts["month"].alias("month"),
        parts["day_of_month"].alias("day_of_month"),
        parts["month_name"].alias("month_name"),
        parts["weekday"].alias("weekday"),
        parts["month_start"].alias("month_start"),
        parts["iso_date"].alias("iso_date"),
    )


@dataclass(frozen=True)
class Period:
    """The reporting month of one run day."""

    run_date: str
    run_workday: int
    year: int
    month: int
    workdays: int | None

    @property
    def previous(self) -> tuple[int, int]:
        """The calendar month before the reporting month."""
        return (self.year - 1, 12) if self.month == 1 else (self.year, self.month - 1)


def period_for(calendar: DataFrame, as_of: str) -> Period | None:
    """Look up the reporting month of ``as_of``; None when it is a day off or outside the calendar.

    This reads a single calendar row to the driver, so later filters can use
    literal years and months that reach the Parquet scans.
    """
    rows = reporting_period(calendar).where(F.col("run_date") == F.lit(as_of).cast("date")).collect()
    if not rows:
        return None
    r = rows[0]
    return Period(str(r["run_date"]), int(r["run_workday"]), int(r["report_year"]), int(r["report_month"]),
                  None if r["report_workdays"] is None else int(r["report_workdays"]))
