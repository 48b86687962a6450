"""Readers for exported files: the saved revenue report, spreadsheet tabs as CSV, SQL warehouses.

Each reader declares what it reads (a schema, or the CSV header) and leaves
filters to Spark, so they reach the file or the database.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.calendar import parse_iso_date
from ledgerline.sources.tables import SCHEMAS


def revenue_export_checks(report: DataFrame, calendar: DataFrame) -> DataFrame:
    """The report's distinct rows with ``day`` as a date and ``reject_reason`` (NULL when the row is accepted).

    A row is rejected when its day is not a ``yyyy-MM-dd`` date, its year or
    month disagree with the day, the day is not a working day, its workday
    number disagrees with the calendar, or exactly one of an amount and its
    month-to-date value is NULL.  The calendar has one row per date and is
    broadcast.
    """
    rows = report.dropDuplicates().withColumn("_day", parse_iso_date(F.col("day")))
    days = calendar.select(F.col("cal_date").alias("_day"), "work_day_flag", F.col("work_day_num").alias("_wd"))
    joined = rows.join(F.broadcast(days), "_day", "left")

    def half(a: str, b: str) -> Column:
        return F.col(a).isNull() != F.col(b).isNull()

    reason = (
        F.when(F.col("_day").isNull(), F.lit("bad_day"))
        .when((F.col("year") != F.year("_day")) | (F.col("month") != F.month("_day")), F.lit("calendar_mismatch"))
        .when(F.coalesce(F.col("work_day_flag"), F.lit(0)) != 1, F.lit("not_a_working_day"))
        .when(F.col("new_work_day_num") != F.col("_wd"), F.lit("workday_mismatch"))
        .when(half("total", "cum_total"), F.lit("half_total"))
        .when(half("reputation", "cum_reputation"), F.lit("half_reputation"))
    )
    columns = [c for c in report.columns if c != "day"]
    return joined.select(F.col("_day").alias("day"), F.col("day").alias("day_text"), *columns, reason.alias("reject_reason"))


def load_revenue_export(spark: SparkSession, path: str, calendar: DataFrame, accepted: str, quarantine: str) -> DataFrame:
    """Load a revenue report export: accepted rows to a typed table, rejected ones to quarantine with their reason.

    Returns the accepted table as written.
    """
    report = spark.read.schema(SCHEMAS["revenue_daily"]).parquet(path)
    checked = revenue_export_checks(report, calendar)
    checked.write.mode("errorifexists").parquet(f"{accepted}.checked")
    staged = spark.read.parquet(f"{accepted}.checked")
    staged.where(F.col("reject_reason").isNotNull()).write.mode("append").parquet(quarantine)
    keep = [c for c in staged.columns if c not in ("day_text", "reject_reason")]
    staged.where(F.col("reject_reason").isNull()).select(*keep).write.mode("errorifexists").parquet(accepted)
    return spark.read.parquet(accepted)


def read_sheet_csv(spark: SparkSession, path: str, tab: str | None = None) -> DataFrame:
    """A spreadsheet tab exported as CSV: header row, inferred column types.

    ``path`` is the export folder of a sheet; ``tab`` names one exported tab
    file in it (``<path>/<tab>.csv``), else every tab file is read.
    """
    target = f"{path.rstrip('/')}/{tab}.csv" if tab else path
    return spark.read.option("header", True).option("inferSchema", True).csv(target)


def read_sql_table(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    lower_bound: int,
    upper_bound: int,
    num_partitions: int,
    where: str | None = None,
    columns: Sequence[str] | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """A table of an external SQL warehouse, read in ``num_partitions`` range slices of a numeric column.

    The ``where`` condition and the column list are applied on the Spark side;
    the JDBC source pushes both into the query it sends, so only the
    selected rows and columns leave the database.
    """
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", partition_column)
        .option("lowerBound", str(lower_bound))
        .option("upperBound", str(upper_bound))
        .option("numPartitions", str(num_partitions))
        .option("pushDownPredicate", "true")
    )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    df = reader.load()
    if where:
        df = df.where(F.expr(where))
    if columns:
        df = df.select(*columns)
    return df
