"""Hourly event counts as a Structured Streaming job.

Events arrive late, out of order and sometimes twice.  Each micro-batch drops
the events that an earlier one has stored, stores the rest by event date, and
adds its counts per hour to a table.  It looks only at the stored ids of the
dates it touches, so no event is too late to count, in whatever order the
files are read.  Both tables are partitioned by batch id, and a batch run again
after a restart overwrites its own partitions, so nothing is counted twice.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_root
from ledgerline.sources import SCHEMAS

KEYS = ["event_date", "hour", "event_type"]


def _store(rows: DataFrame, batch_id: int, path: str, *partitions: str) -> None:
    rows = rows.withColumn("batch_id", F.lit(batch_id))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions, "batch_id").parquet(path)


def _process_batch(spark: SparkSession, sink: str):
    seen_path = f"{sink}.events"

    def process(batch: DataFrame, batch_id: int) -> None:
        new = batch.select("event_id", "event_date", "event_type", "value", "event_time").distinct()
        days = [r[0] for r in new.select("event_date").distinct().collect()]
        try:
            seen = spark.read.parquet(seen_path).where(F.col("event_date").isin(days) & (F.col("batch_id") < batch_id))
            new = new.join(seen.select("event_date", "event_id"), ["event_date", "event_id"], "left_anti")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
        new = new.checkpoint()
        _store(new.select("event_date", "event_id"), batch_id, seen_path, "event_date")
        hour = F.date_trunc("hour", F.col("event_time").cast("timestamp")).cast("timestamp_ntz")
        counts = new.groupBy("event_date", hour.alias("hour"), "event_type").agg(F.count(F.lit(1)).alias("events"), F.sum("value").alias("value_sum"))
        _store(counts, batch_id, sink)

    return process


def run_hourly_counts(spark: SparkSession, source: str, sink: str, checkpoint: str, max_files_per_trigger: int | None = 1000) -> None:
    """Process every event file available under ``source`` and stop (an ``availableNow`` trigger).

    A backlog is taken in micro-batches of at most ``max_files_per_trigger``
    files; neither their number nor their order changes the counts.  Run it
    again with the same ``checkpoint`` to pick up files that arrived since.
    """
    checkpoint_root(spark)
    reader = spark.readStream.schema(SCHEMAS["stat_events"])
    if source.endswith(".parquet"):
        # The file source lists folders; a one-character glob makes a single file its own listing.
        source = source[:-1] + "[" + source[-1] + "]"
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        reader.parquet(source)
        .writeStream.foreachBatch(_process_batch(spark, sink))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def current_counts(spark: SparkSession, sink: str) -> DataFrame:
    """The counts of every hour, over all batches in the sink table."""
    return spark.read.parquet(sink).groupBy(*KEYS).agg(F.sum("events").alias("events"), F.sum("value_sum").alias("value_sum"))


def compact_counts(spark: SparkSession, sink: str, target: str) -> DataFrame:
    """Write the sink's current counts as a new table at ``target`` and return it.

    The sink gains one partition per micro-batch; a compacted copy keeps reads
    of the current counts to one row per hour, however long the stream runs.
    """
    current_counts(spark, sink).write.mode("errorifexists").partitionBy("event_date").parquet(target)
    return spark.read.parquet(target).select(*KEYS, "events", "value_sum")
