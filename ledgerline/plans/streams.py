"""Streaming jobs run to completion over the tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.session import prepare, run_dir
from ledgerline.sources import table_path
from ledgerline.streaming.assignment import assignment_outcomes, run_assignment_stream
from ledgerline.streaming.hourly_counts import current_counts, run_hourly_counts


def hourly_counts_stream(spark: SparkSession, root: str) -> DataFrame:
    """Hourly distinct-event counts per event type, computed by streaming the event table to the end.

    The stream's sink and checkpoint live in a new folder below the
    checkpoint root; the result is the sink's current counts.
    """
    prepare(spark)
    work = run_dir(spark, "hourly_counts_stream")
    run_hourly_counts(spark, table_path(root, "stat_events"), f"{work}/sink", f"{work}/checkpoint")
    return current_counts(spark, f"{work}/sink")


def assign_deals_stream(spark: SparkSession, root: str, seed: str = "ledgerline") -> DataFrame:
    """Deal assignment run as a stream over the request table, to the end of the table.

    Each micro-batch folds the days of its calls anew, so the result equals
    that of the batch assignment in whatever order requests arrive.
    """
    prepare(spark)
    work = run_dir(spark, "assign_deals_stream")
    source = table_path(root, "deal_requests")
    source = source[:-1] + "[" + source[-1] + "]"
    run_assignment_stream(spark, source, root, f"{work}/log", f"{work}/checkpoint", seed)
    return assignment_outcomes(spark, f"{work}/log")
