"""Deal assignment as requests arrive (Structured Streaming, one fold per micro-batch).

The state is the calls received so far, in partitions by day.  A micro-batch adds its calls and folds the days that they
belong to anew with the batch job's operators, so a call that arrives late takes its place in the order of calls, and
the later ones of that day see it.  Any order of arrival, split into any batches, therefore ends in what the batch job
gives for all calls.  A day that gets no more calls is not read again.

Every write replaces whole partitions, so a batch that is run again after a restart gives the same result.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.assignment import Rules
from ledgerline.plans.deals import OUTCOME_COLUMNS, fold_day_requests, prepare_requests, replace_days, standing_assignments
from ledgerline.sources import SCHEMAS


def _process_batch(spark: SparkSession, root: str, log: str, seed: str, rules: Rules):
    calls, outcomes = f"{log}.calls", f"{log}.requests"

    def process(batch: DataFrame, batch_id: int) -> None:
        received = batch.withColumns({"day": F.to_date("ts"), "batch_id": F.lit(batch_id)})
        replace_days(received, calls, "day", "batch_id")
        known = spark.read.parquet(calls)
        days = [r["day"] for r in known.where(F.col("batch_id") == batch_id).select("day").distinct().collect()]
        if not days:
            return
        known = known.where(F.col("day").isin(days)).select(*batch.columns).dropDuplicates(["request_id"])
        replace_days(fold_day_requests(*prepare_requests(spark, known, root, rules, seed), rules), outcomes, "day")
        replace_days(standing_assignments(spark.read.parquet(outcomes).where(F.col("day").isin(days))), log, "day")

    return process


def run_assignment_stream(
    spark: SparkSession,
    source: str,
    root: str,
    log: str,
    checkpoint: str,
    seed: str,
    rules: Rules | None = None,
    max_files_per_trigger: int | None = 1000,
) -> None:
    """Assign every request file available under ``source`` and stop (an ``availableNow`` trigger).

    ``root`` holds the static tables (deals, billing, holdings, renewal plan,
    account log); ``log`` is the standing assignment log.  A backlog is taken
    in micro-batches of at most ``max_files_per_trigger`` files.  Run again
    with the same ``checkpoint`` to process files that arrived since.
    """
    reader = spark.readStream.schema(SCHEMAS["deal_requests"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        reader.parquet(source)
        .writeStream.foreachBatch(_process_batch(spark, root, log, seed, rules or Rules()))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def continue_assignments(spark: SparkSession, requests: DataFrame, root: str, log: str, seed: str, rules: Rules | None = None) -> DataFrame:
    """Assign ``requests`` in one batch on top of the calls that ``log`` has, and return all outcomes.

    ``log`` may be that of a stream that does not run any more.
    """
    try:
        last = spark.read.parquet(f"{log}.calls").agg(F.max("batch_id")).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        last = None
    _process_batch(spark, root, log, seed, rules or Rules())(requests, 0 if last is None else last + 1)
    return assignment_outcomes(spark, log)


def assignment_outcomes(spark: SparkSession, log: str) -> DataFrame:
    """The outcome of every request received so far."""
    return spark.read.parquet(f"{log}.requests").select(*OUTCOME_COLUMNS)
