"""As-of join: for each row, the entry of a dated history that held at its time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def as_of(rows: DataFrame, history: DataFrame, on: list[str], at: str, since: str, value: Column, name: str, before: bool = False) -> DataFrame:
    """Add ``name``: the ``value`` of the latest history row with the same ``on`` columns and ``since`` up to ``at``.

    With ``before``, only history from strictly before ``at`` counts.  Rows without such history get NULL.  The history
    has one row per key and time; a value that is NULL there hides earlier ones.

    Each distinct (key, time) that is asked for is sorted in among the history of its key once, however many rows ask for
    it.  The answers are then joined back, where adaptive execution splits a key that many rows share.
    """
    keys = [F.col(c) for c in on]
    asked = rows.select(*keys, F.col(at).alias("_at")).distinct().select("*", F.lit(None).alias("_held"), F.lit(0 if before else 1).alias("_order"))
    known = history.select(*keys, F.col(since).alias("_at"), F.struct(value.alias("value")).alias("_held"), F.lit(1 if before else 0).alias("_order"))
    line = Window.partitionBy(*on).orderBy("_at", "_order").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    answers = known.unionByName(asked).withColumn(name, F.last("_held", ignorenulls=True).over(line)["value"]).where("_held is null")
    return rows.join(answers.select(*on, F.col("_at").alias(at), name), [*on, at], "left")
