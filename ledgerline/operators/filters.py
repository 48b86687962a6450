"""Joins with large tables: rows without a partner dropped before they are shuffled, frequent keys spread over tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the filter.  It is broadcast as at most BITS / 64 rows, whatever the number of keys.
BITS = 1 << 24
#: Rows from which a key counts as frequent, and the parts that its rows are dealt over.
FREQUENT = 500
PARTS = 32


def maybe_in(rows: DataFrame, key: Column, wanted: DataFrame, wanted_key: str) -> DataFrame:
    """Rows whose ``key`` may be in ``wanted``: all that are, and few others while keys are fewer than the bits."""
    found = _with_bits(rows, key, wanted, F.col(wanted_key), "inner")
    return found.filter(IS_SET).drop("_place", "_word", "_bits")


def spread_join(rows: DataFrame, keyed: DataFrame, on: list[str], frequent: DataFrame) -> DataFrame:
    """Inner join of ``rows`` with ``keyed``, in which the rows of a frequent key do not all meet in one task.

    ``frequent`` holds the keys that many rows have.  Their rows are dealt over ``PARTS`` parts, and each part gets a
    copy of what ``keyed`` has for the key.  A key taken for frequent by mistake is copied too, so no row is lost.
    """
    key, many = F.struct(*on), F.coalesce(F.expr(IS_SET), F.lit(False))
    part = F.when(many, F.pmod(F.xxhash64(*rows.columns), F.lit(PARTS)).cast("int")).otherwise(0)
    parts = F.when(many, F.sequence(F.lit(0), F.lit(PARTS - 1))).otherwise(F.array(F.lit(0)))
    dealt = _with_bits(rows, key, frequent, key, "left").select(*rows.columns, part.alias("_part"))
    copied = _with_bits(keyed, key, frequent, key, "left").select(*keyed.columns, F.explode(parts).alias("_part"))
    return dealt.join(copied, [*on, "_part"]).drop("_part")


#: Whether the bit of a row's key is set, after ``_with_bits``.
IS_SET = "shiftright(_bits, cast(_place & 63 as int)) & 1 = 1"


def _with_bits(rows: DataFrame, key: Column, wanted: DataFrame, wanted_key: Column, how: str) -> DataFrame:
    bits = wanted.select(_place(wanted_key).alias("_p")).groupBy(F.shiftright("_p", 6).alias("_word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(_p & 63 as int))")).alias("_bits")
    )
    return rows.withColumn("_place", _place(key)).join(F.broadcast(bits), F.shiftright("_place", 6) == F.col("_word"), how)


def _place(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BITS))
