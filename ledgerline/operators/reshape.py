"""Small table reshaping operators: totals rows, list explosion, stacking by name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_totals_row(df: DataFrame, sum_columns: Sequence[str]) -> DataFrame:
    """Append one row holding the sum of each of ``sum_columns``; its other columns are NULL.

    The sums are one global aggregate (partial sums per partition, then one
    tiny final step), so the extra row costs a single pass.
    """
    totals = df.agg(*[F.sum(c).cast(df.schema[c].dataType).alias(c) for c in sum_columns])
    return df.unionByName(totals, allowMissingColumns=True)


def explode_list(df: DataFrame, column: str, alias: str, keep: Sequence[str]) -> DataFrame:
    """One row per element of ``column``; a NULL or empty list gives one row with NULL."""
    return df.select(*keep, F.explode_outer(column).alias(alias))


def union_by_name(a: DataFrame, b: DataFrame) -> DataFrame:
    """Stack rows by column name, keeping duplicates and filling missing columns with NULL."""
    return a.unionByName(b, allowMissingColumns=True)
