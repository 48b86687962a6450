"""A registry of fitted models, so that a run over known data fits nothing.

The registry is a Parquet table with one row per saved version: the key of what its models were fitted on, and its
folder.  A row is written once they are saved whole, and models are never replaced, so runs at the same time do not disturb each
other; at worst both fit.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.forecast import RevenueModel, fit_revenue_model

SCHEMA = "key string, path string, fitted_at timestamp"


def training_key(train: DataFrame, *parameters: object) -> str:
    """A digest of the training rows, in any order, and of everything else that shapes the models."""
    hashed = F.xxhash64(*sorted(train.columns))
    halves = F.sum(F.shiftright(hashed, 32)), F.sum(hashed.bitwiseAND(F.lit((1 << 32) - 1)))
    rows = train.agg(F.count(F.lit(1)), F.bit_xor(hashed), *halves).first()
    return hashlib.sha256(repr((sorted(train.columns), parameters, tuple(rows))).encode()).hexdigest()


def find_models(spark: SparkSession, registry: str, key: str) -> str | None:
    """The folder of the models saved first under ``key``, or None."""
    try:
        entries = spark.read.schema(SCHEMA).parquet(f"{registry}/entries").where(F.col("key") == key)
        row = entries.orderBy("fitted_at", "path").first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return row["path"] if row else None


def fitted_models(
    train: DataFrame, metrics: Iterable[str], registry: str, seed: int = 42, max_iter: int = 100, max_depth: int = 2
) -> dict[str, RevenueModel]:
    """The revenue model of each metric for these training rows: loaded if the registry has them, else fitted and saved."""
    spark, metrics = train.sparkSession, list(metrics)
    key = training_key(train, metrics, seed, max_iter, max_depth)
    path = find_models(spark, registry, key)
    if path is None:
        path = f"{registry}/{uuid.uuid4().hex}"
        for metric in metrics:
            fit_revenue_model(train, metric, seed, max_iter, max_depth).save(path)
        entry = spark.range(1).select(F.lit(key).alias("key"), F.lit(path).alias("path"), F.current_timestamp().alias("fitted_at"))
        entry.write.mode("append").parquet(f"{registry}/entries")
    return {metric: RevenueModel.load(spark, path, metric) for metric in metrics}
