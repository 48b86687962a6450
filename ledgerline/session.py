"""Session helpers: time zone and the shared folder for written tables."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

PACKAGE_DIR = os.path.dirname(os.path.abspath(__file__))


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session to UTC and keep adaptive execution on.

    Every timestamp in the tables is zone-less.  The jobs rely on adaptive
    execution to split skewed join partitions (a manager or profile that
    holds a large share of rows) and to broadcast a join side only once its
    measured size is below the broadcast threshold, with a sort-merge join
    otherwise.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    ship_package(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors once per Spark context.

    The pandas UDFs (tail probabilities, the assignment fold) run in Python
    workers, which must import ``ledgerline`` wherever the driver was started.
    """
    sc = spark.sparkContext
    if getattr(sc, "_ledgerline_shipped", False):
        return
    folder = tempfile.mkdtemp(prefix="ledgerline-pyfiles-")
    archive = os.path.join(folder, "ledgerline.zip")
    parent = os.path.dirname(PACKAGE_DIR)
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for base, _, files in os.walk(PACKAGE_DIR):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(base, name)
                    z.write(full, os.path.relpath(full, parent))
    sc.addPyFile(archive)
    sc._ledgerline_shipped = True


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write their side tables (outboxes, repaired views, models, stream
    state) below it, and cut lineage there.  A local session without the
    setting gets a fresh folder of its own; a cluster session must name one,
    because a machine-local folder is not visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running ledgerline jobs")
        root = tempfile.mkdtemp(prefix="ledgerline-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"
