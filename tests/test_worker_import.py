"""Python workers import the package even when the job starts outside the repository folder."""

import os
import subprocess
import sys
import tempfile
import textwrap

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_pandas_udf_runs_from_another_folder():
    elsewhere = tempfile.mkdtemp(prefix="run-")
    script = textwrap.dedent(f"""
        import sys
        sys.path.insert(0, {REPO!r})
        from pyspark.sql import SparkSession, functions as F
        from ledgerline.functions.stats import t_test_p_value
        from ledgerline.session import prepare
        spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
                 .config("spark.ui.showConsoleProgress", "false").getOrCreate())
        prepare(spark)
        row = spark.createDataFrame([(2.175722, 8.0)], "t double, df double").select(
            t_test_p_value(F.col("t"), F.col("df")).alias("p")).collect()[0]
        print("P", round(row["p"], 6))
    """)
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", script], cwd=elsewhere, env=env, capture_output=True, text=True, timeout=600)
    assert "P 0.06127" in done.stdout, done.stderr[-2000:]
