"""Joins with frequent keys."""

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.filters import PARTS, spread_join


@pytest.fixture
def sorted_joins(spark):
    """Joins as large tables have them: none is broadcast because its table is small, no partitions are merged."""
    options = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in options}
    for k, v in options.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in before.items():
        spark.conf.set(k, v)


def test_frequent_key_is_spread_over_tasks(sorted_joins):
    # Half of the rows have key 0, the others a key each; key 7 has twins, key -1 no row, and one key is null.
    rows = sorted_joins.range(4000).select("id", F.when(F.col("id") % 2 == 0, 0).when(F.col("id") == 9, None).otherwise(F.col("id")).alias("key"))
    rows = rows.unionByName(rows.filter("key = 7"))
    keyed = rows.select("key").distinct().filter("key is null or key % 5 != 1").withColumn("value", F.col("key") * 2)
    keyed = keyed.unionByName(sorted_joins.sql("select -1L key, 5L value"))
    frequent = rows.groupBy("key").count().filter("count > 100")

    spread = spread_join(rows, keyed, ["key"], frequent)
    assert spread.columns == ["key", "id", "value"]
    assert sorted(spread.collect()) == sorted(rows.join(keyed, "key").collect())

    sizes = [r["count"] for r in spread.filter("key = 0").groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 2000 and len(sizes) > 4 and max(sizes) < 2000 * 12 / PARTS
