"""The distributed global numbering equals the single-partition window."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from clickmarts.operators.relational import global_row_number
from clickmarts.operators.skew import join_spread


@pytest.mark.parametrize("parts", [6, None])
def test_global_row_number_matches_window(spark, parts):
    rnd = random.Random(7)
    # A skewed key: a third of the rows share one value, with ties and NULLs.
    rows = [(0 if i % 3 == 0 else rnd.choice([None, 1, 2, 3, 4, 5]), rnd.randint(0, 4), i % 5)
            for i in range(3000)]
    df = spark.createDataFrame(rows, "k int, v int, w int").repartition(5)
    order = [F.col("k").asc_nulls_first(), F.col("v").asc_nulls_first()]
    ours = global_row_number(df, order, "rn", num_partitions=parts)
    window = df.withColumn("rn", F.row_number().over(Window.orderBy(*order)))
    # Rows tying on the order may be numbered either way; compare the
    # (order key, position) pairs, which must be identical.
    a = sorted((r.k is not None, r.k, r.v, r.rn) for r in ours.select("k", "v", "rn").collect())
    b = sorted((r.k is not None, r.k, r.v, r.rn) for r in window.select("k", "v", "rn").collect())
    assert [x[3] for x in sorted(a, key=lambda x: x[3])] == list(range(1, 3001))
    assert sorted((x[0], x[1], x[2], x[3]) for x in a) == sorted((x[0], x[1], x[2], x[3]) for x in b)


def test_frequent_keys_are_joined_by_several_tasks(spark):
    # One product has most rows; some have none on either side, and NULL never matches.
    events = spark.range(4000).select(F.when(F.col("id") % 4 > 0, 7).when(F.col("id") % 40 > 0, F.col("id") % 90).alias("product_id"), "id")
    products = spark.createDataFrame([(k, v) for k in range(60) for v in range(1 + k % 3)] + [(None, 0)], "product_id int, variant int")
    joined = join_spread(events, products, "product_id")
    expected = events.join(products, "product_id")
    assert joined.columns == expected.columns
    assert sorted(map(tuple, joined.collect())) == sorted(map(tuple, expected.collect()))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        tasks = join_spread(events, products, "product_id").where("product_id = 7").groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(tasks) > 3
