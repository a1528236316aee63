"""Neighbours and running sums within a key agree with one window per key."""

import os
import re

from pyspark.sql import Window
from pyspark.sql import functions as F

from clickmarts.operators.sequence import with_neighbour, with_running_sum

ORDER = ["event_time", "event_type", "product_id"]


def counted(df):
    return {tuple(r): r["count"] for r in df.groupBy(*df.columns).count().collect()}


def test_neighbours_match_one_window_per_key(spark, data_root):
    events = spark.read.parquet(os.path.join(data_root, "sf0.001", "shop_events.parquet"))
    rows = events.where("user_id IS NOT NULL AND event_time IS NOT NULL").select("user_id", *ORDER)
    window = Window.partitionBy("user_id").orderBy(*[F.col(c).asc_nulls_first() for c in ORDER])
    for following, step in ((False, F.lag), (True, F.lead)):
        expected = rows.withColumn("near", step(F.struct(*ORDER)).over(window))
        assert counted(with_neighbour(rows, "user_id", "event_time", ORDER, "near", following).select(expected.columns)) == counted(expected)


def test_running_sum_matches_one_window_per_key(spark, data_root):
    events = spark.read.parquet(os.path.join(data_root, "sf0.001", "shop_events.parquet"))
    rows = (events.where("product_id IS NOT NULL AND event_time IS NOT NULL")
            .groupBy("product_id", "event_time").agg(F.count(F.lit(1)).alias("n")))
    expected = rows.withColumn("upto", F.sum("n").over(Window.partitionBy("product_id").orderBy("event_time")))
    assert counted(with_running_sum(rows, "product_id", "event_time", "n", "upto").select(expected.columns)) == counted(expected)


def test_neighbours_of_rows_grouped_by_key_are_found_hour_by_hour(spark):
    rows = spark.range(10).select((F.col("id") % 2).alias("k"), F.timestamp_seconds(F.col("id") * 3600).alias("t")).repartition("k")
    plan = with_neighbour(rows, "k", "t", ["t"], "previous")._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"RepartitionByExpression \[k#\d+L?, _cm_hour#\d+L?\]", plan), plan


def test_rows_are_read_and_moved_once(spark, tmp_path):
    spark.range(10).select((F.col("id") % 2).alias("k"), F.timestamp_seconds(F.col("id") * 3600).alias("t")).write.parquet(str(tmp_path / "rows"))
    found = with_neighbour(spark.read.parquet(str(tmp_path / "rows")), "k", "t", ["t"], "previous")
    setting = "spark.sql.adaptive.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")  # else the plan shows reuse only after it has run
    try:
        plan = found.select("*")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(setting, before)
    assert plan.count("FileScan") == 1 and "ReusedExchange" in plan, plan


def test_rows_without_key_or_time_are_left_out(spark):
    rows = spark.createDataFrame([(1, 0), (1, 7200), (None, 0), (1, None)], "k long, s long").select("k", F.timestamp_seconds("s").alias("t"), F.lit(1).alias("n"))
    assert with_neighbour(rows, "k", "t", ["t"], "previous").count() == 2
    assert sorted(r.upto for r in with_running_sum(rows, "k", "t", "n", "upto").collect()) == [1, 2]
