"""Small hand-made event rows that exercise the model quirks."""

from __future__ import annotations

import datetime as dt

from clickmarts.schema import RAW_EVENT_SCHEMA

UTC = dt.timezone.utc


def t(text: str) -> dt.datetime:
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=UTC)


# Twelve events: one product at two prices, a NULL brand, a session across
# midnight, exact repeats, a session shared by two users, codes with one, two,
# three and no dots, NULL price, missing sessions and a NULL product.
GOLDEN_ROWS = [
    (t("2019-10-01 00:00:00"), "view", 1, 10, "tech.audio.headset", "acme", 100.00, 1, "s1"),
    (t("2019-10-01 00:00:05"), "cart", 1, 10, "tech.audio.headset", "acme", 100.00, 1, "s1"),
    (t("2019-10-01 00:00:09"), "purchase", 1, 10, "tech.audio.headset", "acme", 80.00, 1, "s1"),
    (t("2019-10-01 23:59:59"), "view", 2, 20, "tech.phone", None, 50.00, 2, "s2"),
    (t("2019-10-02 00:00:00"), "purchase", 2, 20, "tech.phone", None, 50.00, 2, "s2"),
    (t("2019-10-02 08:00:00"), "view", 3, 30, None, "bolt", 10.00, 1, "s3"),
    (t("2019-10-02 08:00:00"), "view", 3, 30, None, "bolt", 10.00, 1, "s3"),
    (t("2019-10-02 09:00:00"), "view", 4, 40, "home.kitchen.oven.gas", "bolt", 20.00, 3, "s4"),
    (t("2019-10-02 09:00:01"), "remove_from_cart", 5, 50, "toys", "bolt", None, 4, "s4"),
    (t("2019-10-03 10:00:00"), "purchase", 6, 20, None, "core", 5.00, 5, None),
    (t("2019-10-03 11:00:00"), "purchase", 2, 20, "tech.phone", None, 50.00, 5, ""),
    (t("2019-10-03 12:00:00"), "view", None, 10, "tech.audio.headset", "acme", 100.00, 2, "s5"),
]


def golden_raw(spark):
    return spark.createDataFrame(GOLDEN_ROWS, RAW_EVENT_SCHEMA)


def golden_landed(spark, source_file: str = "2019-Oct.csv"):
    from pyspark.sql import functions as F
    return golden_raw(spark).withColumn("source_file", F.lit(source_file))


def rows(df):
    """Collected rows as plain tuples, sorted with NULLs first."""
    out = [tuple(r) for r in df.collect()]
    return sorted(out, key=lambda r: tuple((v is not None, v) for v in r))
