"""Publishing every layer in one run, and the declared column tests.

``publish_layers`` builds the four silver relations from raw events and
stores them (the event fact as a stored, numbered table behind the view
``silver.silver_events``), then builds the six gold reports from the stored
silver relations, so the expensive global numbering runs once.  At the end one
record makes all of them, and the staging twins, current together.  Relations of one layer do not depend on each other, so
their jobs are submitted together.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmarts.operators.checks import test_summary
from clickmarts.plans import gold, silver
from clickmarts.session import materialize
from clickmarts.sources import catalog

SILVER_TABLES = ["silver_product", "silver_product_category", "silver_user_session"]
GOLD_TABLES = ["gold_high_traffic_days", "gold_most_popular_brand", "gold_most_popular_product",
               "gold_most_popular_category", "gold_most_recent_users", "gold_sessions_per_user"]


EVENTS_VIEW = "SELECT event_id, user_session, event_time, event_type, product_id FROM silver.silver_events_numbered"


def publish_layers(raw: DataFrame) -> DataFrame:
    """Build and store every silver, staging and gold relation; return one row
    per relation with its layer, name and row count.

    All relations are written first and become current together, so a run that
    stops part-way leaves every reader with the relations of the run before.
    """
    spark = raw.sparkSession
    builders = {
        "silver_events_numbered": silver.silver_events,
        "silver_product": silver.silver_product,
        "silver_product_category": silver.silver_product_category,
        "silver_user_session": silver.silver_user_session,
    }
    # The four silver relations are independent: their jobs are submitted
    # together so small stages overlap instead of queueing one after another.
    versions = dict(zip(builders, _run_together(
        [lambda n=name, b=build: catalog.write_version(b(raw), "silver", n) for name, build in builders.items()])))
    events, product, category, sessions = (spark.read.parquet(path) for path in versions.values())

    # The three popularity reports share one count of the fact per product.
    counts = materialize(gold.product_event_counts(events), "product_counts")
    reports = dict(zip(GOLD_TABLES, [
        gold.gold_high_traffic_days(events),
        gold.gold_most_popular_brand(counts, product),
        gold.gold_most_popular_product(counts, product),
        gold.gold_most_popular_category(counts, product, category),
        gold.gold_most_recent_users(events, sessions),
        gold.gold_sessions_per_user(sessions),
    ]))
    gold_versions = dict(zip(reports, _run_together([lambda n=name, d=df: catalog.write_version(d, "gold", n) for name, df in reports.items()])))

    # Staging relations hold exactly the silver rows, so they share the stored
    # silver versions instead of copying them.
    relations = [("silver", name, path, None) for name, path in versions.items()]
    relations.append(("silver", "silver_events", None, EVENTS_VIEW))
    relations += [("staging", name.replace("silver_", "staging_").removesuffix("_numbered"), path, None) for name, path in versions.items()]
    relations += [("gold", name, path, None) for name, path in gold_versions.items()]
    catalog.publish_together(spark, relations)
    return relation_sizes(spark)


def relation_sizes(spark: SparkSession) -> DataFrame:
    """One row per published relation with its layer, name and row count."""
    silver_tables = ["silver_events", *SILVER_TABLES]
    relations = ([("silver", name) for name in silver_tables] + [("staging", name.replace("silver_", "staging_")) for name in silver_tables]
                 + [("gold", name) for name in GOLD_TABLES])
    counts = [spark.table(f"{layer}.{name}").groupBy().count()
              .select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"),
                      F.col("count").alias("row_count"))
              for layer, name in relations]
    return reduce(DataFrame.unionAll, counts)


def reopen_layers(spark: SparkSession) -> DataFrame:
    """Register the relations of the newest publication in this session, from
    storage alone, and return one row per relation as ``publish_layers`` does."""
    if not catalog.open_published(spark):
        raise ValueError(f"no layers are published under {catalog.layer_root(spark)}")
    return relation_sizes(spark)


def _run_together(tasks: list, workers: int = 4) -> list:
    """Run independent storing steps concurrently; Spark schedules the jobs of
    all of them in the one session.  Errors are raised, not swallowed."""
    with ThreadPoolExecutor(max_workers=workers) as pool:
        return [future.result() for future in [pool.submit(task) for task in tasks]]


def example_models(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    """The two example models: ids 1 and NULL, and the rows of the first with
    id 1."""
    first = spark.sql("SELECT CAST(1 AS BIGINT) AS id UNION ALL SELECT CAST(NULL AS BIGINT) AS id")
    second = first.where(F.col("id") == 1)
    return first, second


def run_declared_tests(events_fact: DataFrame, spark: SparkSession) -> DataFrame:
    """Unique and not-null test failures of silver_events.event_id and of the
    two example models' id columns."""
    first, second = example_models(spark)
    parts = [test_summary("silver_events", "event_id", events_fact.select("event_id")),
             test_summary("example_first_model", "id", first),
             test_summary("example_second_model", "id", second)]
    return reduce(DataFrame.unionAll, parts)
