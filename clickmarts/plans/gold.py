"""Gold reports over the silver fact and dimensions, with their whole rankings.

The three popularity reports join each event to every product variant with
its id (and, for categories, every parsed category row), so a product known
at k variants counts each of its events k times, and revenue is the
dimension's price summed over all joined events of every type.  It is not
money taken.

Joining the raw fact to the variants would shuffle every event by product id,
and one product may hold a large share of all events.  Instead each report
first counts events per product (combined on the map side, so the hot product
costs one partial row per task), then joins those per-product counts to the
variants.  The result is identical: a variant's purchases are its product's
purchases, and its revenue is price times the product's event count, summed
exactly in cents.  Both join sides are then product-sized, and adaptive
execution picks a broadcast only when a side is measured small at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmarts.functions import columns as C
from clickmarts.operators.relational import collect_newest_first, rank_rows, top_k
from clickmarts.session import materialize


def _desc(name: str):
    return F.col(name).desc_nulls_last()


def _asc(name: str):
    return F.col(name).asc_nulls_first()


# ---------------------------------------------------------------- traffic days

def daily_event_totals(events: DataFrame) -> DataFrame:
    """Valid events per UTC date of event_time, NULL times left out, ranked by
    count (descending) and then by the earlier date."""
    totals = (events.where(F.col("event_time").isNotNull())
              .groupBy(C.event_date().alias("event_date"))
              .agg(F.count(F.lit(1)).alias("total_events")))
    return rank_rows(totals, [_desc("total_events"), F.col("event_date").asc_nulls_last()])


def gold_high_traffic_days(events: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` dates with most valid events (earlier date first on ties).

    Rows without a time form a NULL date whose count is 0; it competes only
    when fewer than ``k`` real dates exist.
    """
    totals = (events.groupBy(C.event_date().alias("event_date"))
              .agg(F.count("event_time").alias("total_events")))
    return top_k(totals, [_desc("total_events"), F.col("event_date").asc_nulls_last()], k)


# ------------------------------------------------------------ product reports

def product_event_counts(events: DataFrame) -> DataFrame:
    """Per product id: events by type and in total (NULL ids dropped)."""
    return (events.where(F.col("product_id").isNotNull())
            .groupBy("product_id")
            .agg(C.count_type("cart").alias("n_cart"),
                 C.count_type("view").alias("n_view"),
                 C.count_type("purchase").alias("n_purchase"),
                 F.count(F.lit(1)).alias("n_all")))


def one_scan_inputs(raw: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Per-product valid-event counts, the product dimension and the category
    dimension, all from one grouped pass over the raw rows.

    Raw rows are first reduced to their distinct (product, category, code,
    brand, price) variants with valid-event counts by type.  That aggregate
    is product-catalog sized; it is written once, and the three inputs are
    small derivations of it, so the fact is scanned and shuffled once instead
    of three times.
    """
    valid = C.valid_session()
    facts = raw.groupBy("product_id", "category_id", "category_code", "brand", "price").agg(
        F.count_if(valid & C.is_type("cart")).alias("n_cart"),
        F.count_if(valid & C.is_type("view")).alias("n_view"),
        F.count_if(valid & C.is_type("purchase")).alias("n_purchase"),
        F.count_if(valid).alias("n_all"))
    facts = materialize(facts, "product_variants")
    counts = (facts.where(F.col("product_id").isNotNull()).groupBy("product_id")
              .agg(*[F.sum(c).cast("bigint").alias(c) for c in ("n_cart", "n_view", "n_purchase", "n_all")])
              .where(F.col("n_all") > 0))
    product = facts.select("product_id", "category_id", C.product_name().alias("product_name"),
                           C.brand_or_unknown().alias("brand"), "price").distinct()
    category = facts.select("category_id", C.product_category().alias("product_category"),
                            C.product_sub_category().alias("product_sub_category")).distinct()
    return counts, product, category


def _counts(events_or_counts: DataFrame) -> DataFrame:
    """Per-product counts, given either valid events or counts already made."""
    if "n_all" in events_or_counts.columns:
        return events_or_counts
    return product_event_counts(events_or_counts)


def variant_measures(events: DataFrame, product: DataFrame) -> DataFrame:
    """Per product variant: the counts of its product's events, and its price
    times the product's event count in exact cents (NULL for a NULL price).

    ``events`` is either the valid events or their per-product counts."""
    counts = _counts(events)
    return (counts.join(product, "product_id")
            .select("product_id", "category_id", "product_name", "brand",
                    "n_cart", "n_view", "n_purchase",
                    (C.price_cents() * F.col("n_all").cast("decimal(20,0)"))
                    .cast("decimal(38,2)").alias("revenue_cents")))


def _revenue():
    return F.sum("revenue_cents").cast("double").alias("total_revenue")


def brand_measures(events: DataFrame, product: DataFrame) -> DataFrame:
    return (variant_measures(events, product).groupBy("brand")
            .agg(F.sum("n_cart").cast("bigint").alias("total_carted"),
                 F.sum("n_view").cast("bigint").alias("total_views"),
                 F.sum("n_purchase").cast("bigint").alias("total_purchases"),
                 _revenue()))


def brand_order():
    return [_desc("total_purchases"), _asc("brand")]


def brand_ranking(events: DataFrame, product: DataFrame) -> DataFrame:
    """Every brand's cart, view and purchase counts and revenue, ranked by
    purchases and then brand; revenue does not break ties."""
    return rank_rows(brand_measures(events, product), brand_order())


def gold_most_popular_brand(events: DataFrame, product: DataFrame, k: int = 1) -> DataFrame:
    return top_k(brand_measures(events, product), brand_order(), k)


def product_name_measures(events: DataFrame, product: DataFrame) -> DataFrame:
    return (variant_measures(events, product).groupBy("product_name")
            .agg(F.sum("n_purchase").cast("bigint").alias("total_purchases"), _revenue()))


def product_order():
    return [_desc("total_purchases"), _desc("total_revenue"), _asc("product_name")]


def product_name_ranking(events: DataFrame, product: DataFrame) -> DataFrame:
    """Every product name (leaf of the category path) by purchases, then revenue."""
    return rank_rows(product_name_measures(events, product), product_order())


def gold_most_popular_product(events: DataFrame, product: DataFrame, k: int = 1) -> DataFrame:
    return top_k(product_name_measures(events, product), product_order(), k)


def category_measures(events: DataFrame, product: DataFrame, category: DataFrame) -> DataFrame:
    variants = variant_measures(events, product)
    return (variants.join(category, "category_id").groupBy("product_category")
            .agg(F.sum("n_purchase").cast("bigint").alias("total_purchases"), _revenue()))


def category_order():
    return [_desc("total_purchases"), _desc("total_revenue"), _asc("product_category")]


def category_ranking(events: DataFrame, product: DataFrame, category: DataFrame) -> DataFrame:
    """Every top-level category by purchases, then revenue, through both dimensions."""
    return rank_rows(category_measures(events, product, category), category_order())


def gold_most_popular_category(events: DataFrame, product: DataFrame, category: DataFrame,
                               k: int = 1) -> DataFrame:
    return top_k(category_measures(events, product, category), category_order(), k)


# ------------------------------------------------------------- recent users

def _session_type_counts(events: DataFrame) -> DataFrame:
    """Valid events collapsed to (session, time, type) with a repeat count."""
    return (events.groupBy("user_session", "event_time", "event_type")
            .agg(F.count(F.lit(1)).alias("n")))


def _session_histories(type_counts: DataFrame) -> DataFrame:
    return (type_counts.groupBy("user_session")
            .agg(F.max("event_time").alias("latest_event_time"),
                 collect_newest_first(["event_time", "event_type"], "event_type", "n")
                 .alias("recent_event_types")))


def recency_order():
    return [_desc("latest_event_time"), _asc("user_session"), _asc("user_id")]


def session_recency_ranking(events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Every (session, user) pair with its latest event time and its event
    types newest first (time, then type, descending; NULLs last; repeats kept).

    A session shared by two users gives both its whole history.  Histories are
    built once per session and then joined to the session's users.
    """
    histories = _session_histories(_session_type_counts(events))
    return (histories.join(sessions, "user_session")
            .select("user_session", "user_id", "latest_event_time", "recent_event_types"))


def latest_session_times(events: DataFrame) -> DataFrame:
    """Each session's latest event time, combined on the map side."""
    return events.groupBy("user_session").agg(F.max("event_time").alias("latest_event_time"))


def gold_most_recent_users(events: DataFrame, sessions: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most recently active (session, user) pairs with their histories.

    The winners are found from per-session latest times alone; only their
    sessions' events are then read again and collected.
    """
    winners = materialize(top_k(latest_session_times(events).join(sessions, "user_session"), recency_order(), k), "recent_users")
    # At most k sessions: a proven bound, so broadcasting them is safe.
    chosen = events.join(F.broadcast(winners.select("user_session").distinct()), "user_session", "left_semi")
    histories = _session_histories(_session_type_counts(chosen)).drop("latest_event_time")
    return (top_k(winners.join(histories, "user_session"), recency_order(), k)
            .select("user_id", "latest_event_time", "recent_event_types"))


# ---------------------------------------------------------- sessions per user

def gold_sessions_per_user(sessions: DataFrame) -> DataFrame:
    """Each user's number of distinct valid sessions beside the mean over users.

    ``sessions`` holds distinct (session, user) pairs, so a user's rows are
    its distinct sessions and a plain count, combined on the map side, gives
    them even for a user with millions of sessions.  The mean is a scalar
    subquery over the per-user counts, which Spark runs once and inlines; no
    window over all users and no cross join is needed.
    """
    per_user = (sessions.where(F.col("user_session").isNotNull()).groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("total_sessions")))
    mean = per_user.select(F.avg("total_sessions")).scalar()
    return per_user.select("user_id", "total_sessions", mean.alias("avg_sessions_per_user"))
