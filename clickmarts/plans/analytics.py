"""Behaviour analytics over landed events: sessions, funnels, cohorts, timing.

Every report is a grouped aggregation built from built-in expressions.  Where
a measure needs "does the group contain a row of type X", rows are first
reduced to one flag row per (group, sub-group) with map-side combining, so a
session or user holding a large share of all rows costs one partial row per
task instead of a hot shuffle partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmarts.functions import columns as C
from clickmarts.operators.sequence import with_neighbour


def _flag(event_type: str) -> F.Column:
    return F.max(C.is_type(event_type).cast("int")) == 1


# ------------------------------------------------------------------ sessions

def session_summary(events: DataFrame) -> DataFrame:
    """One row per valid session: distinct users, first and last event,
    duration in whole seconds, event, view, cart and purchase counts, and
    distinct products."""
    valid = events.where(C.valid_session())
    first, last = F.min("event_time"), F.max("event_time")
    return valid.groupBy("user_session").agg(
        F.count_distinct("user_id").alias("n_users"),
        first.alias("first_event_time"),
        last.alias("last_event_time"),
        (F.unix_seconds(last) - F.unix_seconds(first)).alias("duration_seconds"),
        F.count(F.lit(1)).alias("n_events"),
        C.count_type("view").alias("n_views"),
        C.count_type("cart").alias("n_carts"),
        C.count_type("purchase").alias("n_purchases"),
        F.count_distinct("product_id").alias("n_products"),
    )


def conversion_funnel_daily(events: DataFrame) -> DataFrame:
    """Per UTC date: sessions that viewed, carted and purchased that day, and
    the share of viewing sessions that purchased (NULL with no viewers)."""
    per_session_day = (events.where(C.valid_session() & F.col("event_time").isNotNull())
                       .groupBy(C.event_date().alias("event_date"), "user_session")
                       .agg(_flag("view").alias("v"), _flag("cart").alias("c"),
                            _flag("purchase").alias("p")))
    daily = per_session_day.groupBy("event_date").agg(
        F.count_if("v").alias("sessions_with_view"),
        F.count_if("c").alias("sessions_with_cart"),
        F.count_if("p").alias("sessions_with_purchase"))
    return daily.withColumn(
        "view_to_purchase",
        F.when(F.col("sessions_with_view") > 0,
               F.col("sessions_with_purchase") / F.col("sessions_with_view")))


def cart_abandonment_by_month(events: DataFrame) -> DataFrame:
    """Per month of a session's first event: sessions that carted, those that
    never purchased, and their quotient."""
    sessions = (events.where(C.valid_session())
                .groupBy("user_session")
                .agg(F.min("event_time").alias("first_time"),
                     _flag("cart").alias("carted"), _flag("purchase").alias("purchased")))
    carted = sessions.where(F.col("first_time").isNotNull() & F.col("carted"))
    return (carted.groupBy(C.month_text("first_time").alias("month"))
            .agg(F.count(F.lit(1)).alias("carted_sessions"),
                 F.count_if(~F.col("purchased")).alias("abandoned_sessions"))
            .withColumn("abandonment_rate", F.col("abandoned_sessions") / F.col("carted_sessions")))


# -------------------------------------------------------------------- brands

def brand_monthly_purchases(events: DataFrame) -> DataFrame:
    """Purchases per (UTC month, the row's own brand) and the brand's share of
    that month's purchases."""
    purchases = events.where(C.is_type("purchase") & F.col("event_time").isNotNull())
    counts = (purchases.groupBy(C.month_text().alias("month"), C.brand_or_unknown().alias("brand"))
              .agg(F.count(F.lit(1)).alias("n_purchases")))
    # The window runs over the aggregated (month, brand) rows only.
    month_total = F.sum("n_purchases").over(Window.partitionBy("month"))
    return counts.withColumn("share", F.col("n_purchases") / month_total)


# -------------------------------------------------------------------- timing

def hourly_traffic_profile(events: DataFrame) -> DataFrame:
    """Events, purchases and distinct users by UTC weekday (1 = Monday) and hour."""
    timed = events.where(F.col("event_time").isNotNull())
    return timed.groupBy(
        (F.weekday("event_time") + 1).alias("day_of_week"),
        F.hour("event_time").alias("hour"),
    ).agg(F.count(F.lit(1)).alias("n_events"),
          C.count_type("purchase").alias("n_purchases"),
          F.count_distinct("user_id").alias("n_users"))


# ---------------------------------------------------------------- products

def product_price_history(events: DataFrame) -> DataFrame:
    """Every (product, price) seen, with first and last time and event count."""
    priced = events.where(F.col("product_id").isNotNull() & F.col("price").isNotNull())
    return priced.groupBy("product_id", "price").agg(
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
        F.count(F.lit(1)).alias("n_events"))


def top_products_per_category(events: DataFrame, k: int = 3, buckets: int = 64) -> DataFrame:
    """The ``k`` most purchased products of each top-level category (ties by
    smaller product id).

    Two-phase top-k: products of a category are spread over ``buckets`` hash
    buckets, each keeps its own top ``k``, and the final ranking sorts at most
    ``k * buckets`` candidates per category, however many products it has.
    """
    purchases = events.where(C.is_type("purchase") & F.col("product_id").isNotNull()
                             & F.col("category_code").isNotNull())
    counts = (purchases.groupBy(C.top_category().alias("top_category"), "product_id")
              .agg(F.count(F.lit(1)).alias("n_purchases")))
    order = [F.desc("n_purchases"), F.asc("product_id")]
    bucket = F.pmod(F.xxhash64("product_id"), F.lit(buckets))
    local = (counts.withColumn("_bucket", bucket)
             .withColumn("_local", F.row_number().over(Window.partitionBy("top_category", "_bucket").orderBy(*order)))
             .where(F.col("_local") <= k))
    return (local.withColumn("rank", F.row_number().over(Window.partitionBy("top_category").orderBy(*order)))
            .where(F.col("rank") <= k)
            .select("top_category", "rank", "product_id", "n_purchases"))


# --------------------------------------------------------------------- users

def user_rfm(events: DataFrame) -> DataFrame:
    """Per purchasing user: last purchase, whole days from it to the end of the
    data, purchases, and their summed price in exact cents."""
    end = events.select(F.max("event_time")).scalar()
    purchases = events.where(C.is_type("purchase") & F.col("user_id").isNotNull()
                             & F.col("event_time").isNotNull())
    per_user = purchases.groupBy("user_id").agg(
        F.max("event_time").alias("last_purchase_time"),
        F.count(F.lit(1)).alias("n_purchases"),
        C.exact_sum_as_double(C.price_cents()).alias("purchase_value"))
    recency = F.floor((F.unix_micros(end) - F.unix_micros("last_purchase_time")) / F.lit(86_400_000_000))
    return per_user.select("user_id", "last_purchase_time", recency.cast("bigint").alias("recency_days"),
                           "n_purchases", "purchase_value")


def _month_index(column: F.Column) -> F.Column:
    return F.year(column) * 12 + F.month(column) - 1


def monthly_cohort_retention(events: DataFrame) -> DataFrame:
    """Users grouped by the month of their first event, and the share of each
    cohort active in each later month."""
    active = (events.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
              .select("user_id", _month_index(F.col("event_time")).alias("m"))
              .distinct())
    cohorts = active.groupBy("user_id").agg(F.min("m").alias("cohort"))
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    activity = (active.join(cohorts, "user_id")
                .groupBy("cohort", (F.col("m") - F.col("cohort")).alias("months_since"))
                .agg(F.count(F.lit(1)).alias("active_users")))
    month_text = F.format_string("%04d-%02d", F.floor(F.col("cohort") / 12).cast("int"),
                                 (F.col("cohort") % 12 + 1).cast("int"))
    return (activity.join(sizes, "cohort")
            .select(month_text.alias("cohort_month"), F.col("months_since").cast("int"),
                    "cohort_size", "active_users",
                    (F.col("active_users") / F.col("cohort_size")).alias("retention")))


# -------------------------------------------------------------- transitions

def event_type_transitions(events: DataFrame) -> DataFrame:
    """Counts of consecutive event-type pairs within sessions (ordered by time,
    type and product), and each pair's share of transitions from its type."""
    rows = (events.where(C.valid_session() & F.col("event_time").isNotNull())
            .select("user_session", "event_time", "event_type", "product_id"))
    linked = with_neighbour(rows, "user_session", "event_time", ["event_time", "event_type", "product_id"], "previous")
    pairs = linked.where("previous IS NOT NULL").select(
        F.col("previous.event_type").alias("from_type"), F.col("event_type").alias("to_type"))
    counts = pairs.groupBy("from_type", "to_type").agg(F.count(F.lit(1)).alias("n"))
    total_from = F.sum("n").over(Window.partitionBy("from_type"))
    return counts.withColumn("share", F.col("n") / total_from)


# ---------------------------------------------------------- added reports

def daily_revenue(events: DataFrame) -> DataFrame:
    """Per UTC date: purchase rows, purchasing users and the exact purchase
    value (the row's own price, NULL prices skipped)."""
    purchases = events.where(C.is_type("purchase") & F.col("event_time").isNotNull())
    return purchases.groupBy(C.event_date().alias("event_date")).agg(
        F.count(F.lit(1)).alias("n_purchases"),
        F.count_distinct("user_id").alias("n_buyers"),
        C.exact_sum_as_double(C.price_cents()).alias("purchase_value"))


def category_conversion(events: DataFrame) -> DataFrame:
    """Per top-level category of the row's own code (NULL code is one group):
    valid-session views, carts and purchases, and purchases per view and per
    cart (NULL when there are none)."""
    valid = events.where(C.valid_session())
    counts = valid.groupBy(C.top_category().alias("top_category")).agg(
        C.count_type("view").alias("n_views"), C.count_type("cart").alias("n_carts"),
        C.count_type("purchase").alias("n_purchases"))
    return counts.select(
        "*",
        F.when(F.col("n_views") > 0, F.col("n_purchases") / F.col("n_views")).alias("purchases_per_view"),
        F.when(F.col("n_carts") > 0, F.col("n_purchases") / F.col("n_carts")).alias("purchases_per_cart"))


# Upper bounds, in seconds, of the session-length buckets; longer sessions
# fall in the last, open bucket.
SESSION_LENGTH_BOUNDS = [0, 60, 300, 900, 1800, 3600, 7200]


def session_length_distribution(events: DataFrame) -> DataFrame:
    """Valid sessions with a time, by length bucket: the bucket's lower bound
    in seconds (inclusive upper bounds 0, 60, 300, 900, 1800, 3600, 7200, then
    open), sessions, and the share of all such sessions."""
    lengths = session_summary(events).where(F.col("duration_seconds").isNotNull())
    lows = [0] + [bound + 1 for bound in SESSION_LENGTH_BOUNDS[:-1]]
    bucket = F.lit(SESSION_LENGTH_BOUNDS[-1] + 1).cast("bigint")
    for bound, low in reversed(list(zip(SESSION_LENGTH_BOUNDS, lows))):
        bucket = F.when(F.col("duration_seconds") <= bound, F.lit(low).cast("bigint")).otherwise(bucket)
    counts = lengths.groupBy(bucket.alias("min_seconds")).agg(F.count(F.lit(1)).alias("n_sessions"))
    total = lengths.select(F.count(F.lit(1))).scalar()
    return counts.withColumn("share", F.col("n_sessions") / total)
