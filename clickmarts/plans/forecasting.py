"""What to expect of the next four weeks: purchases per product, and users who come back.

Both forecasts are also made as of four weeks before the last event, from the
rows known by then, and returned beside what happened since.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmarts.functions import columns as C
from clickmarts.session import materialize

DAYS = 28
DAY_MICROS = 86_400_000_000
#: Days after which a purchase tells half as much about future demand.
HALF_LIFE = 112


# ------------------------------------------------------------------- demand

def _weight(age_days: Column) -> Column:
    return F.pow(F.lit(0.5), age_days / HALF_LIFE)


def _expected(rates: DataFrame, demand: str, known: Column, history_days: float) -> Column:
    """Expected purchases in ``DAYS`` days from each product's weighted past purchases.

    A product's own rate is drawn towards the mean of all products by the share of
    the rates' variance that chance alone explains, taking purchases as random arrivals.
    """
    if history_days <= 0:
        return F.lit(0.0)
    weight = HALF_LIFE / math.log(2) * (1 - 0.5 ** (history_days / HALF_LIFE)) / DAYS
    square = HALF_LIFE / math.log(4) * (1 - 0.25 ** (history_days / HALF_LIFE)) / DAYS
    rate = F.col(demand) / weight
    mean, variance = rates.where(known).agg(F.avg(rate), F.var_pop(rate)).first()
    own = max(0.0, 1 - mean * square / weight ** 2 / variance) if variance else 0.0
    return own * rate + (1 - own) * (mean or 0.0)


def demand_forecast(events: DataFrame) -> DataFrame:
    """Rows (product_id, actual, backtest, forecast), one per product of any event.

    actual counts the purchases of the last ``DAYS`` days, backtest is their forecast
    from the rows before, and forecast is for the ``DAYS`` days after the last event.
    Rows without a product or time are left out.
    """
    rows = events.where("product_id IS NOT NULL AND event_time IS NOT NULL").select(
        "product_id", C.is_type("purchase").alias("bought"), F.unix_micros("event_time").alias("at"))
    first, last = rows.agg(F.min("at"), F.max("at")).first()
    first, last = first or 0, last or 0
    age = (F.lit(last) - F.col("at")) / DAY_MICROS
    earlier = F.col("at") <= last - DAYS * DAY_MICROS
    demand = materialize(rows.groupBy("product_id").agg(
        F.count_if(F.col("bought") & ~earlier).alias("actual"),
        F.coalesce(F.sum(F.when(F.col("bought") & earlier, _weight(age - DAYS))), F.lit(0.0)).alias("past"),
        F.coalesce(F.sum(F.when(F.col("bought"), _weight(age))), F.lit(0.0)).alias("all"),
        F.max(earlier).alias("known")), "product_demand")
    history = (last - first) / DAY_MICROS
    return demand.select("product_id", "actual", _expected(demand, "past", F.col("known"), history - DAYS).alias("backtest"),
                         _expected(demand, "all", F.lit(True), history).alias("forecast"))


# ------------------------------------------------------------ returning users

SIGNS = ["since_last", "since_first", "active_days", "lately_active_days"]


def _signs(origin: int) -> Column:
    """A user's behaviour up to ``origin`` days before the last event; NULL for users unknown then."""
    seen = F.col("age") >= origin
    since_last = F.min(F.when(seen, F.col("exact_age"))) - origin
    values = [since_last, F.max(F.when(seen, F.col("exact_age"))) - origin, F.count_if(seen), F.count_if(seen & (F.col("age") < origin + DAYS))]
    return F.when(since_last.isNotNull(), F.struct(*[F.log1p(value.cast("double")).alias(name) for name, value in zip(SIGNS, values)]))


def _chance(users: DataFrame, learn_from: str, returned: str, apply_to: str) -> DataFrame:
    """``users`` with the column chance, learned from an earlier time and what followed it."""
    examples = users.where(F.col(learn_from).isNotNull()).select(f"{learn_from}.*", F.col(returned).cast("double").alias("label"))
    known = users.where(F.col(apply_to).isNotNull()).select("user_id", f"{apply_to}.*")
    total, came = examples.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if not 0 < came < total:  # nothing to tell users apart by
        return known.select("user_id", F.lit((came + 1) / (total + 2)).alias("chance"))
    model = Pipeline(stages=[VectorAssembler(inputCols=SIGNS, outputCol="features"), LogisticRegression(maxIter=50, regParam=0.0001)]).fit(examples)
    return model.transform(known).select("user_id", vector_to_array("probability")[1].alias("chance"))


def user_return_forecast(events: DataFrame) -> DataFrame:
    """Rows (user_id, returned, backtest, forecast), one per user of any event with a time.

    returned tells whether a user known ``DAYS`` days before the last event came back
    since, and backtest is the chance of that from the rows before; both are NULL for
    newer users.  forecast is the chance to come back within ``DAYS`` days after the last event.
    """
    rows = events.where("user_id IS NOT NULL AND event_time IS NOT NULL").select("user_id", F.unix_micros("event_time").alias("at"))
    last = rows.agg(F.max("at")).first()[0] or 0
    age = F.floor((F.lit(last) - F.col("at")) / DAY_MICROS)
    # One row per user and day, with the exact age of that day's latest event.
    days = rows.groupBy("user_id", age.alias("age")).agg(((F.lit(last) - F.max("at")) / DAY_MICROS).alias("exact_age"))

    def active(start: int) -> Column:
        return F.count_if((F.col("age") >= start) & (F.col("age") < start + DAYS)) > 0

    users = materialize(days.groupBy("user_id").agg(
        _signs(0).alias("now"), _signs(DAYS).alias("before"), _signs(2 * DAYS).alias("long_before"),
        active(0).alias("returned"), active(DAYS).alias("returned_before")), "user_activity")
    backtest = _chance(users, "long_before", "returned_before", "before").withColumnRenamed("chance", "backtest")
    forecast = _chance(users, "before", "returned", "now").withColumnRenamed("chance", "forecast")
    return users.join(forecast, "user_id").join(backtest, "user_id", "left").select(
        "user_id", F.when(F.col("before").isNotNull(), F.col("returned")).alias("returned"), "backtest", "forecast")
