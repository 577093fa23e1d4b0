"""Which customers will order again soon, to choose whom a reorder campaign addresses."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions import comma_amount
from shoplens.operators.aggregates import global_value
from shoplens.session import written_table

DAY = 86_400
RECENT_DAYS = (30, 90, 180, 365)


def customer_orders(typed: DataFrame) -> DataFrame:
    """One row per order of a known customer, with ``at`` (its time in seconds) and what it held."""
    return (typed.where("customer_id is not null and order_id is not null")
            .groupBy("customer_id", "order_id")
            .agg(F.unix_seconds(F.min("order_ts").cast("timestamp")).alias("at"),
                 F.count(F.lit(1)).alias("lines"), F.max("rating").alias("rating"),
                 F.max(comma_amount(F.col("payment"))).cast("double").alias("paid"))
            .where("at is not null"))


def customers_at(orders: DataFrame, cut: int, days: int) -> DataFrame:
    """What is known of each customer at the moment ``cut``, as ``features``, and ``reordered``:
    whether an order followed within ``days``. Only sums are kept per customer, so a guest account
    with very many orders is no burden."""
    known = F.col("at") <= cut
    age = (cut - F.col("at")) / DAY

    def before(value):
        return F.when(known, value)

    recent = [F.log1p(F.count_if(known & (age < days_ago))) for days_ago in RECENT_DAYS]
    last, first = F.min(before(age)), F.max(before(age))
    n = F.count(before(F.lit(1)))
    features = [*recent, F.log1p(n), F.log1p(last), F.log1p(first), F.log1p((first - last) / n),
                F.log1p(F.coalesce(F.avg(before(F.greatest("paid", F.lit(0.0)))), F.lit(0.0))),
                F.coalesce(F.avg(before(F.col("rating"))), F.lit(3.0)), F.avg(before(F.col("lines")))]
    later = ~known & (F.col("at") <= cut + days * DAY)
    return (orders.groupBy("customer_id")
            .agg(F.array(*[f.cast("double") for f in features]).alias("features"),
                 F.max(later).alias("reordered"), F.max(known).alias("known"))
            .where("known").drop("known"))


def repurchase_prediction(typed: DataFrame, days: int = 90) -> DataFrame:
    """Every customer known ``days`` before the latest order, with a ``score`` from 0 to 1 for a new
    order since, and whether one ``reordered``.

    The model learns from the same question asked ``days`` earlier, whose answers were known by
    then. So nothing after the cut-off enters a score. Without two kinds of answers there is
    nothing to learn, and all scores are the share that reordered."""
    orders = written_table(customer_orders(typed), "customer-orders")
    latest = global_value(orders, F.max("at"))
    if latest is None:
        return customers_at(orders, 0, days).select(
            "customer_id", F.lit(0.0).alias("score"), "reordered")
    cut = latest - days * DAY
    past = written_table(customers_at(orders.where(F.col("at") <= cut), cut - days * DAY, days).select(
        array_to_vector("features").alias("features"),
        F.col("reordered").cast("double").alias("label")), "past-customers")
    now = customers_at(orders, cut, days)
    share = global_value(past, F.avg("label")) or 0.0
    if share in (0.0, 1.0):
        return now.select("customer_id", F.lit(share).alias("score"), "reordered")
    model = LogisticRegression(regParam=0.01, maxIter=50).fit(past)
    scored = model.transform(now.withColumn("features", array_to_vector("features")))
    return scored.select("customer_id", vector_to_array("probability")[1].alias("score"), "reordered")
