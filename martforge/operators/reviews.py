"""Review scores per order, and a model that foresees the low ones."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOW_SCORE = 2


def order_scores(raw_reviews: DataFrame) -> DataFrame:
    """(order_id, score): the mean over an order's distinct reviews, so repeated rows don't matter."""
    return raw_reviews.select("order_id", "review_id", "review_score").distinct().groupBy("order_id").agg(F.avg("review_score").alias("score"))


def low_score_labels(raw_reviews: DataFrame) -> DataFrame:
    """(order_id, label): 1 for an order with any low score."""
    low = (F.col("review_score") <= LOW_SCORE).cast("double")
    return raw_reviews.groupBy("order_id").agg(F.coalesce(F.max(low), F.lit(0.0)).alias("label"))


def delivery_features(agg_orders: DataFrame) -> DataFrame:
    """(order_id, features, purchase day) of each order: how its delivery went, and its size."""
    flag = lambda condition: F.coalesce(condition.cast("double"), F.lit(0.0))
    number = lambda name: F.coalesce(F.col(name).cast("double"), F.lit(0.0))
    days_late = F.greatest(-number("delivery_delay_days"), F.lit(0.0))
    features: dict[str, Column] = {
        "delivered": flag(F.col("is_delivered")),
        "late": flag(~F.col("is_delivered_on_time")),
        "days_late": F.least(days_late, F.lit(30.0)),
        "days_under_way": F.least(number("delivery_days"), F.lit(90.0)),
        "stopped": flag(F.col("order_status").isin("canceled", "unavailable")),
        "lines": F.least(number("order_items_qty"), F.lit(10.0)),
        "value": F.log1p(F.greatest(number("order_gmv"), F.lit(0.0))),
    }
    named = agg_orders.select("order_id", "order_purchase_date_key", *(c.alias(n) for n, c in features.items()))
    assembled = VectorAssembler(inputCols=list(features), outputCol="features").transform(named)
    return assembled.select("order_id", "order_purchase_date_key", "features")


def low_score_model(agg_orders: DataFrame, raw_reviews: DataFrame, first_scored_day: int) -> DataFrame:
    """(order_id, score) of the reviewed orders bought from a day (``yyyymmdd``) on: how likely a low score is.

    A logistic regression learns from the reviewed orders bought before that day. If none of those had a
    low score, or all had, that share is everyone's score; without any, it is 0.
    """
    labelled = delivery_features(agg_orders).join(low_score_labels(raw_reviews), "order_id")
    day = F.col("order_purchase_date_key")
    earlier = labelled.where(day < first_scored_day)
    later = labelled.where(day >= first_scored_day)
    lowest, highest = earlier.agg(F.min("label"), F.max("label")).first()
    if lowest == highest:
        return later.select("order_id", F.lit(lowest or 0.0).alias("score"))
    model = LogisticRegression(regParam=0.001, maxIter=50).fit(earlier.select("features", "label"))
    return model.transform(later).select("order_id", vector_to_array("probability")[1].alias("score"))
