"""Delivery lanes: seller state to customer state, by distance, freight and delivery time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def padded_prefix(prefix: Column) -> Column:
    """A postal prefix with the leading zeros that it may have lost."""
    return F.when(F.length(prefix) < 5, F.lpad(prefix, 5, "0")).otherwise(prefix)


def prefix_places(geolocation: DataFrame) -> DataFrame:
    """(prefix, lat, lng): the median latitude and the median longitude of a prefix's distinct points.

    The medians are exact, so a few points far away don't move a place.
    """
    points = geolocation.select(
        padded_prefix(F.col("geolocation_zip_code_prefix")).alias("prefix"),
        F.col("geolocation_lat").alias("lat"), F.col("geolocation_lng").alias("lng"),
    )
    return points.distinct().groupBy("prefix").agg(F.median("lat").alias("lat"), F.median("lng").alias("lng"))


def great_circle_km(lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column) -> Column:
    """Distance over a sphere in kilometres, from degrees; NULL if any is."""
    north, east = F.radians(lat_b - lat_a) / 2, F.radians(lng_b - lng_a) / 2
    chord = F.pow(F.sin(north), 2) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * F.pow(F.sin(east), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(chord > 1, 1.0).otherwise(chord)))


def _located(people: DataFrame, places: DataFrame, side: str) -> DataFrame:
    """State and place of each customer or seller."""
    prefix = padded_prefix(F.col(f"{side}_zip_code_prefix"))
    keyed = people.select(f"{side}_key", f"{side}_state", prefix.alias("prefix"))
    return keyed.join(places, "prefix", "left").select(
        f"{side}_key", f"{side}_state", F.col("lat").alias(f"{side}_lat"), F.col("lng").alias(f"{side}_lng")
    )


def delivery_lanes(
    fact_items: DataFrame, fact_orders: DataFrame, customers: DataFrame, sellers: DataFrame, geolocation: DataFrame
) -> DataFrame:
    """One row per pair of states; unknown states are NULL and form lanes of their own.

    Lines are summed per order and seller before they meet the dimensions, and per order and lane
    after, so that an order's delivery time counts once per lane.
    """
    places = prefix_places(geolocation)
    parcels = fact_items.groupBy("order_id", "seller_key", "customer_key").agg(
        F.count(F.lit(1)).alias("items"), F.sum("item_freight").alias("freight"), F.count("item_freight").alias("priced")
    )
    placed = parcels.join(_located(customers, places, "customer"), "customer_key", "left").join(
        _located(sellers, places, "seller"), "seller_key", "left"
    )
    distance = great_circle_km(*(F.col(c) for c in ("seller_lat", "seller_lng", "customer_lat", "customer_lng")))
    per_order = placed.withColumn("km", distance).groupBy("order_id", "seller_state", "customer_state").agg(
        F.sum("items").alias("items"), F.sum("freight").alias("freight"), F.sum("priced").alias("priced"),
        F.sum(F.when(F.col("km").isNotNull(), F.col("items"))).alias("located"), F.sum(F.col("km") * F.col("items")).alias("km"),
    )
    timed = per_order.join(fact_orders.select("order_id", "delivery_days"), "order_id", "left")
    located = F.coalesce(F.sum("located"), F.lit(0))
    return timed.groupBy("seller_state", "customer_state").agg(
        F.sum("items").alias("items_cnt"),
        located.alias("located_items_cnt"),
        (F.sum("km") / F.nullif(located, F.lit(0))).alias("avg_distance_km"),
        (F.sum("freight").cast("double") / F.nullif(F.sum("priced"), F.lit(0))).alias("avg_freight"),
        F.avg("delivery_days").alias("avg_delivery_days"),
    )
