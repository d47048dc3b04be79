"""A hand-sized set of raw tables with every edge case the marts must handle.

All rows are made up for the tests: two batches of orders and lines covering
fan-out, an order without lines, an orphan line, an unparseable timestamp, a
delivery without an estimate, and a late update outside the lookback window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.sources.raw import ddl

BATCH_1, BATCH_2 = "2018-10-01", "2018-10-02"


def _stamp(df: DataFrame, file: str) -> DataFrame:
    return df.withColumns({
        "ingestion_ts": F.concat(F.col("load_date").cast("string"), F.lit(" 06:00:00")).cast("timestamp"),
        "source_file": F.lit(file),
        "source_uri": F.concat(F.lit("mem://landing/dt="), F.col("load_date").cast("string"), F.lit("/" + file)),
    })


def raw_tables(spark: SparkSession) -> dict[str, DataFrame]:
    orders = spark.createDataFrame(
        [
            ("o1", "c1", "delivered", "2018-01-31 23:30:00", "2018-01-31 23:40:00", "2018-02-01 10:00:00",
             "2018-02-05 18:00:00", "2018-02-05 00:00:00", BATCH_1),
            ("o2", "c2", "shipped", "2018-01-31 08:00:00", "2018-01-31 09:00:00", "2018-02-02 10:00:00",
             None, "2018-02-10 00:00:00", BATCH_1),
            ("o3", "c3", "canceled", "2018-02-01 10:00:00", None, None, "n/a", "2018-02-15 00:00:00", BATCH_1),
            ("o4", "c4", "delivered", "2018-02-03 09:00:00", "2018-02-03 10:00:00", "2018-02-04 10:00:00",
             "2018-02-06 09:00:00", None, BATCH_1),
            ("o2", "c2", "delivered", "2018-01-31 08:00:00", "2018-01-31 09:00:00", "2018-02-02 10:00:00",
             "2018-02-12 10:00:00", "2018-02-10", BATCH_2),
            ("o5", "c5", "shipped", "2018-02-02 12:00:00", "2018-02-02 13:00:00", "2018-02-03 10:00:00",
             None, "2018-02-20 00:00:00", BATCH_2),
        ],
        "order_id string, customer_id string, order_status string, order_purchase_timestamp string, "
        "order_approved_at string, order_delivered_carrier_date string, order_delivered_customer_date string, "
        "order_estimated_delivery_date string, load_date string",
    ).withColumn("load_date", F.col("load_date").cast("date"))
    items = spark.createDataFrame(
        [
            ("o1", 1, "p1", "s1", "100.00", "10.00", BATCH_1),
            ("o1", 2, "p1", "s1", "100.00", "10.00", BATCH_1),
            ("o1", 3, "p2", "s2", "50.00", "5.00", BATCH_1),
            ("o2", 1, "p2", "s1", "20.00", "2.50", BATCH_1),
            ("o4", 1, "p1", "s2", "30.00", "0.00", BATCH_1),
            ("o9", 1, "p1", "s1", "99.00", "1.00", BATCH_1),
            ("o5", 1, "p2", "s2", "40.00", "4.00", BATCH_2),
        ],
        "order_id string, order_item_id long, product_id string, seller_id string, price string, "
        "freight_value string, load_date string",
    ).select(
        "order_id", "order_item_id", "product_id", "seller_id",
        F.lit("2018-02-10 00:00:00").cast("timestamp").alias("shipping_limit_date"),
        F.col("price").cast("decimal(18,2)"), F.col("freight_value").cast("decimal(18,2)"),
        F.col("load_date").cast("date"),
    )
    customers = spark.createDataFrame(
        [(f"c{i}", f"u{i}", "01037", "  São Paulo\t", " sp ", BATCH_1) for i in range(1, 5)]
        + [("c5", "u5", "20000", "Rio de Janeiro ", "RJ", BATCH_2)],
        "customer_id string, customer_unique_id string, customer_zip_code_prefix string, customer_city string, "
        "customer_state string, load_date string",
    ).withColumn("load_date", F.col("load_date").cast("date"))
    sellers = spark.createDataFrame(
        [("s1", "01001", "campinas", "SP", BATCH_1), ("s2", "30000", " Belo Horizonte", "mg", BATCH_1)],
        "seller_id string, seller_zip_code_prefix string, seller_city string, seller_state string, load_date string",
    ).withColumn("load_date", F.col("load_date").cast("date"))
    products = spark.createDataFrame(
        [("p1", "Moveis ", 10, 100, 1, 500, 10, 10, 10, BATCH_1), ("p2", None, None, None, None, 0, 5, 5, 5, BATCH_1)],
        "product_id string, product_category_name string, product_name_lenght long, product_description_lenght long, "
        "product_photos_qty long, product_weight_g long, product_length_cm long, product_height_cm long, "
        "product_width_cm long, load_date string",
    ).withColumn("load_date", F.col("load_date").cast("date"))
    payments = spark.createDataFrame(
        [("o1", 1, "credit_card", 1, "275.00", BATCH_1)],
        "order_id string, payment_sequential long, payment_type string, payment_installments long, payment_value string, "
        "load_date string",
    ).withColumns({"payment_value": F.col("payment_value").cast("decimal(18,2)"), "load_date": F.col("load_date").cast("date")})
    reviews = spark.createDataFrame(
        [("r1", "o1", 5, None, None, "2018-02-06 00:00:00", None, BATCH_1)],
        "review_id string, order_id string, review_score long, review_comment_title string, review_comment_message string, "
        "review_creation_date string, review_answer_timestamp string, load_date string",
    ).withColumn("load_date", F.col("load_date").cast("date"))
    files = {
        "raw_order_payments": (payments, "order_payments.csv"), "raw_order_reviews": (reviews, "order_reviews.csv"),
        "raw_orders": (orders, "orders.csv"), "raw_order_items": (items, "order_items.csv"),
        "raw_customers": (customers, "customers.csv"), "raw_sellers": (sellers, "sellers.csv"),
        "raw_products": (products, "products.csv"),
    }
    out = {}
    for name, (df, file) in files.items():
        stamped = _stamp(df, file)
        cols = [c.split("`")[1] for c in ddl(name).split(", ")]
        out[name] = stamped.select(*cols)
    return out
