"""Texts stored with every built model: one for the model, one for each column."""

from __future__ import annotations

from pyspark.sql import DataFrame

MODELS = {
    "stg_customers": "Cleaned customer rows of every batch.",
    "stg_sellers": "Cleaned seller rows of every batch.",
    "stg_products": "Cleaned product rows of every batch.",
    "stg_orders": "Order rows of every batch with parsed timestamps.",
    "stg_order_items": "Order lines of every batch.",
    "int_customers_latest": "The newest row of each customer_id.",
    "int_sellers_latest": "The newest row of each seller.",
    "int_products_latest": "The newest row of each product.",
    "int_orders_latest": "The newest row of each order.",
    "int_order_items_latest": "The newest row of each order line.",
    "dim_customers": "Current customers, one row per customer_id, keyed by a hash of the id.",
    "dim_sellers": "Current sellers, one row per seller_id, keyed by a hash of the id.",
    "dim_products": "Current products, one row per product_id, keyed by a hash of the id.",
    "dim_date": "Calendar days with Sunday-based weeks.",
    "fact_orders": "One row per current order with date keys and delivery metrics.",
    "fact_order_items": "One row per current line of a known order, with hashed keys and GMV.",
    "agg_orders": "Every current order with its line totals.",
    "agg_sales_daily": "Daily sales and delivery KPIs per purchase day.",
    "agg_seller_monthly": "Monthly sales and delivery KPIs per seller and purchase month.",
}

# A column name means the same in every table that has it.
COLUMNS = {
    # lineage
    "load_date": "Date of the batch that the row came with.",
    "ingestion_ts": "Time at which the batch was loaded.",
    "source_file": "Name of the landing file.",
    "source_uri": "Full path of the landing file.",
    # customers and sellers
    "customer_key": "Hash of customer_id.",
    "customer_id": "Customer identifier; each order has its own.",
    "customer_unique_id": "Identifier of the person behind several customer ids.",
    "customer_zip_code_prefix": "First five digits of the customer's postal code.",
    "customer_city": "Customer's city in lower case.",
    "customer_state": "Customer's state, two capital letters.",
    "seller_key": "Hash of seller_id.",
    "seller_id": "Seller identifier.",
    "seller_zip_code_prefix": "First five digits of the seller's postal code.",
    "seller_city": "Seller's city in lower case.",
    "seller_state": "Seller's state, two capital letters.",
    # products
    "product_key": "Hash of product_id.",
    "product_id": "Product identifier.",
    "product_category_name": "Product category in lower case.",
    "product_name_length": "Characters in the product's name.",
    "product_description_length": "Characters in the product's description.",
    "product_photos_qty": "Number of published photos.",
    "product_weight_g": "Weight in grams.",
    "product_length_cm": "Length in centimetres.",
    "product_height_cm": "Height in centimetres.",
    "product_width_cm": "Width in centimetres.",
    # calendar
    "date_key": "The day as a yyyymmdd number.",
    "date_day": "The day.",
    "year": "Calendar year.",
    "quarter": "Quarter of the year, 1 to 4.",
    "month": "Month of the year, 1 to 12.",
    "month_name": "English name of the month.",
    "day": "Day of the month.",
    "week_of_year": "Week number; weeks start on Sunday, and days before the first Sunday are week 0.",
    "day_of_week": "Day of the week; Sunday is 1.",
    "day_name": "English name of the weekday.",
    "is_weekend": "Whether the day is a Saturday or Sunday.",
    "month_start_date": "First day of the month.",
    "week_start_date": "The Sunday on or before the day.",
    "quarter_start_date": "First day of the quarter.",
    "year_start_date": "First day of the year.",
    # orders
    "order_id": "Order identifier.",
    "order_purchase_ts": "Time of purchase.",
    "order_approved_ts": "Time of payment approval.",
    "order_delivered_carrier_ts": "Time at which the carrier took the order.",
    "order_delivered_customer_ts": "Time of delivery to the customer.",
    "order_estimated_delivery_ts": "Promised delivery time.",
    "order_purchase_dt": "Day of purchase.",
    "order_purchase_date_key": "Purchase day as a yyyymmdd number.",
    "order_approved_date_key": "Day of payment approval as a yyyymmdd number.",
    "order_delivered_customer_date_key": "Day of delivery to the customer as a yyyymmdd number.",
    "order_estimated_delivery_date_key": "Promised delivery day as a yyyymmdd number.",
    "order_status": "Latest known status of the order.",
    "is_delivered": "Whether the order has a delivery date.",
    "delivery_days": "Days from purchase to delivery.",
    "delivery_delay_days": "Promised day minus delivery day; positive if early.",
    "is_delivered_on_time": "Whether the order arrived on the promised day or before.",
    # order lines
    "order_item_id": "Number of the line within its order.",
    "shipping_limit_ts": "Last time for the seller to ship.",
    "shipping_limit_dt": "Last day for the seller to ship.",
    "price": "Price of the line.",
    "freight_value": "Freight of the line.",
    "shipping_limit_date_key": "Last day for the seller to ship, as a yyyymmdd number.",
    "item_qty": "Units on the line; always 1.",
    "item_price": "Price of the line.",
    "item_freight": "Freight of the line.",
    "item_gmv": "Price plus freight; NULL if either is.",
    # line totals of an order
    "order_has_items": "Whether the order has at least one line.",
    "order_items_qty": "Number of lines; 0 without any.",
    "order_items_price": "Sum of line prices; 0 without any.",
    "order_freight": "Sum of line freights; 0 without any.",
    "order_gmv": "Sum of line GMV; 0 without any.",
    "avg_gmv_per_item": "GMV per line; NULL for an order without lines.",
    # KPIs
    "year_month": "Purchase month as a yyyymm number.",
    "orders_cnt": "Distinct orders with lines.",
    "items_cnt": "Number of lines.",
    "items_price_sum": "Sum of line prices.",
    "freight_sum": "Sum of line freights.",
    "gmv_sum": "Sum of line GMV.",
    "avg_order_value": "GMV per order.",
    "avg_item_value": "GMV per line.",
    "delivered_orders_cnt": "Orders delivered.",
    "on_time_orders_cnt": "Orders delivered on time.",
    "on_time_rate": "Share of delivered orders that arrived on time.",
    "orders_in_fact_cnt": "All orders of the day, with or without lines.",
}


def column_texts(table: DataFrame) -> dict[str, str]:
    """The text of each column of a built model."""
    return {c: COLUMNS[c] for c in table.columns}
