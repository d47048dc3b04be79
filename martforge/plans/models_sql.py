"""Reference SQL (DuckDB dialect) for the model jobs in :mod:`martforge.plans.models`.

Each constant states what one job returns, over the raw tables registered as
views under their own names (``raw_orders``, ``raw_order_items``, ...). The
tests run them next to the Spark jobs and compare the results row for row.
They are a second, independent statement of the model definitions, written
in plain SQL rather than composed DataFrame calls.
"""

from __future__ import annotations

# White space at either end of a text: ASCII space and controls, vertical tab,
# next line, and every Unicode space separator (no-break spaces included).
_EDGE = r"'^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$'"


def _clean(col: str, case: str) -> str:
    return f"nullif({case}(regexp_replace({col}, {_EDGE}, '', 'g')), '')"


def _ts(col: str) -> str:
    return f"coalesce(try_strptime({col}, '%Y-%m-%d %H:%M:%S'), try_strptime({col}, '%Y-%m-%d'))"


def _key(date_expr: str) -> str:
    return f"cast(strftime({date_expr}, '%Y%m%d') as bigint)"


def _md5(col: str) -> str:
    return f"md5(coalesce(cast({col} as varchar), '_surrogate_key_null_'))"


_LINEAGE = "load_date, ingestion_ts, source_file, source_uri"

DIM_DATE_BODY = """
    select cast(strftime(d, '%Y%m%d') as bigint) as date_key, d as date_day,
           cast(year(d) as bigint) as year, cast(quarter(d) as bigint) as quarter,
           cast(month(d) as bigint) as month, strftime(d, '%B') as month_name,
           cast(day(d) as bigint) as day, cast(strftime(d, '%U') as bigint) as week_of_year,
           cast(dayofweek(d) + 1 as bigint) as day_of_week, strftime(d, '%A') as day_name,
           dayofweek(d) in (0, 6) as is_weekend,
           cast(date_trunc('month', d) as date) as month_start_date,
           cast(d - cast(dayofweek(d) as integer) as date) as week_start_date,
           cast(date_trunc('quarter', d) as date) as quarter_start_date,
           cast(date_trunc('year', d) as date) as year_start_date
    from (select cast(unnest(generate_series(date '2016-01-01', date '2020-12-31', interval 1 day)) as date) as d)"""

# Model bodies, each a SELECT over raw tables or earlier models.
MODEL_BODIES: dict[str, str] = {
    "stg_customers": f"""
        select customer_id, customer_unique_id, customer_zip_code_prefix,
               {_clean('customer_city', 'lower')} as customer_city,
               {_clean('customer_state', 'upper')} as customer_state, {_LINEAGE}
        from raw_customers""",
    "stg_sellers": f"""
        select seller_id, seller_zip_code_prefix,
               {_clean('seller_city', 'lower')} as seller_city,
               {_clean('seller_state', 'upper')} as seller_state, {_LINEAGE}
        from raw_sellers""",
    "stg_products": f"""
        select product_id, {_clean('product_category_name', 'lower')} as product_category_name,
               product_name_lenght as product_name_length,
               product_description_lenght as product_description_length,
               product_photos_qty, product_weight_g, product_length_cm, product_height_cm, product_width_cm,
               {_LINEAGE}
        from raw_products""",
    "stg_orders": f"""
        select order_id, customer_id, order_status,
               {_ts('order_purchase_timestamp')} as order_purchase_ts,
               {_ts('order_approved_at')} as order_approved_ts,
               {_ts('order_delivered_carrier_date')} as order_delivered_carrier_ts,
               {_ts('order_delivered_customer_date')} as order_delivered_customer_ts,
               {_ts('order_estimated_delivery_date')} as order_estimated_delivery_ts,
               cast({_ts('order_purchase_timestamp')} as date) as order_purchase_dt,
               {_LINEAGE}
        from raw_orders""",
    "stg_order_items": f"""
        select order_id, order_item_id, product_id, seller_id,
               shipping_limit_date as shipping_limit_ts,
               cast(timezone('UTC', shipping_limit_date) as date) as shipping_limit_dt,
               price, freight_value, {_LINEAGE}
        from raw_order_items""",
    "int_customers_latest": """
        select * from stg_customers
        qualify row_number() over (partition by customer_id
                                   order by load_date desc, ingestion_ts desc, source_file desc) = 1""",
    "int_sellers_latest": """
        select * from stg_sellers
        qualify row_number() over (partition by seller_id
                                   order by load_date desc, ingestion_ts desc, source_file desc) = 1""",
    "int_products_latest": """
        select * from stg_products
        qualify row_number() over (partition by product_id order by load_date desc, ingestion_ts desc) = 1""",
    "int_orders_latest": """
        select * from stg_orders
        qualify row_number() over (partition by order_id order by load_date desc, ingestion_ts desc) = 1""",
    "int_order_items_latest": """
        select * from stg_order_items
        qualify row_number() over (partition by order_id, order_item_id
                                   order by load_date desc, ingestion_ts desc) = 1""",
    "dim_customers": f"select {_md5('customer_id')} as customer_key, * from int_customers_latest",
    "dim_sellers": f"select {_md5('seller_id')} as seller_key, * from int_sellers_latest",
    "dim_products": f"select {_md5('product_id')} as product_key, * from int_products_latest",
    "fact_orders": f"""
        select order_id, {_md5('customer_id')} as customer_key,
               {_key('cast(order_purchase_ts as date)')} as order_purchase_date_key,
               {_key('cast(order_approved_ts as date)')} as order_approved_date_key,
               {_key('cast(order_delivered_customer_ts as date)')} as order_delivered_customer_date_key,
               {_key('cast(order_estimated_delivery_ts as date)')} as order_estimated_delivery_date_key,
               order_status,
               order_delivered_customer_ts is not null as is_delivered,
               date_diff('day', cast(order_purchase_ts as date), cast(order_delivered_customer_ts as date))
                   as delivery_days,
               date_diff('day', cast(order_delivered_customer_ts as date), cast(order_estimated_delivery_ts as date))
                   as delivery_delay_days,
               cast(order_delivered_customer_ts as date) <= cast(order_estimated_delivery_ts as date)
                   as is_delivered_on_time
        from int_orders_latest""",
    "join_items_orders": """
        select i.order_id, i.order_item_id, i.product_id, i.seller_id, i.shipping_limit_ts,
               i.price, i.freight_value, o.customer_id, o.order_purchase_dt
        from int_order_items_latest i join int_orders_latest o on i.order_id = o.order_id""",
    "fact_order_items": f"""
        select order_id, order_item_id, {_md5('product_id')} as product_key, {_md5('seller_id')} as seller_key,
               {_md5('customer_id')} as customer_key,
               {_key('order_purchase_dt')} as order_purchase_date_key,
               {_key("cast(timezone('UTC', shipping_limit_ts) as date)")} as shipping_limit_date_key,
               cast(1 as bigint) as item_qty, price as item_price, freight_value as item_freight,
               price + freight_value as item_gmv
        from join_items_orders""",
    "orphan_order_items": """
        select order_id, order_item_id, seller_id, price, load_date
        from int_order_items_latest i
        where not exists (select 1 from int_orders_latest o where o.order_id = i.order_id)""",
    "agg_orders": """
        with t as (
            select order_id, count(*) as n, sum(item_qty) as q, sum(item_price) as p,
                   sum(item_freight) as f, sum(item_gmv) as g
            from fact_order_items group by order_id)
        select o.*, t.n is not null as order_has_items,
               cast(coalesce(t.q, 0) as bigint) as order_items_qty,
               cast(coalesce(t.p, 0) as double) as order_items_price,
               cast(coalesce(t.f, 0) as double) as order_freight,
               cast(coalesce(t.g, 0) as double) as order_gmv,
               cast(coalesce(t.g, 0) as double) / nullif(coalesce(t.q, 0), 0) as avg_gmv_per_item
        from fact_orders o left join t on o.order_id = t.order_id""",
    "agg_sales_daily": """
        with i as (
            select order_purchase_date_key, count(distinct order_id) as orders_cnt,
                   cast(sum(item_qty) as bigint) as items_cnt, sum(item_price) as p,
                   sum(item_freight) as f, sum(item_gmv) as g
            from fact_order_items group by 1),
        o as (
            select order_purchase_date_key, count(*) as orders_in_fact_cnt,
                   count(*) filter (where is_delivered) as delivered_orders_cnt,
                   count(*) filter (where is_delivered_on_time) as on_time_orders_cnt
            from fact_orders group by 1)
        select i.order_purchase_date_key, orders_cnt, items_cnt,
               cast(p as double) as items_price_sum, cast(f as double) as freight_sum,
               cast(g as double) as gmv_sum,
               cast(g as double) / nullif(orders_cnt, 0) as avg_order_value,
               cast(g as double) / nullif(items_cnt, 0) as avg_item_value,
               delivered_orders_cnt, on_time_orders_cnt,
               on_time_orders_cnt / nullif(delivered_orders_cnt, 0) as on_time_rate,
               orders_in_fact_cnt
        from i left join o on i.order_purchase_date_key = o.order_purchase_date_key""",
    "agg_seller_monthly": """
        with sold as (
            select seller_key, order_purchase_date_key // 100 as ym, order_id, sum(item_qty) as qty,
                   sum(item_price) as price, sum(item_freight) as freight, sum(item_gmv) as gmv
            from fact_order_items group by all),
        summed as (
            select seller_key, ym, count(*) as orders, cast(sum(qty) as bigint) as items, sum(price) as price,
                   sum(freight) as freight, cast(sum(gmv) as double) as gmv,
                   count(*) filter (where is_delivered) as arrived,
                   count(*) filter (where is_delivered_on_time) as in_time
            from sold left join fact_orders using (order_id) group by all)
        select ym as year_month, ym // 100 as year, ym % 100 as month, seller_key,
               orders as orders_cnt, items as items_cnt, cast(price as double) as items_price_sum,
               cast(freight as double) as freight_sum, gmv as gmv_sum, gmv / orders as avg_order_value,
               gmv / items as avg_item_value, arrived as delivered_orders_cnt,
               in_time as on_time_orders_cnt, in_time / nullif(arrived, 0) as on_time_rate
        from summed""",
    "dim_date": DIM_DATE_BODY,
    "latest_payments": """
        select * from raw_order_payments
        qualify row_number() over (partition by order_id, payment_sequential
                                   order by load_date desc, ingestion_ts desc) = 1""",
}

# What each body reads, in build order.
MODEL_DEPENDENCIES: dict[str, tuple[str, ...]] = {
    "int_customers_latest": ("stg_customers",),
    "int_sellers_latest": ("stg_sellers",),
    "int_products_latest": ("stg_products",),
    "int_orders_latest": ("stg_orders",),
    "int_order_items_latest": ("stg_order_items",),
    "dim_customers": ("int_customers_latest",),
    "dim_sellers": ("int_sellers_latest",),
    "dim_products": ("int_products_latest",),
    "fact_orders": ("int_orders_latest",),
    "join_items_orders": ("int_order_items_latest", "int_orders_latest"),
    "fact_order_items": ("join_items_orders",),
    "orphan_order_items": ("int_order_items_latest", "int_orders_latest"),
    "agg_orders": ("fact_orders", "fact_order_items"),
    "agg_sales_daily": ("fact_orders", "fact_order_items"),
    "agg_seller_monthly": ("fact_orders", "fact_order_items"),
}


def _closure(name: str, seen: list[str]) -> list[str]:
    for dep in MODEL_DEPENDENCIES.get(name, ()):
        _closure(dep, seen)
    for dep in MODEL_DEPENDENCIES.get(name, ()):
        if dep not in seen:
            seen.append(dep)
    return seen


def with_models(final_select: str, *needed: str) -> str:
    """A statement whose CTEs define ``needed`` models (and what they read) before ``final_select``."""
    order: list[str] = []
    for n in needed:
        for dep in _closure(n, []):
            if dep not in order:
                order.append(dep)
        if n not in order:
            order.append(n)
    ctes = ",\n".join(f"{n} as ({MODEL_BODIES[n]})" for n in order)
    return f"with {ctes}\n{final_select.lstrip()}"


STG_CUSTOMERS_SQL = with_models("select * from stg_customers", "stg_customers")
STG_SELLERS_SQL = with_models("select * from stg_sellers", "stg_sellers")
STG_PRODUCTS_SQL = with_models("select * from stg_products", "stg_products")
STG_ORDERS_SQL = with_models("select * from stg_orders", "stg_orders")
STG_ORDER_ITEMS_SQL = with_models("select * from stg_order_items", "stg_order_items")
INT_CUSTOMERS_LATEST_SQL = with_models("select * from int_customers_latest", "int_customers_latest")
INT_SELLERS_LATEST_SQL = with_models("select * from int_sellers_latest", "int_sellers_latest")
INT_PRODUCTS_LATEST_SQL = with_models("select * from int_products_latest", "int_products_latest")
INT_ORDERS_LATEST_SQL = with_models("select * from int_orders_latest", "int_orders_latest")
INT_ORDER_ITEMS_LATEST_SQL = with_models("select * from int_order_items_latest", "int_order_items_latest")
LATEST_PAYMENTS_SQL = MODEL_BODIES["latest_payments"]
DIM_CUSTOMERS_SQL = with_models("select * from dim_customers", "dim_customers")
DIM_SELLERS_SQL = with_models("select * from dim_sellers", "dim_sellers")
DIM_PRODUCTS_SQL = with_models("select * from dim_products", "dim_products")
FACT_ORDERS_SQL = with_models("select * from fact_orders", "fact_orders")
FACT_ORDER_ITEMS_SQL = with_models("select * from fact_order_items", "fact_order_items")
JOIN_ITEMS_ORDERS_SQL = with_models("select * from join_items_orders", "join_items_orders")
ORPHAN_ORDER_ITEMS_SQL = with_models("select * from orphan_order_items", "orphan_order_items")
AGG_ORDERS_SQL = with_models("select * from agg_orders", "agg_orders")
AGG_SALES_DAILY_SQL = with_models("select * from agg_sales_daily", "agg_sales_daily")
DIM_DATE_SQL = with_models("select * from dim_date", "dim_date")
AGG_SELLER_MONTHLY_SQL = with_models("select * from agg_seller_monthly", "agg_seller_monthly")
