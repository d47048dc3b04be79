"""DuckDB reference SQL: what each report job returns, stated over the raw tables."""

from __future__ import annotations

from martforge.plans.models_sql import with_models

_PADDED = "case when length({0}) < 5 then lpad({0}, 5, '0') else {0} end"

DELIVERY_LANES_SQL = with_models(
    f"""
    , place as (
        select prefix, median(lat) as lat, median(lng) as lng from (
            select distinct {_PADDED.format("geolocation_zip_code_prefix")} as prefix,
                   geolocation_lat as lat, geolocation_lng as lng from raw_geolocation)
        group by prefix),
    line as (
        select i.order_id, s.seller_state, c.customer_state, i.item_freight, o.delivery_days,
               sin(radians(cp.lat - sp.lat) / 2) as north, sin(radians(cp.lng - sp.lng) / 2) as east,
               cos(radians(sp.lat)) * cos(radians(cp.lat)) as narrowing
        from fact_order_items i
        left join fact_orders o on i.order_id = o.order_id
        left join dim_sellers s on i.seller_key = s.seller_key
        left join dim_customers c on i.customer_key = c.customer_key
        left join place sp on sp.prefix = {_PADDED.format("s.seller_zip_code_prefix")}
        left join place cp on cp.prefix = {_PADDED.format("c.customer_zip_code_prefix")}),
    timed as (
        select seller_state, customer_state, avg(delivery_days) as avg_delivery_days
        from (select distinct seller_state, customer_state, order_id, delivery_days from line) group by 1, 2)
    select l.seller_state, l.customer_state, count(*) as items_cnt, count(north) as located_items_cnt,
           avg(2 * 6371 * asin(sqrt(north * north + narrowing * east * east))) as avg_distance_km,
           avg(cast(item_freight as double)) as avg_freight, any_value(t.avg_delivery_days) as avg_delivery_days
    from line l
    join timed t on l.seller_state is not distinct from t.seller_state and l.customer_state is not distinct from t.customer_state
    group by 1, 2""",
    "fact_order_items", "fact_orders", "dim_sellers", "dim_customers",
)

CUSTOMER_COHORT_RETENTION_SQL = with_models(
    """
    , bought as (
        select customer_unique_id as buyer, order_purchase_date_key // 100 as month, order_gmv
        from agg_orders join dim_customers using (customer_key)
        where customer_unique_id is not null and order_purchase_date_key is not null),
    joined as (select *, min(month) over (partition by buyer) as cohort_month from bought),
    size as (select cohort_month, count(distinct buyer) as cohort_customers from joined group by 1)
    select cohort_month, (month // 100 - cohort_month // 100) * 12 + month % 100 - cohort_month % 100 as months_since,
           any_value(cohort_customers) as cohort_customers, count(distinct buyer) as active_customers,
           count(distinct buyer) / any_value(cohort_customers) as retention_rate,
           count(*) as orders_cnt, sum(order_gmv) as gmv_sum
    from joined join size using (cohort_month) group by 1, 2""",
    "agg_orders", "dim_customers",
)

RECONCILE_PAYMENTS_SQL = with_models(
    """
    , paid as (select order_id, sum(payment_value) as v from latest_payments group by 1),
    billed as (select order_id, sum(item_gmv) as v from fact_order_items group by 1),
    both_sides as (
        select order_id, coalesce(paid.v, 0) as p, coalesce(billed.v, 0) as b from paid full join billed using (order_id))
    select order_id, cast(p as double) as paid_value, cast(b as double) as billed_value, cast(p - b as double) as diff
    from both_sides where abs(p - b) > 0.01""",
    "fact_order_items", "latest_payments",
)

SALES_DASHBOARD_SQL = with_models(
    """
    , score as (
        select order_id, avg(review_score) as score
        from (select distinct order_id, review_id, review_score from raw_order_reviews) group by 1),
    line as (
        select i.order_id, i.order_purchase_date_key // 100 as year_month, i.item_gmv, c.customer_state,
               coalesce(t.product_category_name_english, p.product_category_name) as category
        from fact_order_items i
        left join dim_products p on i.product_key = p.product_key
        left join raw_category_translation t on p.product_category_name = t.product_category_name
        left join dim_customers c on i.customer_key = c.customer_key),
    sales as (
        select year_month, category, customer_state, count(*) as items_cnt, cast(sum(item_gmv) as double) as gmv_sum
        from line group by all),
    orders_of as (select distinct year_month, category, customer_state, order_id from line)
    select o.year_month, o.category, o.customer_state, count(*) as orders_cnt, any_value(s.items_cnt) as items_cnt,
           any_value(s.gmv_sum) as gmv_sum, count(*) filter (where f.is_delivered) as delivered_orders_cnt,
           count(*) filter (where f.is_delivered_on_time) as on_time_orders_cnt, avg(r.score) as avg_review_score
    from orders_of o
    join sales s on o.year_month is not distinct from s.year_month and o.category is not distinct from s.category
                and o.customer_state is not distinct from s.customer_state
    left join fact_orders f on o.order_id = f.order_id
    left join score r on o.order_id = r.order_id
    group by 1, 2, 3""",
    "fact_order_items", "fact_orders", "dim_products", "dim_customers",
)

# Rebuilds the figures once per batch, which the job itself avoids.
SALES_RESTATEMENTS_SQL = with_models(
    """
    , batch as (
        select load_date as b, lag(load_date) over (order by load_date) as previous
        from (select load_date from raw_orders union select load_date from raw_order_items)),
    o as (
        select b, order_id, cast(strftime(order_purchase_dt, '%Y%m%d') as bigint) as day,
               cast(order_delivered_customer_ts as date) as delivered, cast(order_estimated_delivery_ts as date) as promised
        from batch join stg_orders on load_date <= b
        qualify row_number() over (partition by b, order_id order by load_date desc, ingestion_ts desc) = 1),
    i as (
        select b, order_id, price + freight_value as gmv from batch join stg_order_items on load_date <= b
        qualify row_number() over (partition by b, order_id, order_item_id order by load_date desc, ingestion_ts desc) = 1),
    sold as (select b, day, count(distinct order_id) as orders_cnt, sum(gmv) as gmv_sum from i join o using (b, order_id) group by 1, 2),
    arrived as (
        select b, day, count(delivered) as delivered_orders_cnt, count(*) filter (where delivered <= promised) as on_time_orders_cnt
        from o group by 1, 2),
    daily as (
        select sold.*, delivered_orders_cnt, on_time_orders_cnt from sold left join arrived on sold.b = arrived.b and sold.day = arrived.day),
    sides as (
        select batch.b, day, d.* exclude (b, day), false as earlier from batch join daily d on d.b = batch.b where previous is not null
        union all
        select batch.b, day, d.* exclude (b, day), true as earlier from batch join daily d on d.b = previous),
    both_sides as (
        select b, day,
               max(orders_cnt) filter (where earlier) as o1, max(orders_cnt) filter (where not earlier) as o2,
               max(gmv_sum) filter (where earlier) as g1, max(gmv_sum) filter (where not earlier) as g2,
               max(delivered_orders_cnt) filter (where earlier) as d1, max(delivered_orders_cnt) filter (where not earlier) as d2,
               max(on_time_orders_cnt) filter (where earlier) as t1, max(on_time_orders_cnt) filter (where not earlier) as t2
        from sides group by 1, 2)
    select b as load_date, day as order_purchase_date_key, o1 as orders_cnt_before, o2 as orders_cnt_after,
           cast(g1 as double) as gmv_sum_before, cast(g2 as double) as gmv_sum_after,
           d1 as delivered_orders_cnt_before, d2 as delivered_orders_cnt_after,
           t1 as on_time_orders_cnt_before, t2 as on_time_orders_cnt_after
    from both_sides
    where o1 is distinct from o2 or g1 is distinct from g2 or d1 is distinct from d2 or t1 is distinct from t2""",
    "stg_orders", "stg_order_items",
)
