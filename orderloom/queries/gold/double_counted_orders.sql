-- uses: fact_orders
SELECT
    order_key, customer_id, order_date, order_number, revenue,
    count(*) OVER same AS group_size,
    min(order_key) OVER same AS kept_order_key,
    order_key != min(order_key) OVER same AS is_extra,
    count(DISTINCT data_origin) OVER same = 2 AS spans_sources
FROM fact_orders
WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND regexp_matches(order_number, '[^\s\v]')
WINDOW same AS (PARTITION BY customer_id, order_date, lower(trim(order_number, ' ')))
QUALIFY group_size > 1
