-- uses: fact_order_lines
SELECT
    count(DISTINCT order_key) AS order_count,
    count(DISTINCT customer_id) AS customer_count,
    count(*) AS line_count,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS revenue,
    revenue / nullif(order_count, 0) AS avg_order_value
FROM fact_order_lines
