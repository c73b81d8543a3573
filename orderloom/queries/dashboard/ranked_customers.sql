-- uses: fact_order_lines
SELECT
    *,
    row_number() OVER (ORDER BY revenue DESC, customer_id) AS k,
    (SELECT nullif(sum(amount), 0) FROM fact_order_lines) AS all_revenue
FROM (
    SELECT
        customer_id, customer_name, count(DISTINCT order_key) AS order_count,
        coalesce(sum(amount), 0)::DECIMAL(28, 2) AS revenue
    FROM fact_order_lines JOIN dim_customers USING (customer_id)
    GROUP BY ALL)
