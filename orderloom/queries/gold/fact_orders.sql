-- uses: fact_order_lines
SELECT order_key, customer_id, order_date, order_number, data_origin, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS revenue
FROM fact_order_lines
WHERE order_key IS NOT NULL
GROUP BY ALL
