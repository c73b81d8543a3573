-- uses: fact_orders
SELECT
    data_origin, coalesce(year(order_date)::VARCHAR, 'UNKNOWN') AS year, list(revenue ORDER BY revenue) AS order_values
FROM fact_orders
GROUP BY ALL
