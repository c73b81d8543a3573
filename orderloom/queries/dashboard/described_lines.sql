-- uses: fact_order_lines
SELECT
    f.*,
    coalesce(year(order_date)::VARCHAR, 'UNKNOWN') AS year,
    coalesce(strftime(order_date, '%Y-%m'), 'UNKNOWN') AS year_month,
    coalesce(category, 'UNKNOWN') AS category,
    coalesce(province, 'UNKNOWN') AS province
FROM fact_order_lines f LEFT JOIN dim_products USING (product_code) LEFT JOIN dim_customers USING (customer_id)
