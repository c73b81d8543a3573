-- uses: fact_order_lines
SELECT
    line_id, data_origin, f.customer_id, f.product_code, amount,
    CASE WHEN f.customer_id IS NULL THEN 'missing' WHEN c.customer_id IS NULL THEN 'unknown' END AS customer_gap,
    CASE WHEN f.product_code IS NULL OR f.product_code = '' THEN 'missing'
        WHEN p.product_code IS NULL THEN 'unknown'
        WHEN category IS NULL THEN 'no_category' END AS product_gap
FROM fact_order_lines f
LEFT JOIN dim_customers c ON f.customer_id = c.customer_id
LEFT JOIN dim_products p ON f.product_code = p.product_code
WHERE is_incomplete
