-- uses: history_order_lines, dim_products
SELECT category AS original_name, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS column_total
FROM dim_products LEFT JOIN history_order_lines USING (product_code)
WHERE category IS NOT NULL
GROUP BY category
