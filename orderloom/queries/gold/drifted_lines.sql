-- uses: history_facts
SELECT
    line_id, order_date, customer_id, product_code, unit_price, list_price, price_drift_pct,
    if(price_drift_pct > 0, 'over', 'under') AS direction
FROM history_facts JOIN dim_products USING (product_code)
WHERE abs(price_drift_pct) > 5
