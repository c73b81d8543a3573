-- uses: history_facts
SELECT
    product_code,
    year(order_date)::INTEGER AS year,
    count(*) AS line_count,
    count(*) FILTER (price_drift_pct > 5) AS over_lines,
    count(*) FILTER (price_drift_pct < -5) AS under_lines,
    min(price_drift_pct) AS min_drift_pct,
    median(price_drift_pct::DECIMAL(25, 2)) AS median_drift_pct,
    max(price_drift_pct) AS max_drift_pct,
    coalesce(sum(amount) FILTER (price_drift_pct > 5), 0)::DECIMAL(28, 2) AS over_revenue,
    count(DISTINCT customer_id) FILTER (price_drift_pct > 5) AS over_customers
FROM history_facts
WHERE price_drift_pct IS NOT NULL AND order_date IS NOT NULL
GROUP BY ALL
