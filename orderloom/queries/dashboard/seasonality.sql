-- uses: fact_order_lines
WITH months AS (
    SELECT year(order_date) AS year, month(order_date)::INTEGER AS month, coalesce(sum(amount), 0) AS amount
    FROM fact_order_lines
    WHERE order_date IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT *, (SELECT count(*) FROM months other WHERE other.year = m.year AND other.amount > m.amount) AS better
    FROM months m
)
SELECT
    month,
    count(*)::INTEGER AS years_present,
    count(*) FILTER (better < 2)::INTEGER AS peak_years,
    sum(amount)::DECIMAL(28, 2) AS revenue,
    revenue / years_present AS avg_revenue,
    peak_years >= 2 AS recurring
FROM compared
GROUP BY month
