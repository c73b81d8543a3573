-- uses: described_lines
SELECT
    ['month_category', 'month', 'category', 'total'][grouping(l.year_month, l.category) + 1] AS level,
    coalesce(l.year_month, 'ALL') AS year_month,
    coalesce(l.category, 'ALL') AS category,
    count(*) AS line_count,
    count(DISTINCT order_key) AS orders,
    count(DISTINCT customer_id) AS customers
FROM described_lines l
GROUP BY CUBE (l.year_month, l.category)
HAVING count(*) > 0
