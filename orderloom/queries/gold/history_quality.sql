-- uses: history_facts
SELECT
    coalesce(year, 'ALL') AS period,
    count(*) AS line_count,
    count(*) FILTER (is_incomplete) AS incomplete_lines,
    count(*) FILTER (price_drift_pct > 5) AS drifted_lines
FROM (SELECT *, coalesce(year(order_date)::VARCHAR, 'UNKNOWN') AS year FROM history_facts)
GROUP BY ROLLUP (year)
