-- uses: described_lines
SELECT
    *,
    100 * revenue / nullif(sum(revenue) OVER (), 0) AS share_pct,
    row_number() OVER (ORDER BY revenue DESC, category)::INTEGER AS revenue_rank
FROM (
    SELECT category, count(*) AS line_count, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS revenue
    FROM described_lines
    GROUP BY category)
