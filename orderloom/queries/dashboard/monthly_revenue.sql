-- uses: described_lines
WITH months AS (
    SELECT
        year_month,
        strftime(min(order_date) - INTERVAL 1 YEAR, '%Y-%m') AS a_year_earlier,
        count(DISTINCT order_key) AS order_count,
        coalesce(sum(amount), 0)::DECIMAL(28, 2) AS revenue,
        coalesce(sum(amount) FILTER (data_origin = 'Storico'), 0)::DECIMAL(28, 2) AS history_revenue,
        coalesce(sum(amount) FILTER (data_origin != 'Storico'), 0)::DECIMAL(28, 2) AS document_revenue
    FROM described_lines
    GROUP BY year_month
)
SELECT this.* EXCLUDE (a_year_earlier), earlier.revenue AS prior_year_revenue
FROM months this LEFT JOIN months earlier ON earlier.year_month = this.a_year_earlier
