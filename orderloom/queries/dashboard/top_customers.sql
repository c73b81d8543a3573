-- uses: ranked_customers
SELECT
    customer_id, customer_name, k::INTEGER AS revenue_rank, order_count, revenue,
    100 * revenue / all_revenue AS share_pct
FROM ranked_customers
WHERE k <= 5
