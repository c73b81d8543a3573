-- uses: ranked_customers
SELECT
    k, customer_id, revenue,
    sum(revenue) OVER (ORDER BY k)::DECIMAL(28, 2) AS top_k_revenue,
    100 * top_k_revenue / all_revenue AS top_k_share_pct
FROM ranked_customers
