-- uses: priced_calls, silver_outcomes
SELECT
    coalesce(o.outcome, 'ALL') AS outcome,
    count(*) AS order_count,
    coalesce(sum(calls), 0)::BIGINT AS call_count,
    coalesce(sum(cost), 0)::DECIMAL(28, 8) AS total_cost_usd,
    avg(cost) AS avg_cost_usd,
    max(cost)::DECIMAL(28, 8) AS max_cost_usd
FROM silver_outcomes o
JOIN (SELECT document_id, count(*) AS calls, sum(cost) AS cost FROM priced_calls GROUP BY ALL) USING (document_id)
GROUP BY ROLLUP (o.outcome)
