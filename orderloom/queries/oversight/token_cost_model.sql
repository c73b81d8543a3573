-- uses: priced_calls, totalled_final_orders
SELECT
    agente AS agent,
    count(*) AS call_count,
    CASE WHEN count(DISTINCT line_count) > 1 THEN regr_intercept(cost, line_count) END AS base_cost_usd,
    CASE WHEN count(DISTINCT line_count) > 1 THEN regr_slope(cost, line_count) END AS cost_per_line_usd,
    CASE WHEN count(DISTINCT line_count) > 1 AND count(DISTINCT cost) > 1 THEN regr_r2(cost, line_count) END AS r_squared
FROM priced_calls JOIN totalled_final_orders USING (document_id)
WHERE input_tokens IS NOT NULL AND output_tokens IS NOT NULL
GROUP BY agente
