-- uses: priced_calls
SELECT
    coalesce(document_id, 'UNKNOWN') AS document_id,
    agente AS agent,
    count(*) AS call_count,
    coalesce(sum(input_tokens), 0)::BIGINT AS input_tokens,
    coalesce(sum(output_tokens), 0)::BIGINT AS output_tokens,
    sum(coalesce(input_tokens, 0) + coalesce(output_tokens, 0))::BIGINT AS total_tokens,
    sum(input_cost)::DECIMAL(28, 8) AS input_cost_usd,
    sum(output_cost)::DECIMAL(28, 8) AS output_cost_usd,
    sum(cost)::DECIMAL(28, 8) AS total_cost_usd
FROM priced_calls
GROUP BY 1, 2
