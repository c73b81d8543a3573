-- uses: priced_calls
SELECT
    to_timestamp(floor(epoch(called_at) / 3600) * 3600) AS hour_start,
    agente AS agent,
    count(*) AS call_count,
    coalesce(sum(input_tokens), 0)::BIGINT AS input_tokens,
    coalesce(sum(output_tokens), 0)::BIGINT AS output_tokens,
    sum(cost)::DECIMAL(28, 8) AS cost_usd
FROM priced_calls
GROUP BY 1, 2
