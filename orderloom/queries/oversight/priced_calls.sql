SELECT DISTINCT
    *,
    coalesce(input_tokens, 0) * 0.00000044 AS input_cost,
    coalesce(output_tokens, 0) * 0.00000176 AS output_cost,
    input_cost + output_cost AS cost
FROM token_usage
