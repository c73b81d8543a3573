-- uses: silver_candidates
-- The winning version of each document in two states of Silver: 'now', and 'before' June 2025.
WITH states AS (
    SELECT 'now' AS state, * FROM silver_candidates
    UNION ALL SELECT 'before', * FROM silver_candidates WHERE landed_at < TIMESTAMPTZ '2025-06-01 00:00:00+00'
)
SELECT
    *,
    if(json_valid(order_json), order_json, 'null')::JSON AS body,
    if(json_valid(validation_json), validation_json, 'null')::JSON AS report,
    coalesce(report ->> 'validation_status', 'VALID') AS report_status,
    nullif(report ->> '$.customer_validation.matched_customer_id', '') AS reported_customer
FROM states
QUALIFY row_number() OVER (
    PARTITION BY state, document_id
    ORDER BY from_correction DESC, landed_at DESC, order_json DESC, validation_json DESC, file_name DESC
) = 1
