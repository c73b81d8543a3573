-- uses: routed_requests AS given_requests, request_lines AS given_lines, loop_ends, document_facts, history_facts
WITH document_rows AS (
    SELECT
        document_id || '-' || (line_number - 1) AS line_id, 'D:' || document_id AS order_key,
        TRY_CAST(regexp_extract(order_date_raw, '^\d{4}-\d\d-\d\d$') AS DATE) AS order_date, e.customer_id, amount,
        final_status AS validation_status, 'Pipeline Agentica' AS data_origin, category IS NULL AS is_incomplete
    FROM loop_ends e JOIN order_versions USING (document_id, version) JOIN line_versions USING (document_id, version)
    WHERE final_status != 'INVALID'
    UNION ALL BY NAME
    SELECT * FROM document_facts ANTI JOIN loop_ends ON order_key = 'D:' || document_id
)
SELECT
    coalesce(strftime(order_date, '%Y-%m'), 'UNKNOWN') AS year_month, data_origin, validation_status,
    count(DISTINCT order_key) AS order_count, count(DISTINCT customer_id) AS customer_count, count(*) AS line_count,
    count(*) FILTER (is_incomplete) AS incomplete_lines, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS revenue
FROM (FROM document_rows UNION ALL BY NAME FROM history_facts ANTI JOIN document_rows USING (line_id))
GROUP BY ALL
