-- uses: document_headers AS given_requests, price_document_lines AS given_lines, loop_ends, document_facts, history_facts
-- The figures of documents_to_dashboard_run that orders in prose have no part in.
WITH document_rows AS (
    SELECT
        document_id || '-' || (line_number - 1) AS line_id, 'D:' || document_id AS order_key,
        TRY_CAST(order_date_raw AS DATE) AS order_date, amount, 'Pipeline Agentica' AS data_origin, true AS from_inbox
    FROM loop_ends JOIN order_versions USING (document_id, version) JOIN line_versions USING (document_id, version)
    WHERE final_status != 'INVALID'
    UNION ALL BY NAME
    SELECT * FROM document_facts ANTI JOIN loop_ends ON order_key = 'D:' || document_id
)
SELECT
    coalesce(strftime(order_date, '%Y-%m'), 'UNKNOWN') AS year_month, data_origin,
    count(DISTINCT order_key) AS order_count, count(*) AS line_count, coalesce(sum(amount), 0) AS revenue,
    count(DISTINCT order_key) FILTER (from_inbox) AS inbox_orders,
    coalesce(sum(amount) FILTER (from_inbox), 0) AS inbox_revenue
FROM (FROM document_rows UNION ALL BY NAME FROM history_facts ANTI JOIN document_rows USING (line_id))
GROUP BY ALL
