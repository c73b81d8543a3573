-- uses: totalled_final_orders
WITH landings AS (
    SELECT document_id, landed_at, 0 AS stage, validation_status AS status FROM (SELECT DISTINCT * FROM silver_validation)
    UNION ALL
    SELECT document_id, landed_at, 1, correction_status FROM (SELECT DISTINCT * FROM silver_correction)
), latest AS (
    SELECT *, count(*) OVER (PARTITION BY document_id) AS silver_rows
    FROM landings
    QUALIFY row_number() OVER (PARTITION BY document_id ORDER BY landed_at DESC, stage DESC, status DESC NULLS LAST) = 1
)
SELECT
    document_id, silver_rows,
    CASE WHEN line_count IS NULL THEN 'not_accepted' WHEN json_type(body) != 'OBJECT' THEN 'unreadable'
        WHEN line_count = 0 THEN 'no_lines' ELSE 'loaded' END AS fate,
    coalesce(line_count, 0) AS fact_lines, coalesce(revenue, 0)::DECIMAL(28, 2) AS revenue, status AS latest_status,
    coalesce(latest.landed_at > used.landed_at, false) AS outdated
FROM latest
LEFT JOIN totalled_final_orders used USING (document_id)
LEFT JOIN (SELECT document_id, body FROM silver_winners WHERE state = 'now') USING (document_id)
