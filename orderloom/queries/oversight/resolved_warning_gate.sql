-- uses: totalled_final_orders
WITH latest AS (
    FROM operator_reviews
    QUALIFY row_number() OVER (PARTITION BY document_id ORDER BY decided_at DESC, review_id DESC) = 1
)
SELECT
    document_id, report_status, decision,
    report_status != 'WARNING' OR decision IS NOT DISTINCT FROM 'APPROVED' AS admitted, line_count, revenue
FROM totalled_final_orders LEFT JOIN latest USING (document_id)
