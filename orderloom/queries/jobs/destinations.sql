-- uses: loop_ends
SELECT
    r.*, e.* EXCLUDE (document_id),
    CASE WHEN final_status = 'VALID' THEN 'erp' WHEN route IN ('info', 'quotazione') THEN 'outbox' ELSE 'review' END
        AS destination
FROM given_requests r LEFT JOIN loop_ends e ON r.document_id = e.document_id
