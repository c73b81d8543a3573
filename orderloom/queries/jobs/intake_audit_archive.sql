-- uses: attempt_history, loop_ends
WITH histories AS (
    SELECT
        document_id, count(*)::INTEGER AS history_entries,
        string_agg(coalesce(validation_status, 'REFUSED'), ',' ORDER BY attempt) AS history_statuses
    FROM attempt_history
    GROUP BY document_id
)
SELECT document_id, file_name, kind, customer_raw, line_count, final_status, history_entries, history_statuses
FROM given_requests LEFT JOIN loop_ends USING (document_id) LEFT JOIN histories USING (document_id)
