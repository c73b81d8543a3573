-- uses: recorded_loop_ends
SELECT
    document_id, count(DISTINCT reply_id) AS reply_count, max(received_at) AS last_received_at, final_status, attempts,
    stop_reason, next_stage, next_attempt
FROM review_replies JOIN recorded_loop_ends USING (document_id)
GROUP BY ALL
