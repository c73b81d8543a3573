-- uses: silver_lines
SELECT
    document_id, from_correction, landed_at, report_status, count(line_number)::INTEGER AS line_count,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS revenue
FROM silver_winners LEFT JOIN silver_lines USING (state, document_id)
WHERE state = 'now'
GROUP BY ALL
