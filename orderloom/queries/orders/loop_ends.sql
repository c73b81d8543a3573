-- uses: loop_steps
SELECT
    document_id, customer_id, version, total_lines,
    arg_min(status, attempt) OVER (PARTITION BY document_id) AS first_status,
    status AS final_status, attempt AS attempts, correctable IS FALSE AS refused, open_rules, total AS final_total
FROM loop_steps
QUALIFY attempt = max(attempt) OVER (PARTITION BY document_id)
