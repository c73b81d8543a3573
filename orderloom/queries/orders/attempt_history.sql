-- uses: correct_order_lines, loop_steps
WITH changes AS (
    SELECT document_id, 1 AS attempt, count(*) AS changed
    FROM correct_order_lines
    WHERE changed_fields != ''
    GROUP BY document_id
)
SELECT
    document_id, attempt,
    CASE WHEN correctable IS NOT FALSE THEN status END AS validation_status,
    CASE WHEN correctable IS NOT FALSE THEN total_errors END AS total_errors,
    CASE WHEN correctable IS NOT FALSE THEN total_warnings END AS total_warnings,
    correctable,
    CASE WHEN attempt > 0 THEN coalesce(changed, 0) END::INTEGER AS lines_changed,
    CASE WHEN NOT correctable THEN blockers END AS blockers
FROM loop_steps LEFT JOIN changes USING (document_id, attempt)
