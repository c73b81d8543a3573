-- uses: routed_requests AS given_requests, request_lines AS given_lines, verdicts_by_version
-- Leaves out the report's JSON, whose wording is free.
SELECT
    document_id,
    status AS validation_status,
    CASE status WHEN 'INVALID' THEN 'REJECT' WHEN 'WARNING' THEN 'HUMAN_REVIEW' ELSE 'AUTO_PROCESS' END
        AS recommended_action,
    customer_id, customer_status, total_lines, total_lines - faulty_lines AS valid_lines,
    faulty_lines - error_lines AS warning_lines, error_lines, total_errors, total_warnings, blocking_issues,
    review_required
FROM verdicts_by_version
WHERE version = 0
