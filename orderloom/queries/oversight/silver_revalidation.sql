-- uses: silver_requests AS given_requests, current_silver_lines AS given_lines, verdicts_by_version
SELECT
    document_id, report_status AS recorded_status, status AS rule_status, report_status = status AS status_agrees,
    reported_customer AS recorded_customer_id, customer_id AS rule_customer_id,
    reported_customer IS NOT DISTINCT FROM customer_id AS customer_agrees, blocking_issues
FROM given_requests JOIN verdicts_by_version USING (document_id)
WHERE version = 0
