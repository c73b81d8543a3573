-- uses: order_header_findings, order_line_findings, correction_loop
SELECT
    rule, severity,
    count(*) AS finding_count,
    count(DISTINCT document_id) AS order_count,
    count(DISTINCT document_id) FILTER (NOT list_contains(split(open_rules, ','), rule)) AS cleared_orders,
    count(DISTINCT document_id) FILTER (final_status = 'VALID') AS ended_valid,
    count(DISTINCT document_id) FILTER (final_status = 'WARNING') AS ended_warning,
    count(DISTINCT document_id) FILTER (final_status = 'INVALID') AS ended_invalid,
    order_count / (SELECT count(*) FROM correction_loop) AS order_share
FROM (FROM order_header_findings UNION ALL BY NAME FROM order_line_findings) JOIN correction_loop USING (document_id)
GROUP BY rule, severity
