-- uses: routed_requests, request_lines
SELECT
    document_id, route, line_count,
    (count(line_number) - count(amount))::INTEGER AS unpriced_lines,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS computed_total,
    declared_total,
    (declared_total - computed_total)::DECIMAL(28, 2) AS difference,
    coalesce(difference = 0, false) AS agrees
FROM routed_requests LEFT JOIN request_lines USING (document_id)
WHERE route IN ('ordine', 'quotazione')
GROUP BY document_id, route, line_count, declared_total
