-- uses: header_findings_by_version, line_findings_by_version
WITH findings AS (
    SELECT
        *,
        [CASE WHEN rule IN ('customer_missing', 'customer_unknown') THEN 'customer'
            WHEN rule = 'vat_mismatch' THEN 'vat'
            WHEN rule IN ('product_missing', 'product_unknown') THEN 'product'
            WHEN rule = 'bad_quantity' AND recovered_quantity IS NULL THEN 'quantity'
            WHEN rule IN ('empty_line', 'no_lines') THEN 'empty' END,
        CASE WHEN severity = 'ERROR' AND known AND list_price IS NULL THEN 'list_price' END] AS blocks
    FROM (FROM header_findings_by_version UNION ALL BY NAME FROM line_findings_by_version)
    LEFT JOIN line_versions USING (version, document_id, line_number)
), totals AS (
    SELECT version, document_id, count(*) AS lines, sum(amount) AS amount FROM line_versions GROUP BY ALL
)
SELECT
    version, document_id, customer_id,
    coalesce(max(lines), 0)::INTEGER AS total_lines,
    coalesce(max(totals.amount), 0)::DECIMAL(28, 2) AS total,
    count(*) FILTER (severity = 'ERROR')::INTEGER AS total_errors,
    count(*) FILTER (severity = 'WARNING')::INTEGER AS total_warnings,
    CASE WHEN total_errors > 0 THEN 'INVALID' WHEN total_warnings > 0 THEN 'WARNING' ELSE 'VALID' END AS status,
    if(bool_or(severity = 'ERROR' AND line_number IS NULL), 'ERROR', 'VALID') AS customer_status,
    count(DISTINCT line_number)::INTEGER AS faulty_lines,
    count(DISTINCT line_number) FILTER (severity = 'ERROR')::INTEGER AS error_lines,
    coalesce(string_agg(DISTINCT rule, ',' ORDER BY rule) FILTER (severity = 'ERROR'), '') AS blocking_issues,
    coalesce(string_agg(DISTINCT rule, ',' ORDER BY rule) FILTER (severity = 'WARNING'), '') AS review_required,
    coalesce(string_agg(DISTINCT rule, ',' ORDER BY rule), '') AS open_rules,
    nullif(array_to_string(list_sort(list_distinct(flatten(list(blocks)))), ','), '') AS blockers
FROM order_versions LEFT JOIN findings USING (version, document_id) LEFT JOIN totals USING (version, document_id)
GROUP BY version, document_id, customer_id
