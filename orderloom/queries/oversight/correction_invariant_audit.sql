-- uses: corrected_order_pairs AS given_bodies, body_lines
WITH positions AS (
    SELECT
        document_id, line_number, bool_or(side = 'before') AS was, bool_or(side = 'after') AS is_now,
        count(DISTINCT (product_code, quantity, unit, unit_price, amount)) = 2 AS changed,
        count(DISTINCT [product_code]) = 2 AS recoded,
        bool_or(list_contains(valid_lines, line_number)) AS was_valid
    FROM body_lines
    GROUP BY document_id, line_number
)
SELECT
    document_id,
    count(*) FILTER (was)::INTEGER AS lines_before,
    count(*) FILTER (is_now)::INTEGER AS lines_after,
    count(*) FILTER (changed)::INTEGER AS changed_lines,
    count(*) FILTER (recoded)::INTEGER AS changed_codes,
    count(*) FILTER (changed AND was_valid)::INTEGER AS changed_valid_lines,
    lines_before != lines_after OR changed_codes > 0 OR changed_valid_lines > 0 AS violates
FROM (SELECT DISTINCT document_id FROM given_bodies) LEFT JOIN positions USING (document_id)
GROUP BY document_id
