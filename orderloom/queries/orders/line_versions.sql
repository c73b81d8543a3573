-- uses: dim_products, hinted_quantities
-- Version 0 is each line as received, and version 1 as correction would leave it. Repairing a line that has no
-- finding changes nothing, and neither does repairing a line twice.
WITH received AS (
    SELECT
        document_id, line_number, description_raw, l.product_code, l.description, quantity, l.unit, unit_price, amount,
        p.product_code IS NOT NULL AS known, p.unit AS catalog_unit, list_price, category, recovered_quantity
    FROM given_lines l
    JOIN given_requests USING (document_id)
    LEFT JOIN dim_products p ON l.product_code = p.product_code
    LEFT JOIN hinted_quantities USING (document_id, line_number)
    WHERE route = 'ordine'
)
SELECT 0 AS version, * FROM received
UNION ALL
SELECT 1, * REPLACE (
    coalesce(quantity, recovered_quantity) AS quantity,
    coalesce(catalog_unit, unit) AS unit,
    coalesce(list_price, unit_price) AS unit_price,
    TRY_CAST(round(coalesce(quantity, recovered_quantity)::DECIMAL(38, 3) * coalesce(list_price, unit_price), 2)
        AS DECIMAL(18, 2)) AS amount)
FROM received
