-- uses: resolved_document_lines
WITH priced AS (
    SELECT
        document_id, line_number, kind, description_raw, product_code, description, quantity, unit,
        list_price AS unit_price, TRY_CAST(round(quantity::DECIMAL(38, 3) * list_price, 2) AS DECIMAL(18, 2)) AS amount
    FROM resolved_document_lines LEFT JOIN dim_products USING (product_code)
    WHERE kind IN ('ordine', 'quotazione')
)
SELECT *, coalesce(sum(amount) OVER (PARTITION BY document_id), 0)::DECIMAL(28, 2) AS document_total
FROM priced
