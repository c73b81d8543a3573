-- uses: line_versions
WITH marked AS (
    SELECT *, NOT regexp_matches(
        concat(description_raw, product_code, description, quantity, unit, unit_price, amount), '[^\s\v]') AS is_empty
    FROM line_versions
), measured AS (
    SELECT
        *,
        abs(unit_price::DECIMAL(38, 4) - list_price) * 20 >= abs(list_price) AS far,
        row_number() OVER (
            PARTITION BY version, document_id, is_empty, product_code, quantity, unit, unit_price ORDER BY line_number
        ) AS copy
    FROM marked
), checked AS (
    SELECT version, document_id, line_number, is_empty, unnest([
        ('empty_line', 'WARNING', is_empty),
        ('product_missing', 'ERROR', NOT regexp_matches(coalesce(product_code, ''), '[^\s\v]')),
        ('product_unknown', 'ERROR', regexp_matches(product_code, '[^\s\v]') AND NOT known),
        ('bad_quantity', 'ERROR', quantity IS NULL OR quantity <= 0),
        ('bad_numbers', 'ERROR', unit_price IS NULL OR amount IS NULL OR unit_price < 0 OR amount < 0
            OR amount != round(quantity::DECIMAL(38, 3) * unit_price, 2)),
        ('price_far', 'ERROR', unit_price != list_price AND far),
        ('price_near', 'WARNING', unit_price != list_price AND NOT far),
        ('unit_mismatch', 'WARNING', known AND unit IS DISTINCT FROM catalog_unit),
        ('duplicate_line', 'WARNING', copy > 1)
    ]) AS test
    FROM measured
)
SELECT version, document_id, line_number, test[1] AS rule, test[2] AS severity
FROM checked
WHERE test[3] AND is_empty = (rule = 'empty_line')
