-- uses: assess_correctability
SELECT
    document_id, line_number, correctable, old.product_code, old.quantity AS old_quantity, new.quantity,
    old.unit AS old_unit, new.unit, old.unit_price AS old_unit_price, new.unit_price, old.amount AS old_amount,
    new.amount,
    concat_ws(
        ',',
        if(old.amount IS DISTINCT FROM new.amount, 'amount', NULL),
        if(old.quantity IS DISTINCT FROM new.quantity, 'quantity', NULL),
        if(old.unit IS DISTINCT FROM new.unit, 'unit', NULL),
        if(old.unit_price IS DISTINCT FROM new.unit_price, 'unit_price', NULL)
    ) AS changed_fields
FROM assess_correctability
JOIN line_versions old USING (document_id)
JOIN line_versions new USING (document_id, line_number)
WHERE old.version = 0 AND new.version = correctable::INTEGER
