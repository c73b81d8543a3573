-- uses: silver_final_orders
WITH originals AS (
    FROM silver_validation
    WHERE validation_status = 'INVALID'
    QUALIFY row_number() OVER (
        PARTITION BY document_id ORDER BY landed_at DESC, order_json DESC, validation_json DESC
    ) = 1
), sides AS (
    SELECT
        document_id, unnest(['before', 'after']) AS side, unnest([o.order_json, c.order_json]) AS text,
        if(json_valid(o.validation_json), o.validation_json, 'null')::JSON AS report
    FROM originals o JOIN silver_final_orders c USING (document_id)
    WHERE from_correction
)
SELECT document_id, side, if(json_valid(text), text, 'null')::JSON AS body, [
    TRY_CAST(entry ->> 'line_number' AS INTEGER)
    FOR entry IN json_extract(report, '$.line_validations[*]') IF (entry ->> 'status') = 'VALID'] AS valid_lines
FROM sides
