WITH rejected AS (
    SELECT DISTINCT document_id, landed_at AS rejected_at FROM silver_validation WHERE validation_status = 'INVALID'
)
SELECT
    r.document_id, rejected_at, correction_status,
    (epoch_us(landed_at) - epoch_us(rejected_at)) // 1000000 AS turnaround_seconds, landed_at IS NULL AS overdue
FROM rejected r
LEFT JOIN silver_correction c
    ON c.document_id = r.document_id AND landed_at BETWEEN rejected_at AND rejected_at + INTERVAL 1 HOUR
QUALIFY row_number() OVER (PARTITION BY r.document_id, rejected_at ORDER BY landed_at, correction_status NULLS LAST) = 1
