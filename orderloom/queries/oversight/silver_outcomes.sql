-- uses: totalled_final_orders
WITH landings AS (
    SELECT document_id, strftime(make_timestamp(epoch_us(min(landed_at))), '%Y-%m') AS period
    FROM (FROM silver_validation UNION ALL BY NAME FROM silver_correction)
    GROUP BY document_id
)
SELECT
    document_id, period,
    CASE WHEN report_status IS NULL THEN 'rejected'
        WHEN report_status != 'VALID' THEN 'review'
        WHEN from_correction THEN 'after_correction'
        ELSE 'first_pass' END AS outcome
FROM landings LEFT JOIN totalled_final_orders USING (document_id)
