-- uses: erp_order_export, destinations, current_replies_by_run AS given_replies
WITH exports AS (
    SELECT document_id, sum(amount)::DECIMAL(28, 2) AS total, list(to_json((
        nullif(order_number, 'ORD-' || document_id), order_date, customer_id, product_code, description, quantity, unit,
        unit_price, amount, source_document))::VARCHAR ORDER BY line_number) AS content
    FROM erp_order_export
    GROUP BY document_id
), states AS (
    SELECT document_id[1]::INTEGER AS run, document_id[2:] AS document, reply_id, destination, total, content
    FROM destinations LEFT JOIN exports USING (document_id)
)
SELECT
    new.run AS run_number, new.document AS document_id,
    CASE WHEN old.content IS NULL THEN 'exported' WHEN new.content IS NULL THEN 'withdrawn' ELSE 'amended' END AS change,
    new.reply_id, old.reply_id AS previous_reply_id, new.destination, old.total AS old_total, new.total AS new_total
FROM states new LEFT JOIN states old ON old.document = new.document AND old.run = new.run - 1
WHERE old.content IS DISTINCT FROM new.content
