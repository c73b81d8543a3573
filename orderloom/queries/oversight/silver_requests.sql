-- uses: silver_winners
SELECT
    document_id, report_status, reported_customer, 'ordine' AS route, body ->> 'cliente_raw' AS customer_raw,
    body ->> 'partita_iva' AS vat_number, body ->> 'riferimento_cliente' AS customer_ref,
    body ->> 'data_ordine' AS order_date_raw, body ->> 'note' AS notes
FROM silver_winners
WHERE state = 'now' AND json_type(body) = 'OBJECT'
