-- uses: newest_extraction_replies AS given_replies, reply_bodies
SELECT
    document_id, reply_id, file_name, received_at, parsed,
    CASE WHEN parsed THEN body ->> 'tipo' ELSE 'umano' END AS kind,
    CASE WHEN parsed THEN TRY_CAST(regexp_extract(body ->> 'confidenza', '^ *([-+.0-9eE]+) *$', 1) AS DOUBLE)
        ELSE 0 END AS confidence,
    body ->> 'cliente_raw' AS customer_raw,
    body ->> 'partita_iva' AS vat_number,
    body ->> 'riferimento_cliente' AS customer_ref,
    body ->> 'data_ordine' AS order_date_raw,
    TRY_CAST(regexp_extract(body ->> 'totale', '^ *([-+.0-9eE]+) *$', 1) AS DECIMAL(18, 2)) AS declared_total,
    body ->> 'note' AS notes,
    body ->> 'risposta' AS answer,
    body ->> 'motivo' AS reason,
    len(json_extract(body, '$.righe[*]'))::INTEGER AS line_count,
    raw_excerpt
FROM reply_bodies
