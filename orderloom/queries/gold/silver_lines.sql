-- uses: silver_winners
SELECT
    state, document_id,
    position::INTEGER AS line_number,
    line ->> 'descrizione_raw' AS description_raw,
    line ->> 'codice' AS product_code,
    line ->> 'descrizione' AS description,
    TRY_CAST(regexp_extract(line ->> 'quantita', '^ *([-+.0-9eE]+) *$', 1) AS DECIMAL(18, 3)) AS quantity,
    line ->> 'unita' AS unit,
    TRY_CAST(regexp_extract(line ->> 'prezzo_unitario', '^ *([-+.0-9eE]+) *$', 1) AS DECIMAL(18, 4)) AS unit_price,
    TRY_CAST(regexp_extract(line ->> 'importo', '^ *([-+.0-9eE]+) *$', 1) AS DECIMAL(18, 2)) AS amount
FROM silver_winners, unnest(json_extract(body, '$.righe[*]')) WITH ORDINALITY AS lines (line, position)
