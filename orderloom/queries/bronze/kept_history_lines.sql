SELECT
    *,
    TRY_CAST(regexp_extract(quantita, '^ *([-+.0-9eE]+) *$', 1) AS DECIMAL(18, 3)) AS quantity,
    TRY_CAST(regexp_extract(prezzo_unitario, '^ *([-+.0-9eE]+) *$', 1) AS DECIMAL(18, 4)) AS unit_price,
    TRY_CAST(regexp_extract(importo_riga, '^ *([-+.0-9eE]+) *$', 1) AS DECIMAL(18, 2)) AS amount
FROM (SELECT id_riga, id_ordine, nullif(COLUMNS(* EXCLUDE (id_riga, id_ordine)), '') AS '\0' FROM righe_ordini_storici)
QUALIFY row_number() OVER (
    PARTITION BY id_riga
    ORDER BY id_ordine DESC, codice_articolo DESC, descrizione_articolo DESC, quantita DESC, prezzo_unitario DESC,
        importo_riga DESC
) = 1
