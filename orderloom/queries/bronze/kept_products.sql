SELECT *, TRY_CAST(regexp_extract(prezzo_listino, '^ *([-+.0-9eE]+) *$', 1) AS DECIMAL(18, 4)) AS list_price
FROM (SELECT nullif(COLUMNS(*), '') AS '\0' FROM articoli)
WHERE codice IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY codice ORDER BY descrizione DESC, categoria DESC, unita_misura DESC, prezzo_listino DESC
) = 1
