SELECT *
FROM (SELECT nullif(COLUMNS(*), '') AS '\0' FROM clienti)
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY ragione_sociale DESC, partita_iva DESC, indirizzo DESC, cap DESC, citta DESC, provincia DESC,
        email DESC, telefono DESC
) = 1
