SELECT *, TRY_CAST(regexp_extract(data_ordine, '^\d{4}-\d{2}-\d{2}$') AS DATE) AS order_date
FROM (SELECT id_ordine, nullif(COLUMNS(* EXCLUDE (id_ordine)), '') AS '\0' FROM ordini_storici)
QUALIFY row_number() OVER (
    PARTITION BY id_ordine ORDER BY riferimento_cliente DESC, id_cliente DESC, data_ordine DESC
) = 1
