-- uses: kept_history_orders, kept_history_lines
SELECT
    id_riga AS line_id, l.id_ordine AS order_id, o.id_ordine IS NOT NULL AS has_header,
    riferimento_cliente AS customer_ref, id_cliente AS customer_id, order_date, codice_articolo AS product_code,
    descrizione_articolo AS description, quantity, unit_price, amount
FROM kept_history_lines l
LEFT JOIN kept_history_orders o ON l.id_ordine = o.id_ordine
