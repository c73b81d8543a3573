-- uses: kept_products, kept_history_orders, kept_history_lines
WITH raw_rows AS (
    SELECT 'clienti' AS table_name, [*COLUMNS(*)] AS fields FROM clienti
    UNION ALL SELECT 'articoli', [*COLUMNS(*)] FROM articoli
    UNION ALL SELECT 'ordini_storici', [*COLUMNS(*)] FROM (SELECT COLUMNS(*)::VARCHAR FROM ordini_storici)
    UNION ALL SELECT 'righe_ordini_storici', [*COLUMNS(*)] FROM (SELECT COLUMNS(*)::VARCHAR FROM righe_ordini_storici)
), cleaned AS (
    SELECT table_name, nullif(fields[1], '') AS key, [nullif(field, '') FOR field IN fields] AS content FROM raw_rows
), unreadable AS (
    SELECT 'clienti' AS table_name, 0::BIGINT AS unreadable_rows
    UNION ALL SELECT 'articoli', count(prezzo_listino) - count(list_price) FROM kept_products
    UNION ALL SELECT 'ordini_storici', count(data_ordine) - count(order_date) FROM kept_history_orders
    UNION ALL SELECT 'righe_ordini_storici', count(*) FROM kept_history_lines
    WHERE quantita IS NOT NULL AND quantity IS NULL
        OR prezzo_unitario IS NOT NULL AND unit_price IS NULL
        OR importo_riga IS NOT NULL AND amount IS NULL
)
SELECT
    table_name,
    count(content) AS rows_read,
    count(content) - count(key) AS keyless_rows,
    count(key) - count(DISTINCT content) FILTER (key IS NOT NULL) AS exact_copies,
    count(DISTINCT content) FILTER (key IS NOT NULL) - count(DISTINCT key) AS superseded_rows,
    count(DISTINCT key) AS rows_kept,
    unreadable_rows
FROM unreadable LEFT JOIN cleaned USING (table_name)
GROUP BY table_name, unreadable_rows
