-- uses: erp_order_export
WITH records AS (
    SELECT document_id, line_number, order_number, array_to_string([
        if(regexp_matches(field, '[;"\r\n]'), '"' || replace(field, '"', '""') || '"', coalesce(field, ''))
        FOR field IN [
            order_number, order_date::VARCHAR, customer_id, customer_name, vat_number, product_code, description,
            category, quantity::VARCHAR, unit, unit_price::VARCHAR, amount::VARCHAR, validation_status,
            '2026-01-15 00:00:00', source_document, lineage, version]], ';') || chr(10) AS record
    FROM erp_order_export
)
SELECT
    'ERP_ORDINE_' || regexp_replace(order_number, '[^A-Za-z0-9-]', '_', 'g')[:80] || '_20260115_000000_'
        || sha256(document_id)[:32] || '.csv' AS file_name,
    chr(65279) || 'Numero Ordine;Data Ordine;Cliente ID;Cliente;Partita IVA;Codice Articolo;Descrizione;Categoria;'
        || 'Quantità;UM;Prezzo Unitario;Importo Riga;Stato Validazione;Data Elaborazione;Documento Origine;Pipeline;'
        || 'Versione' || chr(10) || string_agg(record, '' ORDER BY line_number) AS text
FROM records
GROUP BY document_id, order_number
