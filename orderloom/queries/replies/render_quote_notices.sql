-- uses: routed_requests, request_lines
WITH cells AS (
    SELECT document_id, line_number, [
        replace(replace(replace(coalesce(value, 'N/D'), '&', '&amp;'), '<', '&lt;'), '>', '&gt;')
        FOR value IN [
            product_code, description, rtrim(rtrim(quantity::VARCHAR, '0'), '.'),
            unit_price::DECIMAL(18, 2)::VARCHAR, amount::VARCHAR]] AS v
    FROM request_lines
), table_rows AS (
    SELECT document_id, string_agg(
        format('<tr><td>{}</td><td>{}</td><td>{}</td><td>€{}</td><td>€{}</td></tr>', v[1], v[2], v[3], v[4], v[5]),
        '' ORDER BY line_number) AS html
    FROM cells
    GROUP BY document_id
), quotes AS (
    SELECT *, [
        replace(replace(replace(coalesce(value, 'N/D'), '&', '&amp;'), '<', '&lt;'), '>', '&gt;')
        FOR value IN [file_name, customer_raw]] AS v
    FROM routed_requests
    WHERE route = 'quotazione'
)
SELECT
    document_id,
    'Quotazione — ' || coalesce(customer_raw, 'N/D') AS subject,
    '<h2>Quotazione preparata — ' || v[1] || '</h2><p><b>Cliente:</b> ' || v[2]
        || '</p><table border="1" cellpadding="6">'
        || '<tr><th>Codice</th><th>Descrizione</th><th>Qta</th><th>Prezzo</th><th>Importo</th></tr>'
        || coalesce(html, '') || '</table><p><b>Totale: €' || coalesce(declared_total, 0) || '</b></p>' AS body_html
FROM quotes LEFT JOIN table_rows USING (document_id)
