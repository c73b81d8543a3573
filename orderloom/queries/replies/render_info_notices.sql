-- uses: routed_requests
WITH shown AS (
    SELECT document_id, file_name, [
        replace(replace(replace(value, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')
        FOR value IN [file_name, coalesce(customer_raw, 'N/D'), coalesce(answer, '')]] AS v
    FROM routed_requests
    WHERE route = 'info'
)
SELECT
    document_id,
    'Bozza risposta info — ' || file_name AS subject,
    '<h2>Richiesta informazioni — ' || v[1] || '</h2><p><b>Cliente:</b> ' || v[2]
        || '</p><p><b>Bozza risposta generata dall''agente:</b></p><p>' || v[3]
        || '</p><p><i>Verificare e inviare al cliente.</i></p>' AS body_html
FROM shown
