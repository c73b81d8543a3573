-- uses: render_info_notices, render_quote_notices
SELECT
    document_id, route AS kind, 'operatore@example.invalid' AS recipient, subject,
    coalesce(customer_raw, 'N/D') AS customer, file_name AS source,
    CASE WHEN route = 'quotazione' THEN coalesce(declared_total, 0) END AS total,
    if(regexp_matches(subject, '[\r\n]'), 'errore_invio', 'ok') AS outcome
FROM (FROM render_info_notices UNION ALL FROM render_quote_notices) JOIN routed_requests USING (document_id)
