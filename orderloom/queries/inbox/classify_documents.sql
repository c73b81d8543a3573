-- uses: distinct_documents
WITH worded AS (
    SELECT document_id, [lower(w) FOR w IN regexp_extract_all(coalesce(body_text, ''), '\p{L}+')] AS words
    FROM distinct_documents
), counted AS (
    SELECT
        document_id,
        len([w FOR w IN words IF w IN ('ordine', 'ordiniamo', 'confermiamo', 'spedire')])::INTEGER AS order_hits,
        len([w FOR w IN words IF w IN ('preventivo', 'quotazione', 'offerta')])::INTEGER AS quote_hits,
        len([w FOR w IN words IF w IN ('informazioni', 'disponibilità', 'scheda')])::INTEGER AS info_hits,
        greatest(order_hits, quote_hits, info_hits) AS most,
        if(most = 0, 0, most / (order_hits + quote_hits + info_hits)) AS confidence
    FROM worded
)
SELECT
    document_id,
    CASE WHEN confidence < 0.8 THEN 'umano'
        WHEN most = order_hits THEN 'ordine'
        WHEN most = quote_hits THEN 'quotazione'
        ELSE 'info' END AS kind,
    confidence, order_hits, quote_hits, info_hits
FROM counted
