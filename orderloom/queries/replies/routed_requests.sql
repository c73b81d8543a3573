-- uses: parse_extraction_replies
SELECT
    *,
    CASE WHEN confidence IS NULL OR confidence < 0.8 THEN 'umano'
        WHEN kind IN ('info', 'quotazione', 'ordine', 'umano') THEN kind
        ELSE 'unknown' END AS route
FROM parse_extraction_replies
