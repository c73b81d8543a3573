-- uses: routed_requests AS given_requests, request_lines AS given_lines, destinations
SELECT
    document_id, file_name, received_at,
    CASE WHEN NOT parsed THEN 'bad_reply'
        WHEN kind = 'umano' THEN 'human'
        WHEN route = 'umano' THEN 'low_confidence'
        WHEN route = 'unknown' THEN 'unknown_kind'
        ELSE 'order_' || lower(final_status) END AS cause,
    CASE cause WHEN 'bad_reply' THEN raw_excerpt
        WHEN 'human' THEN coalesce(reason, 'non specificato')
        WHEN 'unknown_kind' THEN kind
        ELSE open_rules END AS detail
FROM destinations
WHERE destination = 'review'
