-- uses: newest_review_replies AS given_replies, reply_bodies
SELECT
    document_id, stage, attempt, parsed,
    CASE WHEN stage = 'validation' THEN if(parsed, body ->> 'validation_status', 'INVALID') END AS validation_status,
    CASE WHEN stage = 'validation' THEN body ->> '$.customer_validation.matched_customer_id' END
        AS matched_customer_id,
    CASE WHEN stage = 'validation' THEN if(parsed, len(json_extract(body, '$.errors[*]')), 1) END::INTEGER
        AS error_count,
    CASE WHEN stage = 'validation' THEN len(json_extract(body, '$.warnings[*]')) END::INTEGER AS warning_count,
    CASE WHEN stage = 'correction' THEN json_extract(body, 'correggibile')::VARCHAR IS NOT DISTINCT FROM 'true' END
        AS correctable,
    CASE WHEN stage = 'correction' THEN len(json_extract(body, '$.correzioni_applicate[*]')) END::INTEGER
        AS change_count,
    CASE WHEN stage = 'correction'
        THEN correctable AND json_type(body, '$.ordine_corretto') IS NOT DISTINCT FROM 'OBJECT' END AS replaces_order,
    raw_excerpt
FROM reply_bodies
