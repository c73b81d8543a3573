SELECT *
FROM review_replies
WHERE stage IN ('validation', 'correction')
QUALIFY row_number() OVER (PARTITION BY document_id, stage, attempt ORDER BY received_at DESC, reply_id DESC) = 1
