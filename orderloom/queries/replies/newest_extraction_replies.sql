SELECT *
FROM extraction_replies
QUALIFY row_number() OVER (PARTITION BY document_id ORDER BY received_at DESC, reply_id DESC) = 1
