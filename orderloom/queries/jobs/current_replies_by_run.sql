-- Each document's current reply after the odd ids (run 1) and after all (run 2), under an id that starts with the run.
SELECT * EXCLUDE (run) REPLACE (run || document_id AS document_id)
FROM (
    SELECT *
    FROM (SELECT '1' AS run, * FROM extraction_replies WHERE reply_id % 2 != 0 UNION ALL SELECT '2', * FROM extraction_replies)
    QUALIFY row_number() OVER (PARTITION BY run, document_id ORDER BY received_at DESC, reply_id DESC) = 1
)
