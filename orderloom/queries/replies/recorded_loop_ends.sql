-- uses: parse_review_replies
-- A loop makes up to five calls. It ends at the first that is missing, a refusal, or a status other than INVALID.
WITH calls (step, stage, attempt) AS (
    VALUES (0, 'validation', 0), (1, 'correction', 1), (2, 'validation', 1), (3, 'correction', 2), (4, 'validation', 2)
), steps AS (
    SELECT
        *,
        CASE WHEN parsed IS NULL THEN 'waiting'
            WHEN stage = 'correction' THEN if(correctable, NULL, 'refused')
            WHEN validation_status IS NULL THEN 'no_status'
            WHEN validation_status != 'INVALID' THEN 'settled'
            WHEN step = 4 THEN 'exhausted' END AS ending
    FROM (SELECT DISTINCT document_id, calls.* FROM review_replies, calls)
    LEFT JOIN parse_review_replies USING (document_id, stage, attempt)
), taken AS (
    SELECT * FROM steps QUALIFY step <= min(step) FILTER (ending IS NOT NULL) OVER (PARTITION BY document_id)
)
SELECT
    document_id,
    max(validation_status) FILTER (step = 0) AS first_status,
    arg_max(coalesce(validation_status, 'INVALID'), step) FILTER (stage = 'validation' AND parsed IS NOT NULL)
        AS final_status,
    count(correctable)::INTEGER AS attempts,
    coalesce(sum(change_count) FILTER (correctable), 0)::INTEGER AS change_count,
    max(ending) AS stop_reason,
    max(stage) FILTER (ending = 'waiting') AS next_stage,
    max(attempt) FILTER (ending = 'waiting') AS next_attempt
FROM taken
GROUP BY document_id
