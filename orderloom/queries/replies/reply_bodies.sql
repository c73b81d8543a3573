-- The JSON object, if any, in each row of `given_replies`.
WITH stripped AS (
    SELECT * EXCLUDE (reply), regexp_replace(coalesce(reply, ''), '^[\s\v]+|[\s\v]+$', '', 'g') AS text
    FROM given_replies
), cleaned AS (
    SELECT * REPLACE (
        CASE WHEN starts_with(text, '```')
            THEN regexp_replace(split_part(text, '```', 2), '^(json)?[\s\v]*|[\s\v]+$', '', 'g')
            ELSE text END AS text)
    FROM stripped
)
SELECT
    * EXCLUDE (text),
    starts_with(text, '{') AND json_valid(text) AS parsed,
    CASE WHEN NOT parsed THEN text[:300] END AS raw_excerpt,
    CASE WHEN parsed THEN text ELSE '{}' END::JSON AS body
FROM cleaned
