-- uses: verdicts_by_version
-- One row per attempt made, with the verdict on the version that stands after it.
WITH moves AS (
    SELECT document_id, 0 AS attempt, 0 AS version, NULL::BOOLEAN AS correctable
    FROM verdicts_by_version
    WHERE version = 0
    UNION ALL
    SELECT document_id, 1, if(blockers IS NULL, 1, 0), blockers IS NULL
    FROM verdicts_by_version
    WHERE version = 0 AND status = 'INVALID'
    UNION ALL
    SELECT document_id, 2, 1, again.blockers IS NULL
    FROM verdicts_by_version first JOIN verdicts_by_version again USING (document_id)
    WHERE first.version = 0 AND first.status = 'INVALID' AND first.blockers IS NULL
        AND again.version = 1 AND again.status = 'INVALID'
)
SELECT * FROM moves JOIN verdicts_by_version USING (document_id, version)
