-- uses: routed_requests AS given_requests, request_lines AS given_lines, verdicts_by_version
-- Leaves out the reason, whose wording is free.
SELECT document_id, blockers IS NULL AS correctable, blockers
FROM verdicts_by_version
WHERE version = 0 AND status = 'INVALID'
