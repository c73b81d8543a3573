-- uses: routed_requests AS given_requests, request_lines AS given_lines, header_findings_by_version
-- Leaves out the message, whose wording is free.
SELECT * EXCLUDE (version) FROM header_findings_by_version WHERE version = 0
