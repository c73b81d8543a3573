-- uses: routed_requests AS given_requests, request_lines AS given_lines, loop_ends
SELECT * EXCLUDE (version, total_lines) FROM loop_ends
