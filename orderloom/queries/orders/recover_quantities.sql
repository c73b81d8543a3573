-- uses: routed_requests AS given_requests, request_lines AS given_lines, hinted_quantities
SELECT * FROM hinted_quantities
