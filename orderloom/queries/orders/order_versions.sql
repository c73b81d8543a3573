-- uses: matched_requests
-- Version 0 is each order's header as received, and version 1 as correction would leave it.
WITH received AS (
    SELECT
        document_id, customer_id, customer_name, master_vat, vat_number, customer_raw, customer_ref, order_date_raw
    FROM matched_requests
    WHERE route = 'ordine'
)
SELECT 0 AS version, * FROM received
UNION ALL
SELECT 1, * REPLACE (
    coalesce(customer_name, customer_raw) AS customer_raw,
    nullif(trim(regexp_replace(customer_ref, '[\s\v]+', ' ', 'g'), ' '), '') AS customer_ref,
    try_strptime(
        regexp_extract(order_date_raw, '^ *(\d{4}\D\d\d\D\d\d|\d\d\D\d\d\D\d{4}) *$', 1),
        ['%d/%m/%Y', '%d-%m-%Y', '%d.%m.%Y', '%Y-%m-%d', '%Y/%m/%d']
    )::DATE::VARCHAR AS order_date_raw)
FROM received
