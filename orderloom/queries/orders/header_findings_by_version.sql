-- uses: order_versions
WITH checked AS (
    SELECT version, document_id, unnest([
        ('customer_missing', 'ERROR', NOT regexp_matches(coalesce(customer_raw, ''), '[^\s\v]')),
        ('customer_unknown', 'ERROR', regexp_matches(customer_raw, '[^\s\v]') AND customer_id IS NULL),
        ('vat_mismatch', 'ERROR', regexp_matches(vat_number, '[^\s\v]') AND regexp_matches(master_vat, '[^\s\v]')
            AND lower(replace(vat_number, ' ', '')) != lower(replace(master_vat, ' ', ''))),
        ('bad_date', 'WARNING', TRY_CAST(regexp_extract(order_date_raw, '^\d{4}-\d\d-\d\d$') AS DATE) IS NULL),
        ('no_lines', 'WARNING', document_id NOT IN (SELECT document_id FROM given_lines))
    ]) AS test
    FROM order_versions
)
SELECT version, document_id, test[1] AS rule, test[2] AS severity FROM checked WHERE test[3]
