-- uses: document_text_lines
WITH labelled AS (
    SELECT
        document_id, position, lower(split_part(text, ':', 1)) AS label, trim(text[instr(text, ':') + 1:], ' ') AS value
    FROM document_text_lines
    WHERE contains(text, ':')
)
SELECT
    document_id,
    nullif(arg_min(value, position) FILTER (label = 'cliente'), '') AS customer_raw,
    nullif(arg_min(value, position) FILTER (label = 'p.iva'), '') AS vat_number,
    nullif(arg_min(value, position) FILTER (label = 'rif'), '') AS customer_ref,
    try_strptime(
        regexp_extract(arg_min(value, position) FILTER (label = 'data'), '^(\d{4}\D\d\d\D\d\d|\d\d\D\d\d\D\d{4})$'),
        ['%d/%m/%Y', '%d-%m-%Y', '%d.%m.%Y', '%Y-%m-%d', '%Y/%m/%d']
    )::DATE AS order_date,
    nullif(arg_min(value, position) FILTER (label = 'note'), '') AS notes
FROM distinct_documents LEFT JOIN labelled USING (document_id)
GROUP BY document_id
