-- uses: routed_requests AS given_requests, matched_requests, request_lines, dim_products
WITH listed AS (
    SELECT DISTINCT document_id, product_code, array_to_string(
        [coalesce(field, 'N/D') FOR field IN [product_code, p.description, category, p.unit, list_price::VARCHAR]],
        ' | ') AS text
    FROM request_lines JOIN dim_products p USING (product_code)
)
SELECT
    document_id,
    count(text)::INTEGER AS product_count,
    coalesce(string_agg(text, chr(10) ORDER BY product_code), '') AS catalog_context,
    any_value(if(customer_id IS NULL, '', array_to_string(
        [coalesce(field, 'N/D') FOR field IN [customer_id, customer_name, master_vat, city, email]], ' | '
    ))) AS customer_context
FROM matched_requests LEFT JOIN listed USING (document_id)
WHERE route = 'ordine'
GROUP BY document_id
