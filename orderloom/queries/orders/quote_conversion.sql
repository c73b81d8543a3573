-- uses: routed_requests AS given_requests, matched_requests, request_lines, dim_products
WITH wishes AS (
    SELECT DISTINCT document_id, route, customer_id, received_at, product_code
    FROM matched_requests JOIN request_lines USING (document_id) SEMI JOIN dim_products USING (product_code)
), followed AS (
    SELECT
        q.document_id, o.document_id AS order_document_id,
        (epoch_us(o.received_at) - epoch_us(q.received_at)) // 1000000 AS seconds_to_order, count(*) AS shared
    FROM wishes q JOIN wishes o USING (customer_id, product_code)
    WHERE q.route = 'quotazione' AND o.route = 'ordine'
        AND o.received_at > q.received_at AND o.received_at <= q.received_at + INTERVAL 720 HOURS
    GROUP BY q.document_id, q.received_at, o.document_id, o.received_at
    QUALIFY row_number() OVER (PARTITION BY q.document_id ORDER BY o.received_at, o.document_id) = 1
)
SELECT
    document_id, customer_id, order_document_id, seconds_to_order,
    (SELECT count(*) FROM wishes w WHERE w.document_id = r.document_id)::INTEGER AS quoted_products,
    coalesce(shared, 0)::INTEGER AS ordered_products
FROM matched_requests r LEFT JOIN followed USING (document_id)
WHERE route = 'quotazione'
