-- uses: fact_order_lines
WITH RECURSIVE identifiers AS (
    SELECT customer_id, unnest([
        'vat ' || nullif(lower(replace(vat_number, ' ', '')), ''),
        'email ' || nullif(lower(replace(email, ' ', '')), '')]) AS identifier
    FROM dim_customers
), reachable (customer_id, other) AS (
    SELECT customer_id, customer_id FROM dim_customers
    UNION
    SELECT r.customer_id, b.customer_id
    FROM reachable r JOIN identifiers a ON a.customer_id = r.other JOIN identifiers b USING (identifier)
), members AS (
    SELECT customer_id, cluster_id, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS revenue
    FROM (SELECT customer_id, min(other) AS cluster_id FROM reachable GROUP BY customer_id)
    LEFT JOIN fact_order_lines USING (customer_id)
    GROUP BY ALL
)
SELECT
    customer_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size, revenue,
    sum(revenue) OVER (PARTITION BY cluster_id)::DECIMAL(28, 2) AS cluster_revenue
FROM members
