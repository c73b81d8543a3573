-- uses: dim_customers
-- Compares the name on each row of `given_requests` with that of every customer.
WITH names AS (
    SELECT name, nullif(regexp_replace(
        trim(regexp_replace(replace(translate(lower(name), 'àèéìòù', 'aeeiou'), '.', ''), '[^a-z0-9]+', ' ', 'g')),
        '(^| )(srl|spa|snc|sas)$', ''), '') AS key
    FROM (SELECT customer_raw AS name FROM given_requests UNION SELECT customer_name FROM dim_customers)
), distances AS (
    SELECT
        asked.name AS customer_raw, held.name AS customer_name, levenshtein(asked.key, held.key) AS distance,
        greatest(length(asked.key), length(held.key)) AS longer
    FROM (FROM names SEMI JOIN given_requests ON name = customer_raw) asked,
        (FROM names SEMI JOIN dim_customers ON name = customer_name) held
), closest AS (
    SELECT
        document_id, c.*, 1 - distance / longer AS similarity,
        nullif(lower(replace(c.vat_number, ' ', '')), '') = lower(replace(r.vat_number, ' ', '')) AS same_vat
    FROM given_requests r JOIN distances USING (customer_raw) JOIN dim_customers c USING (customer_name)
    WHERE 100 * distance <= 15 * longer
    QUALIFY rank() OVER (PARTITION BY document_id ORDER BY similarity DESC) = 1
), remaining AS (
    FROM closest QUALIFY count(*) OVER (PARTITION BY document_id) = 1 OR same_vat
), sole AS (
    FROM remaining QUALIFY count(*) OVER (PARTITION BY document_id) = 1
)
SELECT r.*, customer_id, customer_name, sole.vat_number AS master_vat, city, email, similarity
FROM given_requests r LEFT JOIN sole USING (document_id)
