-- uses: extract_document_lines, dim_products
WITH wordings AS (
    SELECT DISTINCT description_raw
    FROM extract_document_lines ANTI JOIN dim_products ON code_raw = product_code
    WHERE description_raw IS NOT NULL
), texts AS (
    SELECT text, regexp_extract_all(translate(lower(text), 'àèéìòù', 'aeeiou'), '[a-z0-9]+') AS words
    FROM (SELECT description_raw AS text FROM wordings UNION SELECT description FROM dim_products)
), grams AS (
    SELECT *, count(*) OVER (PARTITION BY text) AS gram_count
    FROM (
        SELECT DISTINCT text, substr(' ' || word, start, 3) AS gram
        FROM texts, unnest(words) AS w (word), unnest(range(1, length(word))) AS s (start))
), scored AS (
    SELECT description_raw, product_code, description, count(*) / q.gram_count AS score
    FROM wordings
    JOIN grams q ON q.text = description_raw
    JOIN grams p USING (gram)
    JOIN dim_products ON p.text = description
    GROUP BY description_raw, product_code, description, q.gram_count
    HAVING 5 * count(*) >= 3 * q.gram_count
), best AS (
    SELECT scored.*
    FROM scored JOIN texts q ON q.text = description_raw JOIN texts p ON p.text = description
    QUALIFY rank() OVER (PARTITION BY description_raw ORDER BY score DESC, q.words = p.words DESC) = 1
)
SELECT description_raw, if(count(score) = 1, max(product_code), 'NON_TROVATO') AS product_code, max(score) AS score
FROM wordings LEFT JOIN best USING (description_raw)
GROUP BY description_raw
