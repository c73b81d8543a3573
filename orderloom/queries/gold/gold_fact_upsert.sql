-- uses: fact_order_lines
WITH early_documents AS (
    SELECT * EXCLUDE (state) FROM document_facts_by_state WHERE state = 'before'
), early_fact AS (
    FROM early_documents UNION ALL FROM history_facts ANTI JOIN early_documents USING (line_id)
)
SELECT
    coalesce(new.line_id, old.line_id) AS line_id,
    if(new.line_id IS NULL, old.order_key, new.order_key) AS order_key,
    CASE WHEN old.line_id IS NULL THEN 'inserted'
        WHEN new.line_id IS NULL THEN 'deleted'
        WHEN old IS DISTINCT FROM new THEN 'updated'
        ELSE 'unchanged' END AS change,
    old.amount AS old_amount,
    new.amount AS new_amount
FROM early_fact old FULL JOIN fact_order_lines new ON old.line_id = new.line_id
