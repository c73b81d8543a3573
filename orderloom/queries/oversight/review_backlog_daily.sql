-- uses: totalled_final_orders
WITH cases AS (
    SELECT
        revenue,
        make_timestamp(epoch_us(landed_at))::DATE AS opened_on,
        (SELECT make_timestamp(epoch_us(min(decided_at)))::DATE
            FROM operator_reviews r
            WHERE r.document_id = o.document_id AND decided_at >= landed_at AND decision IN ('APPROVED', 'REJECTED')
        ) AS closed_on
    FROM totalled_final_orders o
    WHERE report_status = 'WARNING'
), days AS (
    SELECT unnest(generate_series(min(opened_on), max(greatest(opened_on, closed_on)), INTERVAL 1 DAY))::DATE AS day
    FROM cases
)
SELECT
    day,
    count(*) FILTER (opened_on = day) AS opened,
    count(*) FILTER (closed_on = day) AS closed,
    count(*) FILTER (closed_on IS NULL OR closed_on > day) AS backlog,
    coalesce(sum(revenue) FILTER (closed_on IS NULL OR closed_on > day), 0)::DECIMAL(28, 2) AS backlog_revenue
FROM days JOIN cases ON opened_on <= day
GROUP BY day
