-- uses: silver_outcomes
SELECT
    coalesce(o.period, 'ALL') AS period,
    count(*) AS order_count,
    count(*) FILTER (outcome = 'first_pass') AS first_pass,
    count(*) FILTER (outcome = 'after_correction') AS after_correction,
    count(*) FILTER (outcome = 'review') AS review,
    count(*) FILTER (outcome = 'rejected') AS rejected,
    first_pass / nullif(order_count, 0) AS first_pass_rate,
    (first_pass + after_correction) / nullif(order_count, 0) AS auto_approval_rate
FROM silver_outcomes o
GROUP BY ROLLUP (o.period)
