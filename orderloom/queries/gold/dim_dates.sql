-- uses: fact_order_lines
SELECT DISTINCT
    order_date AS date, date_id, year(order_date)::INTEGER AS year, 'Q' || quarter(order_date) AS quarter,
    month(order_date)::INTEGER AS month, monthname(order_date) AS month_name,
    strftime(order_date, '%Y-%m') AS year_month, day(order_date)::INTEGER AS day, dayname(order_date) AS day_name
FROM fact_order_lines
WHERE order_date IS NOT NULL
