-- uses: described_lines
SELECT
    concat_ws(
        ',', if(grouping(l.year), NULL, 'year'), if(grouping(l.category), NULL, 'category'),
        if(grouping(l.province), NULL, 'province'), if(grouping(l.data_origin), NULL, 'data_origin')
    ) AS sliced_by,
    coalesce(l.year, 'ALL') AS year,
    coalesce(l.category, 'ALL') AS category,
    coalesce(l.province, 'ALL') AS province,
    coalesce(l.data_origin, 'ALL') AS data_origin,
    count(*) AS line_count,
    count(DISTINCT order_key) AS order_count,
    coalesce(sum(quantity), 0)::DECIMAL(28, 3) AS quantity,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS revenue,
    avg(unit_price) AS avg_unit_price
FROM described_lines l
GROUP BY CUBE (l.year, l.category, l.province, l.data_origin)
HAVING count(*) > 0
