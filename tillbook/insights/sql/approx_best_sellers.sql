SELECT product_name AS name, count(*) AS line_count
FROM items
WHERE in_kpis AND product_name <> ''
GROUP BY product_name
QUALIFY line_count * 500 >= sum(line_count) OVER ()
