SELECT tenant_id, product_id, position, sold::DOUBLE AS revenue,
       so_far / whole * 100 AS cumulative_pct,
       CASE WHEN so_far - sold < whole * 0.8 THEN 'A' WHEN so_far - sold < whole * 0.95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM (
    SELECT *, row_number() OVER ranked::INT AS position, sum(sold) OVER ranked AS so_far,
           sum(sold) OVER (PARTITION BY tenant_id) AS whole
    FROM (
        SELECT tenant_id, product_id, sum(total) AS sold
        FROM items WHERE in_rankings AND in_period AND product_id IS NOT NULL
        GROUP BY ALL HAVING sold > 0
    )
    WINDOW ranked AS (PARTITION BY tenant_id ORDER BY sold DESC, product_id)
)
