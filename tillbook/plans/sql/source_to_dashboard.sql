WITH latest AS (
    SELECT * REPLACE (TRY_CAST(total AS DECIMAL(18, 4)) AS total,
                      TRY_CAST(quantity AS DECIMAL(18, 4)) AS quantity,
                      TRY_CAST(cost AS DECIMAL(18, 4))::DECIMAL(19, 4) AS cost)
    FROM (
        SELECT *, source_key AS id FROM sent_source
        UNION ALL BY NAME SELECT *, 'sale_headers' AS table_name FROM sale_headers
        UNION ALL BY NAME SELECT *, 'sale_items' AS table_name FROM sale_items
        UNION ALL BY NAME SELECT *, 'products' AS table_name FROM products
    )
    QUALIFY row_number() OVER (
        PARTITION BY tenant_id, table_name, id ORDER BY row_key DESC NULLS LAST
    ) = 1
),
counted AS (
    SELECT tenant_id, id AS sale_id, total
    FROM latest
    WHERE table_name = 'sale_headers' AND sale_ts::DATE BETWEEN '2026-03-01' AND '2026-03-31'
      AND coalesce(deleted, 'N') = 'N' AND coalesce(normal, 'S') <> 'N'
)
SELECT tenant_id, coalesce(sale_count, 0) AS sale_count, coalesce(sold, 0)::DOUBLE AS revenue,
       coalesce(item_count, 0) AS item_count, coalesce(spent, 0)::DOUBLE AS cogs,
       (coalesce(sold, 0) - coalesce(spent, 0))::DOUBLE AS gross_profit
FROM active_stores
LEFT JOIN (SELECT tenant_id, count(*) AS sale_count, sum(total) AS sold FROM counted GROUP BY ALL)
    USING (tenant_id)
LEFT JOIN (
    SELECT i.tenant_id, count(*) AS item_count, sum(i.quantity * p.cost) AS spent
    FROM latest i
    SEMI JOIN counted USING (tenant_id, sale_id)
    LEFT JOIN latest p
        ON p.tenant_id = i.tenant_id AND p.id = i.product_id AND p.table_name = 'products'
    WHERE i.table_name = 'sale_items'
    GROUP BY ALL
) USING (tenant_id)
