WITH RECURSIVE contents AS (
    SELECT *, count(*) OVER (PARTITION BY tenant_id, product_id) / baskets AS share
    FROM (
        SELECT DISTINCT tenant_id, sale_id, product_id,
               count(DISTINCT sale_id) OVER (PARTITION BY tenant_id) AS baskets
        FROM items WHERE in_kpis AND product_id IS NOT NULL
    )
),
grown AS (
    SELECT tenant_id, sale_id, [product_id] AS product_ids, share AS by_chance, baskets,
           0::BIGINT AS basket_count
    FROM contents
    UNION ALL
    SELECT tenant_id, sale_id, list_append(product_ids, product_id), by_chance * share, baskets,
           count(*) OVER (PARTITION BY tenant_id, product_ids, product_id) AS together
    FROM grown JOIN contents USING (tenant_id, sale_id, baskets)
    WHERE product_id > product_ids[-1] AND len(product_ids) < 4
    QUALIFY together >= 5 AND together * 200 >= baskets
)
SELECT DISTINCT tenant_id, product_ids, basket_count, basket_count / baskets / by_chance AS lift
FROM grown
WHERE len(product_ids) > 1
