WITH lines AS (
    SELECT i.tenant_id, sale_date, i.fields['product_id'] AS product_id,
           TRY_CAST(i.fields['quantity'] AS DECIMAL(18, 4))::DECIMAL(19, 4) AS quantity,
           TRY_CAST(i.fields['total'] AS DECIMAL(18, 4)) AS total,
           TRY_CAST(p.fields['cost'] AS DECIMAL(18, 4)) AS current_cost
    FROM merged_rows i
    SEMI JOIN active_stores USING (tenant_id)
    JOIN merged_sales s ON s.tenant_id = i.tenant_id AND s.sale_id = i.fields['sale_id']
    LEFT JOIN merged_rows p ON p.tenant_id = i.tenant_id AND p.id = i.fields['product_id']
        AND p.table_name = 'products'
    WHERE i.table_name = 'sale_items' AND in_kpis AND sale_date IS NOT NULL
),
known_then AS (
    SELECT l.tenant_id, product_id, sale_date,
           TRY_CAST(last(fields['cost'] ORDER BY batch_no, position) AS DECIMAL(18, 4)) AS cost
    FROM (SELECT DISTINCT tenant_id, product_id, sale_date FROM lines) l
    JOIN versions v ON v.tenant_id = l.tenant_id AND v.id = product_id
    WHERE table_name = 'products' AND map_contains(fields, 'cost')
      AND (position = 0 OR modified_at::DATE <= sale_date)
    GROUP BY ALL
)
SELECT tenant_id, sale_date, revenue::DOUBLE AS revenue, at_current::DOUBLE AS cogs_current,
       at_historic::DOUBLE AS cogs_historic, (at_historic - at_current)::DOUBLE AS profit_error
FROM (
    SELECT tenant_id, sale_date, coalesce(sum(total), 0) AS revenue,
           coalesce(sum(quantity * current_cost), 0) AS at_current,
           coalesce(sum(quantity * coalesce(cost, current_cost)), 0) AS at_historic
    FROM lines LEFT JOIN known_then USING (tenant_id, product_id, sale_date)
    GROUP BY ALL
)
