SELECT tenant_id, label,
       row_number() OVER (PARTITION BY tenant_id ORDER BY amount DESC, label)::INT AS position,
       amount::DOUBLE AS total, units::DOUBLE AS qty
FROM (
    SELECT i.tenant_id, coalesce(p.fields['name'], 'N/D') AS label,
           coalesce(sum(TRY_CAST(i.fields['total'] AS DECIMAL(18, 4))), 0) AS amount,
           coalesce(sum(TRY_CAST(i.fields['quantity'] AS DECIMAL(18, 4))), 0) AS units
    FROM merged_rows i
    SEMI JOIN active_stores USING (tenant_id)
    JOIN merged_sales s ON s.tenant_id = i.tenant_id AND s.sale_id = i.fields['sale_id']
    LEFT JOIN merged_rows p
        ON p.tenant_id = i.tenant_id AND p.id = i.fields['product_id'] AND p.table_name = 'products'
    WHERE i.table_name = 'sale_items' AND in_rankings
      AND sale_date BETWEEN '2026-03-01' AND '2026-03-31'
    GROUP BY ALL
)
QUALIFY position <= 20
