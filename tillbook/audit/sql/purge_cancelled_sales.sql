SELECT tenant_id, table_name, count(*) FILTER (purged) AS removed_rows,
       count(*) FILTER (NOT purged) AS kept_rows,
       coalesce(sum(money) FILTER (NOT purged), 0)::DOUBLE AS kept_sum
FROM (
    SELECT tenant_id, unnest(['sale_headers', 'sale_items', 'sale_payments']) AS table_name
    FROM active_stores
) LEFT JOIN (
    SELECT r.tenant_id, table_name, target_id IS NOT NULL AS purged,
           TRY_CAST(coalesce(fields['total'], fields['amount']) AS DECIMAL(18, 4)) AS money
    FROM stored_rows r
    LEFT JOIN findings f ON f.tenant_id = r.tenant_id AND kind = 'LIXO_VENDA_ELIMINADA'
        AND target_id = if(table_name = 'sale_headers', id, fields['sale_id'])
) USING (tenant_id, table_name)
GROUP BY ALL
