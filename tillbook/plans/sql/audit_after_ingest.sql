WITH sides AS (
    SELECT tenant_id, table_name, id, fields['sale_id'] AS sale_id, is_after,
           coalesce(fields['deleted'], 'N') AS deleted
    FROM (SELECT *, false AS is_after FROM stored_rows UNION ALL SELECT *, true FROM merged_rows)
),
heads AS (SELECT * REPLACE (id AS sale_id) FROM sides WHERE table_name = 'sale_headers'),
lines AS (FROM sides WHERE table_name = 'sale_items'),
tenders AS (FROM sides WHERE table_name = 'sale_payments'),
breaks AS (
    SELECT *, 'ITEM_SEM_VENDA' AS kind
    FROM lines ANTI JOIN heads USING (tenant_id, sale_id, is_after)
    UNION ALL
    SELECT *, 'VENDA_SEM_ITENS'
    FROM heads ANTI JOIN lines USING (tenant_id, sale_id, is_after) WHERE deleted = 'N'
    UNION ALL
    SELECT *, 'VENDA_SEM_PAGAMENTO'
    FROM heads ANTI JOIN tenders USING (tenant_id, sale_id, is_after) WHERE deleted = 'N'
    UNION ALL
    SELECT *, 'LIXO_VENDA_ELIMINADA'
    FROM heads SEMI JOIN lines USING (tenant_id, sale_id, is_after) WHERE deleted = 'S'
)
SELECT tenant_id, kind, count(*) FILTER (seen = [false]) AS healed,
       count(*) FILTER (seen = [true]) AS introduced, count(*) FILTER (len(seen) = 2) AS remaining
FROM (
    SELECT tenant_id, unnest(['ITEM_SEM_VENDA', 'VENDA_SEM_ITENS', 'VENDA_SEM_PAGAMENTO',
                              'LIXO_VENDA_ELIMINADA']) AS kind
    FROM active_stores
)
LEFT JOIN (SELECT tenant_id, kind, id, list(is_after) AS seen FROM breaks GROUP BY ALL)
    USING (tenant_id, kind)
GROUP BY ALL
