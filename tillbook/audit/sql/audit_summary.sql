SELECT tenant_id, if(count(kind) = 0, 'ok', 'erro_integridade') AS status,
       count(*) FILTER (kind = 'PRODUTO_INEXISTENTE') AS unknown_products,
       count(*) FILTER (kind = 'PAGAMENTO_INVALIDO') AS unknown_methods,
       count(*) FILTER (kind = 'ITEM_SEM_VENDA') AS orphan_items,
       count(*) FILTER (kind = 'VENDA_SEM_ITENS') AS empty_sales,
       count(*) FILTER (kind = 'VENDA_SEM_PAGAMENTO') AS unpaid_sales,
       count(*) FILTER (kind = 'LIXO_VENDA_ELIMINADA') AS deleted_residue,
       count(kind) AS total_findings, count(*) FILTER (nth <= 50) AS reported_findings
FROM active_stores LEFT JOIN (
    SELECT *, row_number() OVER (PARTITION BY tenant_id, kind) AS nth FROM findings
) USING (tenant_id)
GROUP BY tenant_id
