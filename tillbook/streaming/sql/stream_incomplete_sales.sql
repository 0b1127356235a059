SELECT tenant_id, sale_id,
       CASE WHEN count(DISTINCT table_name) < 3 THEN 'incomplete' ELSE 'slow' END AS status,
       min(received_at) FILTER (table_name = 'sale_headers') AS header_at,
       min(received_at) FILTER (table_name = 'sale_items') AS items_at,
       min(received_at) FILTER (table_name = 'sale_payments') AS payments_at
FROM (
    SELECT *, if(table_name = 'sale_headers', id, fields['sale_id']) AS sale_id
    FROM records WHERE table_name IN ('sale_headers', 'sale_items', 'sale_payments')
) ANTI JOIN sales USING (tenant_id, sale_id)
WHERE sale_id IS NOT NULL
GROUP BY tenant_id, sale_id
HAVING status = 'incomplete' OR greatest(header_at, items_at, payments_at)
    > least(header_at, items_at, payments_at) + INTERVAL 10 MINUTE
