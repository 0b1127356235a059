SELECT *
FROM (
    SELECT tenant_id, table_name, id,
           if(table_name = 'sale_headers', id, fields['sale_id']) AS sale_id
    FROM stored_rows WHERE table_name IN ('sale_headers', 'sale_items', 'sale_payments')
) ANTI JOIN deletes USING (tenant_id, sale_id)
