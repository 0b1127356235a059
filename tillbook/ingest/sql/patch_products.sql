SELECT tenant_id, id, left(sha256(to_json([tenant_id, table_name, id])::VARCHAR), 32) AS row_id,
       fields['name'] AS name, fields['price'] AS price, fields['cost'] AS cost,
       fields['group_id'] AS group_id, fields['active'] AS active, created_at, modified_at
FROM merged_rows
WHERE table_name = 'products'
