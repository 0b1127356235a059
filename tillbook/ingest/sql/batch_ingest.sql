SELECT tenant_id, table_name, id, if('name' IN t.fields, r.fields['name'], NULL) AS name,
       if('sale_id' IN t.fields, r.fields['sale_id'], NULL) AS sale_id,
       r.fields[list_intersect(t.fields, ['total', 'amount', 'price', 'commission'])[1]] AS measure,
       created_at, modified_at
FROM merged_rows r JOIN store_tables t USING (table_name)
