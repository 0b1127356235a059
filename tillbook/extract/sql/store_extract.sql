SELECT tenant_id, table_name, source_key AS id_original,
       if('name' IN fields, name, NULL) AS name, if('sale_id' IN fields, sale_id, NULL) AS sale_id,
       CASE table_name
           WHEN 'sale_headers' THEN total
           WHEN 'sale_items' THEN quantity
           WHEN 'sale_payments' THEN amount
           WHEN 'products' THEN price
           WHEN 'sellers' THEN commission
       END AS measure
FROM sent_source JOIN store_tables USING (table_name)
