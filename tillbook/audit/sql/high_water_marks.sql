SELECT tenant_id, table_name, coalesce(max(id), '0') AS max_id,
       coalesce(max(if(id SIMILAR TO '\d{1,18}', id, NULL)::BIGINT), 0) AS max_numeric_id,
       count(id) AS row_count
FROM (SELECT tenant_id, table_name FROM active_stores, store_tables)
LEFT JOIN stored_rows USING (tenant_id, table_name)
GROUP BY ALL
