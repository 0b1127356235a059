SELECT batch_no, position, unnest(map_keys(fields)) AS field, tenant_id, table_name,
       unnest(map_values(fields)) AS value
FROM sent_records
