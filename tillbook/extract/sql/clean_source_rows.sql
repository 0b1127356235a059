SELECT tenant_id, table_name, row_key, source_key AS id_original, name, terminal, deleted,
       quantity, sale_id, total, cost,
       replace(strftime(sale_ts, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS sale_ts
FROM clean_source
