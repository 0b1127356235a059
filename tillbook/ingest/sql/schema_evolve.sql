SELECT tenant_id, table_name, column_name, min(first_batch_no) AS first_batch_no,
       count(value) AS filled_rows
FROM (
    SELECT tenant_id, table_name, column_name, id, min(batch_no) AS first_batch_no,
           last(value ORDER BY batch_no, position) AS value
    FROM (
        SELECT * EXCLUDE (fields), unnest(map_keys(fields)) AS column_name,
               unnest(map_values(fields)) AS value
        FROM records
    ) JOIN store_tables USING (table_name)
    WHERE column_name NOT IN fields AND column_name NOT IN (
        'id_original', 'id', 'tenant_id', 'table_name', 'created_at', 'modified_at'
    )
    GROUP BY ALL
)
GROUP BY ALL
