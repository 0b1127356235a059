SELECT s.tenant_id, s.table_name, row_key, if(min(batch_no) IS NULL, 'S', 'N') AS pending,
       min(batch_no) AS batch_no
FROM source s
LEFT JOIN records r ON r.tenant_id = s.tenant_id AND r.table_name = s.table_name
    AND r.id = source_key AND received_at >= changed_at
WHERE s.pending = 'S'
GROUP BY ALL
