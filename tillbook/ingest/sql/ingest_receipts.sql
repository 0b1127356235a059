SELECT batch_no, r.tenant_id, r.table_name,
       CASE WHEN NOT is_active THEN 'denied' WHEN NOT well_formed THEN 'malformed'
            WHEN op = 'delete' THEN 'deletado' WHEN outline = '[]' THEN 'vazio'
            ELSE 'sucesso' END AS status,
       count(position) AS record_count, count(position) - count(id) AS keyless_count
FROM requests r LEFT JOIN (FROM sent_records WHERE accepted) USING (batch_no)
GROUP BY ALL
