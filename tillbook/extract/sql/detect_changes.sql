SELECT s.tenant_id, row_key, source_key AS id, if(h.id IS NULL, 'insert', 'update') AS change,
       CASE WHEN h.id IS NOT NULL THEN concat_ws(',',
           if(s.sale_ts IS DISTINCT FROM h.sale_ts, 'sale_ts', NULL),
           if(s.total::DECIMAL(18, 4) IS DISTINCT FROM TRY_CAST(h.total AS DECIMAL(18, 4)),
              'total', NULL),
           if(s.party_id IS DISTINCT FROM h.party_id, 'party_id', NULL),
           if(s.operator_id IS DISTINCT FROM h.operator_id, 'operator_id', NULL),
           if(s.terminal IS DISTINCT FROM h.terminal, 'terminal', NULL),
           if(s.deleted IS DISTINCT FROM h.deleted, 'deleted', NULL),
           if(s.normal IS DISTINCT FROM h.normal, 'normal', NULL)
       ) END AS changed_fields,
       coalesce(pending = 'S', false) AS was_pending
FROM clean_source s
LEFT JOIN sale_headers h ON h.tenant_id = s.tenant_id AND h.id = source_key
WHERE table_name = 'sale_headers' AND changed_fields IS DISTINCT FROM ''
