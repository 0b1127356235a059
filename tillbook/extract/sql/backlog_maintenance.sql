SELECT tenant_id, table_name, row_key, pending AS pending_before,
       if(pending = 'S' AND NOT passes_cutoff, 'N', coalesce(pending, 'S')) AS pending
FROM source
