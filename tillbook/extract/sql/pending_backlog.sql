SELECT tenant_id, table_name, count(*) AS pending_rows,
       count(*) FILTER (passes_cutoff) AS sendable_rows, pending_rows - sendable_rows AS held_rows,
       (sendable_rows + 49) // 50 AS batch_count,
       min(changed_at) FILTER (passes_cutoff) AS oldest_change
FROM source
WHERE pending = 'S'
GROUP BY tenant_id, table_name
