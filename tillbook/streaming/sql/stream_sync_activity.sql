SELECT coalesce(tenant_id, 'unknown') AS sender, date_trunc('hour', received_at) AS hour_start,
       count(*) AS request_count, count(*) FILTER (NOT accepted) AS refused_count,
       count(*) FILTER (accepted AND op = 'delete') AS delete_count,
       sum(if(accepted AND op = 'upsert', json_array_length(body), 0))::BIGINT AS record_count
FROM requests
GROUP BY ALL
