SELECT tenant_id, min(received_at) AS first_at, max(received_at) AS last_at,
       count(*) AS request_count,
       lag(last_at) OVER (PARTITION BY tenant_id ORDER BY session) AS silent_since
FROM (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY tenant_id ORDER BY received_at) AS session
    FROM (
        SELECT *, received_at - INTERVAL 30 MINUTE > lag(received_at) OVER (
                   PARTITION BY tenant_id ORDER BY received_at
               ) AS starts
        FROM (SELECT DISTINCT batch_no, tenant_id, received_at FROM sync_batches)
        WHERE tenant_id IS NOT NULL
    )
)
GROUP BY tenant_id, session
