WITH signups AS (FROM admin WHERE is_valid AND action = 'create_store'),
all_stores AS (
    SELECT tenant_id, min(request_id) AS since, last(name ORDER BY request_id) AS store_name,
           first(active ORDER BY request_id) AS first_status
    FROM (
        SELECT tenant_id, name, active, -1e30::HUGEINT AS request_id FROM stores
        UNION ALL
        SELECT tenant_id, name, true, request_id FROM signups
    )
    GROUP BY ALL
),
switches AS (
    SELECT tenant_id, last(active ORDER BY request_id) AS last_status
    FROM admin JOIN all_stores USING (tenant_id)
    WHERE is_valid AND action = 'set_status' AND request_id > since
    GROUP BY ALL
),
user_signups AS (
    SELECT request_id, phone, name, tenant_ids FROM admin WHERE is_valid AND action = 'create_user'
    UNION ALL
    SELECT request_id, phone, 'Admin ' || name, [tenant_id] FROM signups WHERE phone <> ''
),
all_users AS (
    SELECT phone, last(name ORDER BY request_id NULLS FIRST) AS user_name
    FROM (FROM app_users UNION ALL BY NAME FROM user_signups)
    GROUP BY ALL
),
link_events AS (
    SELECT phone, tenant_id, NULL AS request_id, true AS linked
    FROM user_stores JOIN app_users USING (user_id) JOIN stores USING (store_id)
    UNION ALL
    SELECT phone, tenant_id, request_id, true
    FROM (SELECT *, unnest(tenant_ids) AS tenant_id FROM user_signups)
    JOIN all_stores USING (tenant_id)
    WHERE request_id >= since
    UNION ALL
    SELECT phone, tenant_id, request_id, false FROM admin WHERE is_valid AND action = 'unlink_user'
)
SELECT phone, tenant_id, user_name, store_name, coalesce(last_status, first_status) AS active
FROM (
    SELECT phone, tenant_id FROM link_events
    GROUP BY ALL HAVING last(linked ORDER BY request_id NULLS FIRST)
)
JOIN all_users USING (phone)
JOIN all_stores USING (tenant_id)
LEFT JOIN switches USING (tenant_id)
