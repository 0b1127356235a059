SELECT phone,
       coalesce(u.user_id, count(*) FILTER (u.user_id IS NULL) OVER (ORDER BY since) + greatest(
           0, (SELECT max(user_id) FROM app_users), (SELECT max(user_id) FROM user_stores)
       )) AS user_id,
       coalesce(last_name, name) AS name, u.user_id IS NULL AS is_new
FROM app_users u FULL JOIN (
    SELECT phone, min(request_id) AS since, last(name ORDER BY request_id) AS last_name
    FROM admin WHERE is_valid AND action = 'create_user' GROUP BY ALL
) USING (phone)
