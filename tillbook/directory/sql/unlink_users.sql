SELECT request_id, store_id, user_id,
       CASE
           WHEN NOT is_valid THEN 'invalid'
           WHEN store_id IS NULL THEN 'unknown_store'
           WHEN user_id IS NULL THEN 'unknown_user'
           WHEN linked AND request_id = min(request_id) OVER (PARTITION BY user_id, store_id)
               THEN 'removed'
           ELSE 'not_linked'
       END AS outcome
FROM admin
LEFT JOIN stores USING (tenant_id)
LEFT JOIN app_users USING (phone)
LEFT JOIN (SELECT *, true AS linked FROM user_stores) USING (user_id, store_id)
WHERE action = 'unlink_user'
