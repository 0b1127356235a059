SELECT user_id, store_id, name AS store_name,
       row_number() OVER (PARTITION BY user_id ORDER BY name NULLS LAST, store_id)::INT AS position,
       store_id = min(store_id) OVER (PARTITION BY user_id) AS is_default
FROM user_stores JOIN active_stores USING (store_id)
