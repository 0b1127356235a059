SELECT store_id, row_number() OVER (ORDER BY name NULLS LAST, store_id)::INT AS position,
       tenant_id, name, tax_id, active, coalesce(len(ids), 0) AS user_count,
       coalesce(ids, []) AS user_ids, coalesce(names, []) AS user_names,
       coalesce(phones, []) AS user_phones
FROM stores LEFT JOIN (
    SELECT store_id, list(user_id ORDER BY user_id) AS ids, list(name ORDER BY user_id) AS names,
           list(phone ORDER BY user_id) AS phones
    FROM user_stores JOIN app_users USING (user_id) GROUP BY ALL
) USING (store_id)
