WITH RECURSIVE links AS (FROM user_stores SEMI JOIN stores USING (store_id)),
reach(store_id, other) AS (
    SELECT store_id, store_id FROM stores
    UNION
    SELECT reach.store_id, there.store_id
    FROM reach JOIN links here ON here.store_id = other JOIN links there USING (user_id)
),
owners AS (SELECT store_id, min(other) AS group_id FROM reach GROUP BY ALL)
SELECT store_id, tenant_id, group_id, store_count, user_count
FROM stores JOIN owners USING (store_id) JOIN (
    SELECT group_id, count(DISTINCT store_id) AS store_count, count(DISTINCT user_id) AS user_count
    FROM owners LEFT JOIN links USING (store_id) GROUP BY ALL
) USING (group_id)
