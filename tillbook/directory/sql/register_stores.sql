SELECT tenant_id,
       coalesce(s.store_id, count(*) FILTER (s.store_id IS NULL) OVER (ORDER BY since) + greatest(
           0, (SELECT max(store_id) FROM stores), (SELECT max(store_id) FROM user_stores)
       )) AS store_id,
       if(s.store_id IS NULL, substr(tenant_id, 8), tax_id) AS tax_id,
       coalesce(last_name, name) AS name, if(s.store_id IS NULL, true, active) AS active,
       s.store_id IS NULL AS is_new
FROM stores s FULL JOIN (
    SELECT tenant_id, min(request_id) AS since, last(name ORDER BY request_id) AS last_name
    FROM admin WHERE is_valid AND action = 'create_store' GROUP BY ALL
) USING (tenant_id)
