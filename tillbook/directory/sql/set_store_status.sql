SELECT store_id, tenant_id, s.active AS active_before, coalesce(a.active, s.active) AS active,
       request_id
FROM stores s LEFT JOIN (FROM admin WHERE is_valid AND action = 'set_status') a USING (tenant_id)
QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY request_id DESC) = 1
