SELECT request_id,
       CASE WHEN p.tenant_id IS NULL THEN 'denied' WHEN p.days IS NULL THEN 'bad_period'
            ELSE 'ok' END AS status,
       k.days[1] AS start_date, k.days[2] AS end_date, k.* EXCLUDE (tenant_id, days, by_units)
FROM period_days p
LEFT JOIN kpis k ON k.tenant_id = p.tenant_id AND k.days = p.days AND NOT by_units
WHERE page = 'dashboard'
