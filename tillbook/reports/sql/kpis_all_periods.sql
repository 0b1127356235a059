SELECT tenant_id, period, days[1] AS start_date, days[2] AS end_date,
       kpis.* EXCLUDE (tenant_id, days, by_units)
FROM period_days JOIN kpis USING (tenant_id, days)
WHERE request_id IS NULL AND NOT by_units
