SELECT request_id, days[1] AS start_date, days[2] AS end_date
FROM period_days
WHERE page IN ('dashboard', 'report')
