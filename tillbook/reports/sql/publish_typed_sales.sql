SELECT tenant_id, sale_id AS id, sale_date, sale_hour, total,
       total IS NULL AND coalesce(total_text, '') <> '' AS parse_error,
       customer, operator, is_live, in_kpis, in_rankings
FROM sales
