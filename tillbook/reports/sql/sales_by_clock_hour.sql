SELECT tenant_id, coalesce(sale_hour || 'h', 'N/D') AS label,
       row_number() OVER (PARTITION BY tenant_id ORDER BY sale_hour NULLS LAST)::INT AS position,
       coalesce(sum(total), 0)::DOUBLE AS total, count(*)::DOUBLE AS qty
FROM sales
WHERE is_live AND in_period
GROUP BY tenant_id, sale_hour
