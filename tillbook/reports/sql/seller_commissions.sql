SELECT i.tenant_id, seller_id, date_trunc('month', sale_date)::DATE AS month, seller_name,
       count(DISTINCT sale_id) AS sale_count, coalesce(sum(total), 0)::DOUBLE AS sold,
       sold * TRY_CAST(commission AS DECIMAL(18, 4)) / 100 AS commission_due
FROM items i
JOIN lookups v ON v.tenant_id = i.tenant_id AND v.id = seller_id AND table_name = 'sellers'
WHERE in_rankings AND sale_date IS NOT NULL
GROUP BY i.tenant_id, seller_id, month, seller_name, commission
