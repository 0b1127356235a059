SELECT tenant_id, sale_date, count(*) AS sale_count, coalesce(sum(total), 0)::DOUBLE AS revenue
FROM merged_sales SEMI JOIN active_stores USING (tenant_id)
WHERE in_kpis AND sale_date IS NOT NULL
GROUP BY ALL
