SELECT tenant_id, sale_date, count(*) FILTER (NOT is_after) AS count_before,
       count(*) FILTER (is_after) AS count_after,
       coalesce(sum(total) FILTER (NOT is_after), 0)::DOUBLE AS revenue_before,
       coalesce(sum(total) FILTER (is_after), 0)::DOUBLE AS revenue_after
FROM (
    SELECT tenant_id, sale_date, total, false AS is_after FROM sales WHERE in_kpis
    UNION ALL
    SELECT tenant_id, sale_date, total, true FROM merged_sales WHERE in_kpis
) SEMI JOIN active_stores USING (tenant_id)
WHERE sale_date < '2026-03-16'
GROUP BY tenant_id, sale_date
HAVING count_before <> count_after OR sum(if(is_after, total, -total)) <> 0
