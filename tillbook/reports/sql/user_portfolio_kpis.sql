SELECT user_id, count(*) AS store_count, sum(sales)::BIGINT AS sale_count,
       sum(amount)::DOUBLE AS revenue, if(sale_count > 0, revenue / sale_count, 0) AS avg_ticket,
       first(store_id ORDER BY amount DESC, store_id) AS best_store_id
FROM user_stores JOIN (
    SELECT store_id, count(sale_id) AS sales, coalesce(sum(total), 0) AS amount
    FROM active_stores LEFT JOIN (FROM sales WHERE in_kpis AND in_period) USING (tenant_id)
    GROUP BY ALL
) USING (store_id)
GROUP BY user_id
