SELECT tenant_id, lag(number) OVER (PARTITION BY tenant_id ORDER BY number) + 1 AS first_missing,
       number - 1 AS last_missing, number - first_missing AS missing_count
FROM (
    SELECT DISTINCT tenant_id, sale_id::BIGINT AS number
    FROM sales WHERE sale_id SIMILAR TO '\d{1,18}'
)
QUALIFY missing_count > 0
