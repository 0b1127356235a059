SELECT tenant_id, id AS payment_id, sale_id, number AS amount,
       first_value(id) OVER alike AS first_payment_id, created_at
FROM (SELECT *, TRY_CAST(amount AS DECIMAL(18, 4)) AS number FROM sale_payments)
SEMI JOIN active_stores USING (tenant_id)
WHERE sale_id IS NOT NULL AND method_id IS NOT NULL AND number IS NOT NULL
WINDOW alike AS (PARTITION BY tenant_id, sale_id, method_id, number ORDER BY created_at, id)
QUALIFY created_at > first_value(created_at) OVER alike + INTERVAL 1 HOUR
