SELECT tenant_id, payment_id, sale_id, sale_date, terminal, method_id, method_name, amount,
       coalesce(method_name, method_id, '') = 'TROCO' AS is_change
FROM payments
WHERE in_rankings AND in_period
