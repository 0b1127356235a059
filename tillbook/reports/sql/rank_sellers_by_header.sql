SELECT tenant_id, label,
       row_number() OVER (PARTITION BY tenant_id ORDER BY amount DESC, label)::INT AS position,
       amount::DOUBLE AS total, qty
FROM (
    SELECT tenant_id, coalesce(seller_name, 'N/D') AS label, coalesce(sum(total), 0) AS amount,
           count(*)::DOUBLE AS qty
    FROM sales WHERE is_live AND in_period GROUP BY ALL
)
QUALIFY position <= 20
