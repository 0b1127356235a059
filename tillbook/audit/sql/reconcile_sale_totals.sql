SELECT tenant_id, sale_id, due::DOUBLE AS sale_total, sold::DOUBLE AS item_total,
       paid::DOUBLE AS net_paid, abs(sold - due) > 0.01 AS items_differ,
       abs(paid - due) > 0.01 AS payments_differ
FROM (
    SELECT tenant_id, sale_id, coalesce(total, 0) AS due,
           (SELECT coalesce(sum(total), 0) FROM items i
            WHERE i.tenant_id = s.tenant_id AND i.sale_id = s.sale_id) AS sold,
           (SELECT coalesce(sum(if(method_name = 'TROCO', -amount, amount)), 0) FROM payments p
            WHERE p.tenant_id = s.tenant_id AND p.sale_id = s.sale_id) AS paid
    FROM sales s WHERE is_live
)
WHERE items_differ OR payments_differ
