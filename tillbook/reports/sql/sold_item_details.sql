SELECT tenant_id, item_id, sale_id, sale_date, product_id, product_name, seller_name, quantity,
       total, (quantity * coalesce(cost, 0))::DOUBLE AS line_cost
FROM items
WHERE in_rankings AND in_period
