SELECT *
FROM (
    SELECT tenant_id, id, fields['sale_id'] AS sale_id, fields['product_id'] AS product_id,
           fields['seller_id'] AS seller_id, fields['quantity'] AS quantity,
           fields['total'] AS total, batch_no
    FROM records WHERE table_name = 'sale_items'
    QUALIFY position = max(position) OVER (PARTITION BY batch_no, id)
    UNION ALL
    SELECT tenant_id, id, sale_id, product_id, seller_id, quantity, total, NULL FROM sale_items
)
QUALIFY row_number() OVER (PARTITION BY tenant_id, id ORDER BY batch_no DESC NULLS LAST) = 1
