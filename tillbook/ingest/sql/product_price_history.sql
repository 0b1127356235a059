SELECT tenant_id, id AS product_id, row_number() OVER history::INT AS version, price, valid_from,
       lead(valid_from) OVER history AS valid_to
FROM (
    SELECT *, TRY_CAST(fields['price'] AS DECIMAL(18, 4)) AS price, modified_at AS valid_from
    FROM versions SEMI JOIN active_stores USING (tenant_id)
    WHERE table_name = 'products' AND map_contains(fields, 'price')
    WINDOW entries AS (PARTITION BY tenant_id, id ORDER BY batch_no, position)
    QUALIFY row_number() OVER entries = 1 OR price IS DISTINCT FROM lag(price) OVER entries
)
WINDOW history AS (PARTITION BY tenant_id, id ORDER BY batch_no, position)
