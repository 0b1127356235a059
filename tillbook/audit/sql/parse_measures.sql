SELECT tenant_id, table_name, column_name, count(number) AS valid_count,
       count(*) FILTER (coalesce(text, '') = '') AS missing_count,
       count(*) FILTER (text <> '' AND number IS NULL) AS malformed_count,
       coalesce(sum(number), 0)::DECIMAL(28, 4) AS valid_sum
FROM (
    SELECT *, TRY_CAST(text AS DECIMAL(18, 4)) AS number
    FROM (
        SELECT tenant_id, table_name, unnest(map_keys(fields)) AS column_name,
               unnest(map_values(fields)) AS text
        FROM stored_rows
    )
    WHERE column_name IN ('total', 'quantity', 'amount', 'price', 'cost')
       OR (column_name = 'commission' AND table_name = 'sellers')
)
GROUP BY ALL
