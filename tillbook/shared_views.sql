-- Views that the statements in each area's sql folder share. DuckDB dialect.
WITH active_stores AS (SELECT * FROM stores WHERE active),

store_tables(table_name, fields) AS (
    VALUES
        ('sections', ['name']),
        ('product_groups', ['name', 'section_id']),
        ('manufacturers', ['name']),
        ('families', ['name']),
        ('parties', ['name', 'tax_id', 'city', 'active']),
        ('sellers', ['name', 'commission', 'active']),
        ('operators', ['name', 'login']),
        ('payment_methods', ['name', 'kind']),
        ('products', ['name', 'price', 'cost', 'group_id', 'manufacturer_id', 'supplier_id',
                      'family_id', 'active']),
        ('sale_headers', ['sale_ts', 'sale_time', 'total', 'party_id', 'seller_id', 'terminal',
                          'operator_id', 'deleted', 'normal', 'invoice_key']),
        ('sale_items', ['sale_id', 'product_id', 'seller_id', 'quantity', 'total']),
        ('sale_payments', ['sale_id', 'method_id', 'amount'])
),

-- Active stores' sales, items and payments, typed and with their names.
sales AS (
    SELECT h.tenant_id, h.id AS sale_id, sale_ts::DATE AS sale_date, terminal, party_id,
           operator_id, h.total AS total_text, TRY_CAST(h.total AS DECIMAL(18, 4)) AS total,
           CASE WHEN sale_time SIMILAR TO '([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?'
                THEN left(sale_time, 2)::INT END AS sale_hour,
           c.name AS customer, o.name AS operator, v.name AS seller_name,
           coalesce(deleted, 'N') = 'N' AS is_live,
           coalesce(deleted, 'N') = 'S' AS is_cancelled,
           is_live AND coalesce(normal, 'S') <> 'N' AS in_kpis,
           is_live AND coalesce(normal, 'S') = 'S' AS in_rankings,
           sale_date BETWEEN '2026-01-01' AND '2026-02-28' AS in_period
    FROM sale_headers h
    SEMI JOIN active_stores USING (tenant_id)
    LEFT JOIN lookups c
        ON c.tenant_id = h.tenant_id AND c.id = party_id AND c.table_name = 'parties'
    LEFT JOIN lookups o
        ON o.tenant_id = h.tenant_id AND o.id = operator_id AND o.table_name = 'operators'
    LEFT JOIN lookups v
        ON v.tenant_id = h.tenant_id AND v.id = seller_id AND v.table_name = 'sellers'
),
named_products AS (
    SELECT p.tenant_id, p.id AS product_id, p.name AS product_name, g.name AS group_name,
           s.name AS section_name, m.name AS manufacturer_name, u.name AS supplier_name,
           f.name AS family_name, TRY_CAST(cost AS DECIMAL(18, 4))::DECIMAL(19, 4) AS cost
    FROM products p
    LEFT JOIN lookups g
        ON g.tenant_id = p.tenant_id AND g.id = group_id AND g.table_name = 'product_groups'
    LEFT JOIN lookups s
        ON s.tenant_id = p.tenant_id AND s.id = g.section_id AND s.table_name = 'sections'
    LEFT JOIN lookups m
        ON m.tenant_id = p.tenant_id AND m.id = manufacturer_id AND m.table_name = 'manufacturers'
    LEFT JOIN lookups u
        ON u.tenant_id = p.tenant_id AND u.id = supplier_id AND u.table_name = 'parties'
    LEFT JOIN lookups f
        ON f.tenant_id = p.tenant_id AND f.id = family_id AND f.table_name = 'families'
),
items AS (
    SELECT i.tenant_id, i.id AS item_id, sale_id, product_id, seller_id, sale_date, is_live,
           in_kpis, in_rankings, in_period, p.* EXCLUDE (tenant_id, product_id),
           v.name AS seller_name, TRY_CAST(quantity AS DECIMAL(18, 4)) AS quantity,
           TRY_CAST(i.total AS DECIMAL(18, 4)) AS total
    FROM sale_items i
    JOIN sales USING (tenant_id, sale_id)
    LEFT JOIN named_products p USING (tenant_id, product_id)
    LEFT JOIN lookups v
        ON v.tenant_id = i.tenant_id AND v.id = seller_id AND v.table_name = 'sellers'
),
payments AS (
    SELECT p.tenant_id, p.id AS payment_id, sale_id, sale_date, terminal, method_id, in_rankings,
           in_period, m.name AS method_name, TRY_CAST(amount AS DECIMAL(18, 4)) AS amount
    FROM sale_payments p
    JOIN sales USING (tenant_id, sale_id)
    LEFT JOIN lookups m
        ON m.tenant_id = p.tenant_id AND m.id = method_id AND m.table_name = 'payment_methods'
),

-- Page calls, and every active store on 2026-03-15 (without a request_id), with their periods.
period_days AS (
    SELECT *,
        CASE
            WHEN period = 'yesterday' THEN [today - 1, today - 1]
            WHEN period SIMILAR TO 'last_(7|15|30|90|180)_days'
                THEN [today - regexp_extract(period, '\d+')::INT, today - 1]
            WHEN period = 'month_to_date' THEN [date_trunc('month', today)::DATE, today]
            WHEN period = 'year_to_date' THEN [date_trunc('year', today)::DATE, today]
            WHEN period = 'last_month' THEN [date_trunc('month', today - INTERVAL 1 MONTH)::DATE,
                                             date_trunc('month', today)::DATE - 1]
            WHEN period = 'last_year'
                THEN [make_date(year(today) - 1, 1, 1), make_date(year(today) - 1, 12, 31)]
            WHEN period = 'custom' AND start_date <> '' AND end_date <> '' THEN
                CASE WHEN (start_date || end_date) SIMILAR TO '(\d{4}-\d\d-\d\d){2}'
                      AND TRY_CAST(start_date AS DATE) - TRY_CAST(end_date AS DATE) IS NOT NULL
                     THEN [start_date::DATE, end_date::DATE] END
            ELSE [today, today]
        END AS days
    FROM (
        SELECT DISTINCT w.*, requested_at::DATE AS today, tenant_id
        FROM web_requests w
        LEFT JOIN (user_stores JOIN active_stores USING (store_id)) USING (user_id, store_id)
        UNION ALL BY NAME
        SELECT tenant_id, DATE '2026-03-15' AS today,
               unnest(['today', 'yesterday', 'last_7_days', 'last_15_days', 'last_30_days',
                       'last_90_days', 'last_180_days', 'month_to_date', 'last_month',
                       'year_to_date', 'last_year']) AS period
        FROM active_stores
    )
),

-- The KPIs of each of those periods and of the report period, in the current and the older form.
kpi_scopes AS (
    SELECT DISTINCT tenant_id, days, by_units
    FROM (
        SELECT tenant_id, days FROM period_days WHERE tenant_id IS NOT NULL AND days IS NOT NULL
        UNION ALL
        SELECT tenant_id, [DATE '2026-01-01', DATE '2026-02-28'] FROM active_stores
    ), (VALUES (false), (true)) forms(by_units)
),
kpis AS (
    SELECT tenant_id, days, by_units, sale_count, revenue::DOUBLE AS revenue,
           if(sale_count > 0, revenue / sale_count, 0) AS avg_ticket,
           if(sale_count > 0, item_count / sale_count, 0) AS items_per_sale,
           cogs::DOUBLE AS cogs, (revenue - cogs)::DOUBLE AS gross_profit,
           if(cogs > 0, (revenue - cogs) / cogs * 100, 0) AS markup_pct,
           if(revenue > 0, (revenue - cogs) / revenue * 100, 0) AS margin_pct,
           max_sale::DOUBLE AS max_sale, min_sale::DOUBLE AS min_sale
    FROM (
        SELECT k.*, count(sale_id) AS sale_count, coalesce(sum(total), 0) AS revenue,
               coalesce(max(total), 0) AS max_sale, coalesce(min(total), 0) AS min_sale
        FROM kpi_scopes k
        LEFT JOIN sales s ON s.tenant_id = k.tenant_id AND sale_date BETWEEN days[1] AND days[2]
            AND if(by_units, is_live, in_kpis)
        GROUP BY ALL
    ) JOIN (
        SELECT k.*, coalesce(sum(quantity * cost), 0) AS cogs,
               coalesce(sum(if(by_units, quantity, (item_id IS NOT NULL)::INT)), 0) AS item_count
        FROM kpi_scopes k
        LEFT JOIN items i ON i.tenant_id = k.tenant_id AND sale_date BETWEEN days[1] AND days[2]
            AND if(by_units, is_live, in_kpis)
        GROUP BY ALL
    ) USING (tenant_id, days, by_units)
),

-- Every counted sale, item and payment under each label it has. Without units, sales are counted.
labelled AS (
    SELECT tenant_id, sale_date, sale_id, total, coalesce(quantity, 0) AS units,
           unnest(['product', 'group', 'section', 'manufacturer', 'supplier']) AS report_type,
           coalesce(unnest([product_name, group_name, section_name, manufacturer_name,
                            supplier_name]), 'N/D') AS label
    FROM items WHERE in_rankings
    UNION ALL
    SELECT tenant_id, sale_date, sale_id, total, NULL, 'seller',
           coalesce(seller_name, 'Vendedor ' || seller_id, 'N/D')
    FROM items WHERE in_rankings
    UNION ALL
    SELECT tenant_id, sale_date, sale_id, amount, NULL, 'payment', coalesce(method_name, method_id)
    FROM payments WHERE in_rankings AND coalesce(method_name, method_id) <> 'TROCO'
    UNION ALL
    SELECT tenant_id, sale_date, sale_id, total, NULL,
           unnest(['customer', 'operator', 'terminal', 'hour', 'day']),
           coalesce(unnest([coalesce(customer, 'CONSUMIDOR'), coalesce(operator, operator_id),
                            terminal, sale_hour || 'h', strftime(sale_date, '%d/%m/%Y')]), 'N/D')
    FROM sales WHERE in_rankings
),
rankings AS (
    SELECT tenant_id, report_type, label,
           row_number() OVER (
               PARTITION BY tenant_id, report_type
               ORDER BY if(report_type = 'day', min(sale_date), NULL),
                        if(report_type = 'hour', 0, coalesce(sum(total), 0)) DESC, label
           )::INT AS position,
           coalesce(sum(total), 0)::DOUBLE AS total,
           coalesce(sum(units), count(DISTINCT sale_id))::DOUBLE AS qty
    FROM labelled WHERE sale_date BETWEEN '2026-01-01' AND '2026-02-28'
    GROUP BY tenant_id, report_type, label
    QUALIFY position <= 20 OR report_type IN ('hour', 'day')
),

findings(tenant_id, subject_id, kind, action, target_id, message) AS (
    SELECT * FROM (
        SELECT tenant_id, id, 'PRODUTO_INEXISTENTE', 'REENVIAR_PRODUTO', product_id,
               printf('Item %s sells product %s, which the server does not have',
                      id, coalesce(product_id, 'null'))
        FROM sale_items i ANTI JOIN products p ON p.tenant_id = i.tenant_id AND p.id = product_id
        UNION ALL
        SELECT tenant_id, id, 'PAGAMENTO_INVALIDO', 'REENVIAR_FORMAPAG', method_id,
               printf('Payment %s uses method %s, which the server does not have',
                      id, coalesce(method_id, 'null'))
        FROM sale_payments p ANTI JOIN lookups m
            ON m.tenant_id = p.tenant_id AND m.id = method_id AND table_name = 'payment_methods'
        UNION ALL
        SELECT tenant_id, id, 'ITEM_SEM_VENDA', 'CHECK_VENDA_ELIMINADA', sale_id,
               printf('Item %s belongs to sale %s, which the server does not have',
                      id, coalesce(sale_id, 'null'))
        FROM sale_items ANTI JOIN sales USING (tenant_id, sale_id)
        UNION ALL
        SELECT tenant_id, sale_id, 'VENDA_SEM_ITENS', 'REENVIAR_ITENS_VENDA', sale_id,
               printf('Sale %s has no items', sale_id)
        FROM sales ANTI JOIN sale_items USING (tenant_id, sale_id) WHERE is_live
        UNION ALL
        SELECT tenant_id, sale_id, 'VENDA_SEM_PAGAMENTO', 'REENVIAR_PAGTOS_VENDA', sale_id,
               printf('Sale %s has no payments', sale_id)
        FROM sales ANTI JOIN sale_payments USING (tenant_id, sale_id) WHERE is_live
        UNION ALL
        SELECT tenant_id, sale_id, 'LIXO_VENDA_ELIMINADA', 'FORCAR_DELECAO', sale_id,
               printf('Sale %s is cancelled but still has items', sale_id)
        FROM sales SEMI JOIN sale_items USING (tenant_id, sale_id) WHERE is_cancelled
    ) SEMI JOIN active_stores USING (tenant_id)
),

-- Sync requests. Records are flat, so a body is well-formed if its outline is, with each string
-- written as S. Values are cut out of the text, since a JSON parser would rewrite numbers.
requests AS (
    SELECT DISTINCT b.*, s.store_id IS NOT NULL AS is_active,
           regexp_replace(regexp_replace(body, '"(?:[^"\\]|\\.)*"', 'S', 'g'), '\s', '', 'g')
               AS outline,
           coalesce(CASE
               WHEN NOT json_valid(body) OR regexp_matches(outline, ',[}\]]') THEN false
               WHEN op = 'delete' THEN json_type(body, '$.id_original') = 'VARCHAR'
               WHEN op = 'upsert' THEN t.fields IS NOT NULL
                   AND outline SIMILAR TO '\[(\{(S:(S|null|[-+.\deE]+),?)*\},?)*\]'
           END, false) AS well_formed,
           is_active AND well_formed AS accepted
    FROM sync_batches b
    LEFT JOIN active_stores s USING (tenant_id)
    LEFT JOIN store_tables t USING (table_name)
),
sent_records AS (
    SELECT batch_no, received_at, tenant_id, table_name, accepted, position::INT AS position,
           map(
               [name ->> '$' FOR name IN regexp_extract_all(record, pair, 1)],
               [if(value[1] = '"', value ->> '$', nullif(value, 'null'))
                FOR value IN regexp_extract_all(record, pair, 2)]
           ) AS fields,
           fields['id_original'] AS id
    FROM (
        SELECT *, unnest(objects) AS record, generate_subscripts(objects, 1) AS position,
               '("(?:[^"\\]|\\.)*")\s*:\s*("(?:[^"\\]|\\.)*"|[^,}\s]+)' AS pair
        FROM (
            SELECT * EXCLUDE (body, outline),
                   regexp_extract_all(body, '\{(?:[^"}]|"(?:[^"\\]|\\.)*")*\}') AS objects
            FROM requests WHERE well_formed AND op = 'upsert'
        )
    )
),
records AS (SELECT * FROM sent_records WHERE accepted AND id IS NOT NULL),
deletes AS (
    SELECT tenant_id, batch_no, if(accepted, body, NULL) ->> '$.id_original' AS sale_id
    FROM requests WHERE accepted AND op = 'delete'
),

-- The store tables after all accepted requests. A stored row acts as a first record.
stored_rows AS (
    SELECT tenant_id, 'sale_headers' AS table_name, id, created_at, modified_at,
           MAP {'sale_ts': replace(sale_ts::VARCHAR, ' ', 'T'), 'total': total,
                'deleted': deleted, 'normal': normal} AS fields
    FROM sale_headers
    UNION ALL
    SELECT tenant_id, 'sale_items', id, created_at, modified_at,
           MAP {'sale_id': sale_id, 'product_id': product_id, 'quantity': quantity, 'total': total}
    FROM sale_items
    UNION ALL
    SELECT tenant_id, 'sale_payments', id, created_at, modified_at,
           MAP {'sale_id': sale_id, 'amount': amount}
    FROM sale_payments
    UNION ALL
    SELECT tenant_id, 'products', id, created_at, modified_at,
           MAP {'name': name, 'price': price, 'cost': cost, 'group_id': group_id, 'active': active}
    FROM products
    UNION ALL
    SELECT tenant_id, table_name, id, created_at, modified_at,
           MAP {'name': name, 'commission': commission}
    FROM lookups SEMI JOIN store_tables USING (table_name)
),
versions AS (
    SELECT *, -1e30::HUGEINT AS batch_no, 0 AS position FROM stored_rows
    UNION ALL
    SELECT tenant_id, table_name, id, received_at, received_at, fields, batch_no, position
    FROM records
),
removals AS (
    SELECT tenant_id, 'sale_headers' AS table_name, sale_id AS id, batch_no FROM deletes
    UNION ALL
    SELECT tenant_id, table_name, id, deletes.batch_no
    FROM (
        SELECT *, fields['sale_id'] AS sale_id, lead(batch_no) OVER (
                   PARTITION BY tenant_id, table_name, id ORDER BY batch_no, position
               ) AS moved_in
        FROM versions
        WHERE table_name IN ('sale_items', 'sale_payments') AND map_contains(fields, 'sale_id')
    ) stays JOIN deletes USING (tenant_id, sale_id)
    WHERE deletes.batch_no > stays.batch_no AND coalesce(deletes.batch_no < moved_in, true)
    QUALIFY deletes.batch_no = min(deletes.batch_no) OVER (
        PARTITION BY tenant_id, table_name, id, stays.batch_no, position
    )
),
merged_rows AS (
    SELECT tenant_id, table_name, id,
           first(created_at ORDER BY batch_no, position) AS created_at,
           last(modified_at ORDER BY batch_no, position) AS modified_at,
           list_reduce(list(fields ORDER BY batch_no, position),
                       lambda earlier, later: map_concat(earlier, later)) AS fields
    FROM versions v
    ANTI JOIN removals r ON r.tenant_id = v.tenant_id AND r.table_name = v.table_name
        AND r.id = v.id AND r.batch_no > v.batch_no
    GROUP BY ALL
),
merged_sales AS (
    SELECT tenant_id, id AS sale_id, fields['total'] AS total_text, fields['deleted'] AS deleted,
           CASE WHEN fields['sale_ts'] SIMILAR TO
                     '(\d{4}-\d\d-\d\d|\d{8})(T([01]\d|2[0-3])(:?\d\d(:?\d\d([.,]\d+)?)?)?)?'
                THEN try_strptime(left(translate(fields['sale_ts'], ',-:T', '.'), 21),
                                  ['%Y%m%d', '%Y%m%d%H', '%Y%m%d%H%M', '%Y%m%d%H%M%S',
                                   '%Y%m%d%H%M%S.%f'])
           END AS sale_ts,
           sale_ts::DATE AS sale_date, TRY_CAST(total_text AS DECIMAL(18, 4)) AS total,
           coalesce(deleted, 'N') = 'N' AS is_live, coalesce(deleted, 'N') = 'S' AS is_cancelled,
           is_live AND coalesce(fields['normal'], 'S') <> 'N' AS in_kpis,
           is_live AND coalesce(fields['normal'], 'S') = 'S' AS in_rankings
    FROM merged_rows WHERE table_name = 'sale_headers'
),

-- The stores' own rows: as they are, and with every field as the text that is sent.
source AS (
    SELECT r.* REPLACE (lower(hex(row_key)) AS row_key),
           coalesce(id::VARCHAR, lower(hex(row_key))) AS source_key,
           CASE
               WHEN table_name = 'sale_headers' THEN sale_ts >= '2026-01-01'
               WHEN table_name IN ('sale_items', 'sale_payments') THEN EXISTS (
                   FROM source_rows s
                   WHERE s.table_name = 'sale_headers' AND s.tenant_id = r.tenant_id
                     AND s.id = r.sale_id AND s.sale_ts >= '2026-01-01'
               )
               ELSE true
           END AS passes_cutoff
    FROM source_rows r SEMI JOIN store_tables USING (table_name)
),
clean_source AS (
    SELECT * REPLACE (replace(quantity, ',', '.') AS quantity,
                      replace(commission, ',', '.') AS commission)
    FROM (
        SELECT tenant_id, table_name, row_key, source_key, pending, passes_cutoff, sale_ts,
               COLUMNS(['sale_id', 'product_id', 'party_id', 'operator_id'])::VARCHAR,
               regexp_replace(COLUMNS(['total', 'amount', 'price', 'cost'])::VARCHAR,
                              '(\.\d+?)0*$', '\1'),
               regexp_replace(
                   replace(COLUMNS(['name', 'terminal', 'deleted', 'normal', 'quantity',
                                    'commission']), chr(0), ''),
                   '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')
        FROM source
    )
),
sent_source AS (
    SELECT * FROM clean_source SEMI JOIN active_stores USING (tenant_id)
    WHERE coalesce(pending, 'S') = 'S' AND passes_cutoff
),

-- Administration requests with tax ids as tenant ids and phones as digits.
admin AS (
    SELECT DISTINCT request_id, action, name, active,
           'tenant_' || regexp_replace(tax_id, '\D', '', 'g') AS tenant_id,
           regexp_replace(phone, '\D', '', 'g') AS phone,
           ['tenant_' || regexp_replace(listed, '\D', '', 'g') FOR listed IN tax_ids] AS tenant_ids,
           coalesce(CASE action
               WHEN 'create_store' THEN regexp_matches(tax_id, '\d') AND name IS NOT NULL
               WHEN 'set_status' THEN tax_id IS NOT NULL AND active IS NOT NULL
               WHEN 'create_user' THEN name || phone IS NOT NULL
                   AND list_count(tax_ids) = len(tax_ids)
               WHEN 'unlink_user' THEN tax_id || phone IS NOT NULL
           END, false) AS is_valid
    FROM admin_requests
),

-- Each party with everyone that chains of equal tax ids, or names and cities, lead to.
party_groups AS (
    WITH RECURSIVE parties AS (
        SELECT tenant_id, id, regexp_replace(tax_id, '\D', '', 'g') AS digits,
               nullif(regexp_replace(trim(lower(COLUMNS(['name', 'city'])), ' '),
                                     ' +', ' ', 'g'), '')
        FROM lookups SEMI JOIN active_stores USING (tenant_id) WHERE table_name = 'parties'
    ),
    ties AS (
        SELECT tenant_id, a.id, b.id AS twin FROM parties a JOIN parties b USING (tenant_id, digits)
        WHERE len(digits) IN (11, 14) AND replace(digits, digits[1], '') <> ''
        UNION
        SELECT tenant_id, a.id, b.id FROM parties a JOIN parties b USING (tenant_id, name, city)
    ),
    reach(tenant_id, party_id, id) AS (
        SELECT tenant_id, id, id FROM parties
        UNION
        SELECT tenant_id, party_id, twin FROM reach JOIN ties USING (tenant_id, id)
    )
    SELECT tenant_id, party_id, min(id) AS master_id, count(*) AS group_size
    FROM reach GROUP BY ALL
)
