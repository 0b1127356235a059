SELECT c.tenant_id, master_id, name AS label,
       row_number() OVER ranked::INT AS position, amount::DOUBLE AS total, qty, registrations
FROM (
    SELECT tenant_id, master_id, coalesce(sum(total), 0) AS amount, count(*)::DOUBLE AS qty,
           count(DISTINCT party_id) AS registrations
    FROM sales JOIN party_groups USING (tenant_id, party_id)
    WHERE in_rankings AND in_period
    GROUP BY ALL
) c JOIN lookups p ON p.tenant_id = c.tenant_id AND p.id = master_id AND table_name = 'parties'
WINDOW ranked AS (PARTITION BY c.tenant_id ORDER BY amount DESC, master_id)
QUALIFY position <= 20
