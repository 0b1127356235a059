SELECT tenant_id, label, row_number() OVER ranked::INT AS position, amount::DOUBLE AS total, qty,
       if(max(amount) OVER ranked > 0, amount / max(amount) OVER ranked * 100, 0) AS share_pct,
       'R$ ' || translate(format('{:,.2f}', round(amount, 2)), ',.', '.,') AS total_text
FROM (
    SELECT tenant_id, coalesce(product_name, 'N/D') AS label, coalesce(sum(total), 0) AS amount,
           coalesce(sum(quantity), 0)::DOUBLE AS qty
    FROM items WHERE in_rankings AND in_period GROUP BY ALL
)
WINDOW ranked AS (PARTITION BY tenant_id ORDER BY amount DESC, label)
QUALIFY position <= 50
