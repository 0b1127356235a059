SELECT tenant_id, level, section_name, group_name, sold::DOUBLE AS revenue, spent::DOUBLE AS cogs,
       if(sold > 0, (sold - spent) / sold * 100, 0) AS margin_pct
FROM (
    SELECT tenant_id, level,
           if(level = 'store', 'ALL', coalesce(items.section_name, 'N/D')) AS section_name,
           if(level = 'group', coalesce(items.group_name, 'N/D'), 'ALL') AS group_name,
           coalesce(sum(total), 0) AS sold, coalesce(sum(quantity * cost), 0) AS spent
    FROM items, (VALUES ('group'), ('section'), ('store')) levels(level)
    WHERE in_rankings AND in_period
    GROUP BY ALL
)
