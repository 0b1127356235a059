SELECT tenant_id, report_type, list(label ORDER BY position) AS labels,
       list(total ORDER BY position) AS totals,
       list('R$ ' || translate(format('{:,.2f}', round(total::DECIMAL(28, 4), 2)), ',.', '.,')
            ORDER BY position) AS total_texts
FROM rankings
WHERE report_type IN ('product', 'day') AND position <= 10
GROUP BY ALL
