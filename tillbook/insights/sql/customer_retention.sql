WITH visits AS (
    SELECT tenant_id, party_id, date_trunc('month', sale_date)::DATE AS month, sum(total) AS spent
    FROM sales WHERE in_kpis AND party_id IS NOT NULL AND sale_date <= '2026-03-15'
    GROUP BY ALL
),
followed AS (
    SELECT *, unnest(generate_series(cohort, DATE '2026-03-01', INTERVAL 1 MONTH))::DATE AS month
    FROM (SELECT tenant_id, party_id, min(month) AS cohort FROM visits GROUP BY ALL)
)
SELECT f.tenant_id, strftime(f.cohort, '%Y-%m') AS cohort, strftime(f.month, '%Y-%m') AS month,
       count(*) AS cohort_size, count(own.month) AS buyers,
       count(own.month) FILTER (prior.month IS NULL AND f.month > f.cohort) AS returned,
       count(prior.month) FILTER (own.month IS NULL) AS lapsed,
       100 * buyers / cohort_size AS retention_pct, coalesce(sum(own.spent), 0)::DOUBLE AS revenue
FROM followed f
LEFT JOIN visits own
    ON own.tenant_id = f.tenant_id AND own.party_id = f.party_id AND own.month = f.month
LEFT JOIN visits prior ON prior.tenant_id = f.tenant_id AND prior.party_id = f.party_id
    AND prior.month = f.month - INTERVAL 1 MONTH
GROUP BY f.tenant_id, f.cohort, f.month
