SELECT * EXCLUDE (days, by_units)
FROM kpis
WHERE days = [DATE '2026-01-01', DATE '2026-02-28'] AND NOT by_units
