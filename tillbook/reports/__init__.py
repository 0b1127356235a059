"""KPIs, rankings and denormalized tables for store owners and analysts."""
