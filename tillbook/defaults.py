"""Default dates for the predefined queries. Jobs take their dates as arguments instead."""

from datetime import date

from tillbook.functions.dates import Period

TODAY = date(2026, 3, 15)
REPORT_PERIOD = Period(date(2026, 1, 1), date(2026, 2, 28))
CURRENT_MONTH = Period(date(2026, 3, 1), date(2026, 3, 31))
SYNC_CUTOFF = date(2026, 1, 1)
SOURCE_PERIOD = Period(SYNC_CUTOFF, date(2026, 3, 31))
FORECAST_HISTORY = Period(date(2025, 9, 1), date(2026, 2, 28))
RISK_SCORED_FROM = date(2026, 2, 1)
