"""Default catalogue coverage, which individual jobs can override."""

from datetime import date

FIRST_YEAR = 2020
LAST_YEAR = 2025
MIN_MAGNITUDE = 2.5

# Scheduled reports anchor their five-year lookback to the day after the catalogue ends,
# so that reruns are reproducible.
REPORT_DATE = date(LAST_YEAR + 1, 1, 1)
