"""Default reporting period for the jobs."""

from datetime import date, datetime

# Hard-coded rather than derived from the data, as some stored order dates are off by decades.
FIRST_DAY = date(2022, 1, 1)
LAST_DAY = date(2024, 6, 30)

# The time by which all of the period's uploads had arrived; the export timestamp and as-of date.
EXPORT_TIMESTAMP = datetime(2024, 8, 1, 6, 5, 9)
