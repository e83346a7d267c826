"""Default reporting dates for the ``*_query`` functions."""

from datetime import date

# The first day after the 2024 year-end close, used as the reference date for recency.
REPORT_DATE = date(2025, 1, 1)

# Inclusive start and end dates of the quarter before REPORT_DATE.
LAST_QUARTER = (date(2024, 10, 1), date(2024, 12, 31))

# One year before REPORT_DATE, for year-over-year comparisons.
PREVIOUS_REPORT_DATE = date(2024, 1, 1)

# The first day after the month covered by the incremental load.
REPORT_DATE_AFTER_LOAD = date(2025, 2, 1)

# Models are trained on data before this date and evaluated on the quarter that starts on it.
HOLDOUT_START = date(2024, 10, 1)
HOLDOUT_DAYS = 92
