"""The default reporting period, used when the caller passes no dates.

Jobs never read the system clock, so reruns are reproducible. Scheduled runs pass their own dates.
"""

from datetime import UTC, date, datetime

# The first day after the period. Balances are aged and accounts are scored as of this day.
REPORTING_DATE = date(2025, 4, 1)
PERIOD_END = datetime(2025, 4, 1, tzinfo=UTC)

# The previous monthly close. Data extracted by then is the baseline for audits and restatements.
PREVIOUS_CLOSE = datetime(2025, 3, 1, tzinfo=UTC)

# The start of the year and of the quarter before it.
YEAR_START = datetime(2025, 1, 1, tzinfo=UTC)
PREVIOUS_QUARTER_START = datetime(2024, 10, 1, tzinfo=UTC)

# Riders who were last active before this day are past the retention limit.
RETAINED_FROM = date(2024, 4, 1)

# The extraction timestamps that split the history into incremental loads.
LOAD_BOUNDARIES = (PREVIOUS_CLOSE, datetime(2025, 3, 25, tzinfo=UTC))

# The quarter that a backfill restates. Both bounds are inclusive.
RESTATED_FROM = date(2024, 10, 1)
RESTATED_TO = date(2024, 12, 31)

# Models are trained on data before this time and evaluated on data after it.
TRAINING_CUTOFF = datetime(2025, 1, 1, tzinfo=UTC)

# The first day of the demand forecast, four weeks before the period ends.
FORECAST_ORIGIN = date(2025, 3, 4)

# The scheduled time of the warehouse run.
RUN_TIME = datetime(2025, 4, 11, 1, tzinfo=UTC)
