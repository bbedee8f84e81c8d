"""Default business dates for jobs.

Jobs never filter rows by the system clock, so their results are reproducible.
"""

from datetime import date

# Business date of the run. Rows dated later are ignored.
RUN_DATE = date(2024, 10, 23)

# Initial load date for jobs that then refresh their tables at RUN_DATE.
FIRST_RUN_DATE = date(2024, 10, 2)

# Run date for the catch-up load of pending CSV deliveries.
CATCH_UP_DATE = date(2024, 11, 6)

# Earliest date covered by consistency and plausibility tests.
FIRST_TESTED_DATE = date(2024, 1, 1)

# Date range reprocessed by a backfill.
BACKFILL_FIRST_DAY = date(2024, 8, 26)
BACKFILL_LAST_DAY = date(2024, 9, 25)

# Dates of the month-end rollover runs that precede the run at RUN_DATE.
ROLLOVER_DATES = (date(2024, 9, 30), date(2024, 10, 1), date(2024, 10, 2))
