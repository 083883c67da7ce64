"""Default dates for running against an extract. Reports on a warehouse default to the current date instead."""

from datetime import date, datetime

from tillhouse.functions.clock import (
    FALLBACK_TIME,
    PRIMARY_TIME,
    days_between,
    scheduled_run_time,
)

# Date of the extract's last load.
EXTRACT_DAY = date(2026, 3, 1)

# Date range of the files delivered after the extract's last load, and their scheduled run times.
FIRST_DAY = date(2026, 3, 2)
LAST_DAY = date(2026, 3, 6)
PRIMARY_RUNS = tuple(
    scheduled_run_time(day, PRIMARY_TIME) for day in days_between(FIRST_DAY, LAST_DAY)
)
FACT_RUNS = (PRIMARY_RUNS[0], PRIMARY_RUNS[-1])
SNAPSHOT_RUNS = PRIMARY_RUNS[2:]
FALLBACK_RUN = scheduled_run_time(date(2026, 3, 3), FALLBACK_TIME)

# Loads at or after this timestamp are treated as the incoming batch.
BATCH_START = datetime(2026, 2, 27)

# Loads before this timestamp are the backlog that a feed reset discards.
FEED_RESET = datetime(2026, 2, 1)

# Folder date of the faulty delivery to withdraw, and the cutoff from which dimensions are treated as changed.
FAULTY_DELIVERY_DATE = date(2026, 1, 14)
DIMENSION_CHANGE = datetime(2026, 1, 1)
