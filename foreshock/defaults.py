"""Default job parameters, used when the caller does not specify a date or company.

Job results never depend on the system clock, so every run is reproducible. The CLI passes in the current date.
"""

from datetime import date, datetime

PREVIOUS_RUN_DATE = date(2025, 6, 1)
INCREMENT_DATE = date(2025, 6, 7)
BACKFILL_START = date(2025, 6, 25)
SCORING_DATE = date(2025, 6, 30)
RUN_DATE = date(2025, 7, 1)
FRESHNESS_CHECK_TIME = datetime(2025, 7, 1, 1)
HEALTH_CHECK_DATE = date(2025, 7, 3)

SCHEDULE_START = date(2024, 7, 1)
SCHEDULE_END = date(2025, 8, 15)

BASELINE_END = date(2024, 1, 1)
HOLDOUT_START = date(2024, 4, 1)

RAW_TICKER_INPUT = " qzvora "
