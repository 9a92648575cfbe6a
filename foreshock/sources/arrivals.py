"""Incremental reads of landed feeds.

Parquet statistics can prune on IDs but not on wall-clock timestamps, so offsets are tracked by ID. IDs normally
increase monotonically. This is verified with the row count from the footers; if the check fails, the job falls back
to a full scan.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foreshock.schemas import ARRIVAL_TIME_COLUMNS, LANDING_SCHEMAS
from foreshock.sources.landing import Landing

_MIN_ID = -(2**63)


class FeedOffset(NamedTuple):
    """A job's offset in a feed: the row count, the highest ID seen and the ID up to which all rows are finalised."""

    rows: int
    last_id: int
    settled_id: int


class FeedDelta:
    """Changes to the feed ``name``, or its readable ``rows``, since the ``FeedOffset`` saved with a job's last result.

    ``in_order`` is true if the only change is new rows with higher IDs, and ``first_new_day`` is their earliest arrival
    date. ``has_stragglers`` is true if rows with lower IDs arrived out of order, or if there is no stored offset.
    """

    def __init__(
        self,
        landing: Landing,
        name: str,
        stored_offset: list[int] | None,
        rows: DataFrame | None = None,
    ):
        self.rows = landing.whole_table(name) if rows is None else rows
        self.id = LANDING_SCHEMAS[name].names[0]
        self._day = (
            F.col(ARRIVAL_TIME_COLUMNS[name])
            if name in ARRIVAL_TIME_COLUMNS
            else F.lit(None)
        ).cast("date")
        self._before = FeedOffset(*stored_offset or (0, _MIN_ID, _MIN_ID))
        self.is_new = (
            F.col(self.id) > self._before.last_id if stored_offset else F.lit(True)
        )
        summary_df = self.rows.where(self.is_new).agg(
            F.count("*"), F.max(self.id), F.min(self._day)
        )
        self.added, last_id, self.first_new_day = summary_df.first()
        self._last_id = self._before.last_id if last_id is None else last_id
        self._count = self.rows.count() if stored_offset else self.added
        self.in_order = (
            bool(stored_offset) and self._count == self._before.rows + self.added
        )
        self.has_stragglers = (
            not stored_offset or self._count > self._before.rows + self.added
        )

    @property
    def is_unsettled(self) -> Column:
        """A predicate matching at least the new rows and those not finalised at the previous offset."""
        return (
            F.col(self.id) > self._before.settled_id if self.in_order else F.lit(True)
        )

    def mark(self, reprocess_from: date | None = None) -> FeedOffset:
        """Return the new offset to store. Rows that arrived on or after ``reprocess_from`` will be read again."""
        min_pending_id = None
        if reprocess_from:
            (min_pending_id,) = (
                self.rows.where(self.is_unsettled & (self._day >= reprocess_from))
                .agg(F.min(self.id))
                .first()
            )
        return FeedOffset(
            self._count,
            self._last_id,
            self._last_id if min_pending_id is None else min_pending_id - 1,
        )
