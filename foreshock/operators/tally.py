"""Row counts for job reports, collected with an Observation during the write to avoid a separate pass."""

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation


class RowCounter:
    """Collect count metrics while a job runs. Build the job on the ``rows`` attribute, run it, then call ``counts``."""

    def __init__(self, rows: DataFrame, **aggregates: Column):
        self._source = rows
        self._observation = Observation()
        self._aggregates = [
            aggregate.alias(name) for name, aggregate in aggregates.items()
        ]
        self.rows = rows.observe(self._observation, *self._aggregates)

    def counts(self) -> dict[str, int]:
        try:
            counts = self._observation.get
        except Py4JJavaError:
            counts = {}
        # Spark discards the observation when a job's result is empty, which is when the report matters most,
        # so fall back to aggregating the source.
        counts = counts or self._source.agg(*self._aggregates).first().asDict()
        return {name: count or 0 for name, count in counts.items()}
