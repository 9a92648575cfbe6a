"""Append-only log of metrics and parameters from training and monitoring runs."""

import uuid
from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from foreshock.schemas import RUN_METRICS_SCHEMA, STRING
from foreshock.stores.files import Location
from foreshock.stores.table import Table
from foreshock.workspace import create_literal_df

EVALUATION_RUN = "prediction_vs_actual"
DRIFT_RUN = "ks_drift_check"

RUN_LOG_SCHEMA = StructType(
    [*RUN_METRICS_SCHEMA, StructField("parameter_value", STRING)]
)


class RunLog:
    """Store one row per logged value, extending the ``run_metrics`` landing schema so reports can read both tables."""

    def __init__(self, folder: Location):
        self.table = Table(folder, RUN_LOG_SCHEMA)

    def read(self) -> DataFrame:
        return self.table.read()

    def by_run(self, schema: StructType) -> DataFrame:
        """Pivot the parameters and metrics in ``schema`` to one row per ``run_key``, with null for unlogged values."""
        agg_exprs = []
        for field in schema:
            value = F.coalesce(
                *[
                    F.col(col_name).try_cast(field.dataType)
                    for col_name in ("metric_value", "parameter_value")
                ]
            )
            matching_metric_id = F.when(
                F.col("metric_name") == field.name, F.col("metric_id")
            )
            agg_exprs.append(F.max_by(value, matching_metric_id).alias(field.name))
        return self.read().groupBy("run_key").agg(*agg_exprs)

    def append(
        self,
        run_name: str,
        metrics: Mapping[str, float],
        parameters: Mapping[str, object] | None = None,
        registered_version: int | None = None,
        run_key: str | None = None,
    ) -> None:
        run_metadata = (
            run_key or uuid.uuid4().hex,
            run_name,
            datetime.now(UTC).replace(tzinfo=None),
            False,
            registered_version,
        )
        values = [(name, float(value), None) for name, value in metrics.items()]
        values += [
            (name, None, str(value)) for name, value in (parameters or {}).items()
        ]
        last_metric_id = self.table.notes().get("logged", 0)
        rows = [
            (metric_id, *run_metadata, *value)
            for metric_id, value in enumerate(values, last_metric_id + 1)
        ]
        df = create_literal_df(self.table.folder.spark, rows, RUN_LOG_SCHEMA).coalesce(
            1
        )
        self.table.append(df, notes={"logged": last_metric_id + len(rows)})
