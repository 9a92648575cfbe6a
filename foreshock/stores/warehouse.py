"""Layout of the tables and stores that the jobs write under one output directory."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from foreshock import schemas
from foreshock.schemas import DATE, STRING, schema_of
from foreshock.stores.feature_store import FeatureStore
from foreshock.stores.files import Journal, Location
from foreshock.stores.model_store import ModelStore
from foreshock.stores.progress import ProgressTracker, StageLog
from foreshock.stores.run_log import RunLog
from foreshock.stores.table import Table
from foreshock.stores.upserts import read_current_rows
from foreshock.workspace import new_scratch_path

# Stored market rows also record the change type and date of the last incremental load that touched them.
STORED_MARKET_SCHEMA = StructType(
    [*schemas.MARKET_SCHEMA, *schema_of(change=STRING, changed_on=DATE)]
)


def age_in_days(written_at: datetime | None, now: datetime) -> int | None:
    """Return the number of whole days since ``written_at``, or None if it is None."""
    return written_at and max((now - written_at).days, 0)


class Warehouse:
    """The tables and stores under ``folder``, which defaults to a new directory in the shared scratch space."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = Location(
            spark, str(folder or new_scratch_path(spark, "warehouse"))
        )

        self.market = self.table(
            "market", STORED_MARKET_SCHEMA, "trade_date", ["ticker", "trade_date"]
        )
        self.fundamentals = self.table("fundamentals", schemas.FUNDAMENTALS_SCHEMA)
        self.sentiment = self.table(
            "sentiment", schemas.SENTIMENT_SCHEMA, "run_date", ["ticker", "run_date"]
        )
        self.macro = self.table("macro", schemas.MACRO_SCHEMA)
        self.notices = self.table("notices", schemas.NOTICES_SCHEMA)
        self.labels = self.table("labels", schemas.LABELS_SCHEMA)
        self.matrix = self.table(
            "matrix", schemas.MATRIX_SCHEMA, sorted_by=["ticker", "trade_date"]
        )
        self.predictions = self.table(
            "predictions", schemas.PREDICTIONS_SCHEMA, "prediction_date"
        )

        self.features = FeatureStore(self.folder / "feature_store")
        self.models = ModelStore(self.folder / "models")
        self.run_log = RunLog(self.folder / "run_log")
        self.fits = self.folder / "progress" / "fits"

    def table(
        self,
        name: str,
        schema: StructType,
        dated_by: str | None = None,
        sorted_by: Sequence[str] = (),
    ) -> Table:
        return Table(self.folder / name, schema, dated_by, sorted_by)

    def read(self, name: str) -> DataFrame:
        """Read any table by name, such as 'market' or 'dashboard/alerts'."""
        return read_current_rows(Table.stored_at(self.folder / name))

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite table ``name`` with ``df`` and return the stored rows."""
        table = self.table(name, df.schema.toNullable())
        table.replace(df)
        return table.read()

    def write_times(self) -> dict[str, datetime | None]:
        """Return the last write time of each table that a daily run loads or builds (None if never written)."""
        tables = (
            self.market,
            self.fundamentals,
            self.sentiment,
            self.macro,
            self.notices,
            self.matrix,
        )
        return {table.folder.name: table.written_at() for table in tables}

    def newest_run(self) -> date | None:
        """Return the latest run date that has started loading these tables, or None if no readable record exists."""
        try:
            return date.fromisoformat(Journal(self.folder / "runs").read()["run_date"])
        except (KeyError, ValueError):
            return None

    def begin_run(self, run_date: date) -> None:
        if self.newest_run() != run_date:
            Journal(self.folder / "runs").write({"run_date": run_date.isoformat()})

    def progress(self, job_name: str) -> ProgressTracker:
        return ProgressTracker(self.folder / "progress" / job_name)

    def stage_log(self, job_name: str) -> StageLog:
        return StageLog(Journal(self.folder / "progress" / job_name))
