"""Health checks for a deployment's stored artifacts: registry, snapshots, model files, prediction log and table ages."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foreshock.plans.features.registry import read_registry
from foreshock.plans.health.verdicts import FAIL, PASS, WARN, Verdict
from foreshock.schemas import FEATURES, INT, LONG, STRING, schema_of
from foreshock.stores.warehouse import Warehouse, age_in_days
from foreshock.workspace import create_literal_df

MAX_TABLE_AGE_DAYS = 2

_CHECK_SCHEMA = schema_of(
    check_name=STRING, amount=LONG, detail=STRING, status=STRING, points=INT
)

CheckResult = tuple[int | None, str, Verdict]


def feature_registry(warehouse: Warehouse) -> CheckResult:
    try:
        registry = read_registry(warehouse.features)
    except ValueError:
        return None, "the registry is unreadable", FAIL
    if not registry:
        return 0, "there is no registry", FAIL
    if missing := [feature for feature in FEATURES if feature not in registry]:
        return len(FEATURES) - len(missing), f"undocumented: {', '.join(missing)}", WARN
    return len(FEATURES), "every feature is documented", PASS


def snapshots(warehouse: Warehouse) -> CheckResult:
    if versions := warehouse.features.versions():
        return len(versions), f"the newest is {versions[-1].id}", PASS
    return 0, "nothing has been published yet", Verdict("WARN", 2)


def model_files(warehouse: Warehouse) -> CheckResult:
    try:
        version = warehouse.models.newest_version()
    except ValueError:
        return None, "the index of the models is unreadable", FAIL
    if version is None:
        return 0, "no model is registered", FAIL
    model_dir = warehouse.models.location(version)
    if not all((model_dir / subdir).exists() for subdir in ("metadata", "data")):
        return version, f"the files of version {version} are missing", FAIL
    return version, f"version {version} takes {model_dir.size_bytes() // 1024} KB", PASS


def prediction_log(warehouse: Warehouse) -> CheckResult:
    if not warehouse.predictions.is_readable():
        return None, "the log is missing or unreadable", FAIL
    row_count, ticker_count = (
        warehouse.predictions.read()
        .agg(F.count("*"), F.count_distinct("ticker"))
        .first()
    )
    return row_count, f"predictions for {ticker_count} tickers", PASS


def check_table_ages(
    write_times: dict[str, datetime | None], now: datetime
) -> CheckResult:
    max_age = max(
        (
            age_in_days(written_at, now)
            for written_at in write_times.values()
            if written_at
        ),
        default=None,
    )
    if missing := [
        name for name, written_at in write_times.items() if written_at is None
    ]:
        return max_age, f"never written: {', '.join(missing)}", WARN
    return (
        max_age,
        f"the oldest table was written {max_age} days ago",
        PASS if max_age <= MAX_TABLE_AGE_DAYS else WARN,
    )


def run_artifact_checks(warehouse: Warehouse, now: datetime | None = None) -> DataFrame:
    """Run the five artifact checks. Each row has a measured ``amount`` and a ``detail`` for the on-call engineer."""
    results = {
        "feature_registry": feature_registry(warehouse),
        "versioned_snapshots": snapshots(warehouse),
        "model_files": model_files(warehouse),
        "prediction_log": prediction_log(warehouse),
        "file_ages": check_table_ages(
            warehouse.write_times(), now or datetime.now(UTC)
        ),
    }
    rows = [
        (name, amount, detail, *verdict)
        for name, (amount, detail, verdict) in results.items()
    ]
    return create_literal_df(warehouse.spark, rows, _CHECK_SCHEMA)
