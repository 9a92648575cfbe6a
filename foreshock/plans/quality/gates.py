"""Quality gates that validate feature matrices before training or scoring, and predictions before logging."""

import logging
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foreshock.functions.columns import any_of, explode_rows
from foreshock.functions.numeric import is_probability
from foreshock.functions.text import has_text
from foreshock.schemas import CRITICAL_FEATURES, FEATURES, MATRIX_SCHEMA, SCORES_SCHEMA
from foreshock.sources.guard import find_missing_columns
from foreshock.sources.landing import Landing
from foreshock.sources.predictions import PREDICTION_KEY, has_ticker
from foreshock.sources.prices import TICKER_DAY_KEY
from foreshock.workspace import materialize

log = logging.getLogger(__name__)

MAX_REPORTED_VIOLATIONS = 5

# These gates count violations and pass at 0; all other gates require a positive count.
_VIOLATION_COUNT_GATES = ("columns", "null_tickers", "blank_tickers")


class ValidationFailed(ValueError):
    """Raised when data violates a validation rule that the caller chose to enforce."""


def add_missing_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Add the schema's missing columns as nulls, so that the remaining columns can still be validated."""
    missing_columns = find_missing_columns(df, schema.names)
    return df.select(
        "*",
        *[
            F.lit(None).cast(schema[name].dataType).alias(name)
            for name in missing_columns
        ],
    )


def min_non_null_count(features: Iterable[str] = CRITICAL_FEATURES) -> Column:
    """Return an aggregate expression for the minimum count of non-null, non-NaN values across the features."""
    return F.least(
        *[F.count_if(F.col(name).isNotNull() & ~F.isnan(name)) for name in features]
    )


def evaluate_matrix_gates(
    matrix_df: DataFrame, require_positive: bool = True
) -> DataFrame:
    """Evaluate all gates in a single full scan and flag the first failing gate as ``blocking``.

    Scoring input has no labels yet; pass ``require_positive=False`` to skip the positive-label gate.
    """
    metrics = {
        "columns": F.lit(
            len(find_missing_columns(matrix_df, TICKER_DAY_KEY + FEATURES))
        ).cast("long"),
        "not_empty": F.count("*"),
        "null_tickers": F.count_if(F.isnull("ticker")),
        "critical_columns": min_non_null_count(),
        "blank_tickers": F.count_if(~has_text(F.col("ticker"))),
    }
    if require_positive:
        metrics["positive_labels"] = F.count_if(F.col("label") == 1)
    results: list[dict] = []
    for gate_no, gate in enumerate(metrics, 1):
        passed = F.col(gate) == 0 if gate in _VIOLATION_COUNT_GATES else F.col(gate) > 0
        blocking = ~passed & ~any_of(~result["passed"] for result in results)
        results.append(
            {
                "gate_no": gate_no,
                "gate": gate,
                "measured": F.col(gate),
                "passed": passed,
                "blocking": blocking,
            }
        )
    metrics_df = add_missing_columns(matrix_df, MATRIX_SCHEMA).agg(
        *[metric.alias(gate) for gate, metric in metrics.items()]
    )
    return metrics_df.select(explode_rows(*results))


def validate_matrix(matrix_df: DataFrame, require_positive: bool = True) -> None:
    """Raise ``ValidationFailed`` for the first gate that the matrix fails."""
    if (
        failure := evaluate_matrix_gates(matrix_df, require_positive)
        .where("blocking")
        .first()
    ):
        detail = (
            ", ".join(find_missing_columns(matrix_df, TICKER_DAY_KEY + FEATURES))
            or f"measured {failure.measured}"
        )
        raise ValidationFailed(
            f"The feature matrix fails gate {failure.gate_no}, {failure.gate}: {detail}"
        )


def offending_predictions(predictions_df: DataFrame) -> DataFrame:
    """Return the invalid predictions, with ``blank_ticker`` and ``bad_score`` flag columns added."""
    flagged_df = predictions_df.withColumns(
        {"blank_ticker": ~has_ticker(), "bad_score": ~is_probability(F.col("score"))}
    )
    return flagged_df.where(F.col("blank_ticker") | F.col("bad_score"))


def _require_prediction_columns(predictions_df: DataFrame) -> None:
    if missing_columns := find_missing_columns(predictions_df, SCORES_SCHEMA.names):
        raise ValidationFailed(f"The predictions lack {', '.join(missing_columns)}")


def validate_predictions(predictions_df: DataFrame) -> None:
    """Raise ``ValidationFailed`` on missing columns, empty input or invalid rows (reporting count and first five)."""
    _require_prediction_columns(predictions_df)
    is_invalid = ~has_ticker() | ~is_probability(F.col("score"))
    row_count, invalid_count = predictions_df.agg(
        F.count("*"), F.count_if(is_invalid)
    ).first()
    if not row_count:
        raise ValidationFailed("There are no predictions")
    if invalid_count:
        report_columns = [
            name
            for name in ("prediction_id", *PREDICTION_KEY, "score")
            if name in predictions_df.columns
        ]
        examples = (
            predictions_df.where(is_invalid)
            .select(*report_columns)
            .orderBy(*report_columns)
            .head(MAX_REPORTED_VIOLATIONS)
        )
        raise ValidationFailed(
            f"{invalid_count} invalid predictions, beginning with {[row.asDict() for row in examples]}"
        )


def matrix_validation_gates(
    spark: SparkSession,
    input_dir: str,
    strict: bool = False,
    require_positive: bool = True,
) -> DataFrame:
    """Evaluate the six gates on the landed training matrix. With ``strict``, raise on the first failure."""
    matrix_df = Landing(spark, input_dir).as_written("feature_archive")
    if strict:
        validate_matrix(matrix_df, require_positive)
    return evaluate_matrix_gates(matrix_df, require_positive)


def prediction_validation(
    spark: SparkSession, input_dir: str, strict: bool = False
) -> DataFrame:
    """Return logged predictions with a blank ticker or an invalid score. With ``strict``, raise if there are any."""
    predictions_df = Landing(spark, input_dir).as_written("prediction_log")
    _require_prediction_columns(predictions_df)
    if strict:
        validate_predictions(predictions_df)
    elif predictions_df.isEmpty():
        log.warning("The prediction log has no rows")
    report_columns = ("prediction_id", *PREDICTION_KEY, "blank_ticker", "bad_score")
    invalid_df = materialize(
        offending_predictions(predictions_df).select(*report_columns)
    )
    ids_df = invalid_df.select("prediction_id")
    max_summary_id = (
        ids_df.orderBy("prediction_id")
        .limit(MAX_REPORTED_VIOLATIONS)
        .agg(F.max("prediction_id"))
        .scalar()
    )
    return invalid_df.select(
        *report_columns,
        (F.col("prediction_id") <= max_summary_id).alias("in_summary"),
        ids_df.agg(F.count("*")).scalar().alias("total_offenders"),
    )
