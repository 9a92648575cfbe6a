"""Monitor the score distribution. Near-constant scores across companies indicate a broken model."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foreshock.functions.numeric import is_probability
from foreshock.functions.sketches import RANK_ACCURACY
from foreshock.sources.landing import Landing

COLLAPSED_SPREAD_THRESHOLD = 0.01
NARROW_SPREAD_THRESHOLD = 0.05

# 2 ** 14 HyperLogLog registers give a standard error under one percent.
_DISTINCT_SKETCH_BITS = 14


def model_version_or_unknown() -> Column:
    """Return the model version column for grouping, with nulls replaced by 'unknown'."""
    return F.coalesce("model_version", F.lit("unknown")).alias("model_version")


def score_spread(predictions: DataFrame, *group_cols: Column | str) -> DataFrame:
    """For each group, count out-of-range scores, summarize the valid ones and check their standard deviation."""
    in_range = is_probability(F.col("score"))
    valid_score = F.when(in_range, F.col("score"))
    stddev = F.round(F.stddev_pop(valid_score), 9)
    status = (
        F.when(F.count(valid_score) < 2, "SKIP")
        .when(stddev < COLLAPSED_SPREAD_THRESHOLD, "FAIL")
        .when(stddev < NARROW_SPREAD_THRESHOLD, "WARN")
        .otherwise("PASS")
    )
    return predictions.groupBy(*group_cols).agg(
        F.count("*").alias("predictions"),
        F.count_if(~in_range).alias("out_of_range"),
        F.min(valid_score).alias("min_score"),
        F.max(valid_score).alias("max_score"),
        F.avg(valid_score).alias("mean_score"),
        F.stddev_pop(valid_score).alias("std_score"),
        status.alias("spread_status"),
    )


def score_spread_daily(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize the raw logged scores per day and model version, flagging runs with near-constant scores."""
    return score_spread(
        Landing(spark, input_dir).table("prediction_log"),
        "prediction_date",
        model_version_or_unknown(),
    )


def score_summary_approx(spark: SparkSession, input_dir: str) -> DataFrame:
    """Approximate distinct tickers and score percentiles per month. Sketches limit the shuffle to a few KB per task."""
    predictions = (
        Landing(spark, input_dir)
        .table("prediction_log")
        .where(is_probability(F.col("score")))
    )
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    percentiles = F.percentile_approx("score", list(quantiles.values()), RANK_ACCURACY)
    # Hash the tickers first because the HLL sketch ignores empty strings.
    ticker_count = F.hll_sketch_estimate(
        F.hll_sketch_agg(F.xxhash64("ticker"), _DISTINCT_SKETCH_BITS)
    )
    return predictions.groupBy(
        F.trunc("prediction_date", "month").alias("month_start")
    ).agg(
        F.count("*").alias("predictions"),
        ticker_count.alias("tickers"),
        *[percentiles[index].alias(name) for index, name in enumerate(quantiles)],
    )
