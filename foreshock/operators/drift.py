"""Two-sample Kolmogorov-Smirnov tests over many features at once.

A *samples* DataFrame has the feature columns and two flags, ``in_baseline`` and ``in_current``; a row may be in both.
Null, NaN and infinite values are excluded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foreshock.functions.lattice import exact_tail_probability
from foreshock.functions.numeric import finite, kolmogorov_tail
from foreshock.functions.sketches import SKETCH_POINTS, quantile_sketch
from foreshock.operators.ordering import running_totals
from foreshock.operators.temporal import partition_by_entity

SIGNIFICANCE = 0.05
MIN_SAMPLE_SIZE = 30


def stack_samples(
    baseline_df: DataFrame, current_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Union the baseline and current rows into one samples DataFrame, flagging the source of each row."""

    def add_sample_flags(df: DataFrame, is_baseline: bool) -> DataFrame:
        flags = {
            "in_baseline": F.lit(is_baseline),
            "in_current": F.lit(not is_baseline),
        }
        return df.select(*features).withColumns(flags)

    return add_sample_flags(baseline_df, True).unionByName(
        add_sample_flags(current_df, False)
    )


def _values(
    df: DataFrame, id_columns: Sequence[str], features: Sequence[str]
) -> DataFrame:
    unpivoted_df = df.unpivot(
        list(id_columns), list(features), "feature", "feature_value"
    )
    return unpivoted_df.where(finite(F.col("feature_value")).isNotNull())


def _cumulative_counts(samples: DataFrame, features: Sequence[str]) -> DataFrame:
    grouped = _values(samples, ["in_baseline", "in_current"], features).groupBy(
        "feature", "feature_value"
    )
    counts_df = grouped.agg(
        F.count_if("in_baseline").alias("baseline"),
        F.count_if("in_current").alias("current"),
    )
    return running_totals(
        counts_df, ["feature"], F.col("feature_value"), ["baseline", "current"]
    )


def _ecdf_distance(baseline: Column, current: Column) -> Column:
    return F.abs(
        F.try_divide(baseline, F.col("total_baseline"))
        - F.try_divide(current, F.col("total_current"))
    )


def _aggregate_ks_statistic(
    cumulative_df: DataFrame, by: Sequence[str], distance: Column
) -> DataFrame:
    return cumulative_df.groupBy(*by).agg(
        F.max("total_baseline").alias("n_baseline"),
        F.max("total_current").alias("n_current"),
        F.max(distance).alias("ks_stat"),
    )


def ecdf_pairs(samples: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each sample's cumulative count and empirical CDF (ECDF) for every feature and distinct value."""
    return _cumulative_counts(samples, features).select(
        "feature",
        "feature_value",
        F.col("running_baseline").alias("baseline_count"),
        F.col("running_current").alias("current_count"),
        F.try_divide("running_baseline", "total_baseline").alias("baseline_share"),
        F.try_divide("running_current", "total_current").alias("current_share"),
    )


def ks_statistics(samples: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return ``n_baseline``, ``n_current`` and the exact ``ks_stat`` for each feature with at least one value."""
    distance = _ecdf_distance(F.col("running_baseline"), F.col("running_current"))
    return _aggregate_ks_statistic(
        _cumulative_counts(samples, features), ["feature"], distance
    )


def ks_statistics_by_period(
    df: DataFrame, period: str, features: Sequence[str]
) -> DataFrame:
    """Compute KS statistics for each calendar ``period`` against the baseline (the rows whose period is null).

    The ECDF distance peaks at or just before one of the period's own values, so the baseline ECDF is evaluated only at
    those points instead of being replicated for every period.
    """
    counts_df = (
        _values(df, [period], features)
        .groupBy("feature", "feature_value", period)
        .count()
    )
    in_period = F.col(period).isNotNull()
    per_value_df = counts_df.groupBy("feature", "feature_value").agg(
        F.sum(F.when(in_period, 0).otherwise(F.col("count"))).alias("baseline"),
        F.collect_list(
            F.when(in_period, F.struct(period, F.col("count").alias("current")))
        ).alias("periods"),
    )
    value = F.col("feature_value")
    exploded_df = running_totals(per_value_df, ["feature"], value, ["baseline"]).select(
        "*", F.inline("periods")
    )
    cumulative_df = running_totals(
        exploded_df.drop("periods"), [period, "feature"], value, ["current"]
    )
    baseline = F.col("running_baseline")
    current = F.col("running_current")
    distance_before = _ecdf_distance(
        baseline - F.col("baseline"), current - F.col("current")
    )
    return _aggregate_ks_statistic(
        cumulative_df,
        [period, "feature"],
        F.greatest(_ecdf_distance(baseline, current), distance_before),
    )


def ks_statistics_by_entity(
    samples: DataFrame, by: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Compute ``ks_statistics`` per entity for every feature, including features for which the entity has no values.

    An entity has at most one row per day, which bounds its window size. Rows are shuffled once, before the unpivot.
    """
    unpivoted_df = partition_by_entity(samples, by).unpivot(
        [*by, "in_baseline", "in_current"], list(features), "feature", "value"
    )
    values_df = unpivoted_df.withColumn("value", finite(F.col("value")))
    running_window = Window.partitionBy(*by, "feature").orderBy("value")
    total_window = running_window.rangeBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    counts = {
        f"{prefix}_{side}": F.count(F.when(F.col(f"in_{side}"), F.col("value"))).over(
            window
        )
        for prefix, window in {"running": running_window, "total": total_window}.items()
        for side in ("baseline", "current")
    }
    distance = _ecdf_distance(F.col("running_baseline"), F.col("running_current"))
    return _aggregate_ks_statistic(
        values_df.withColumns(counts), [*by, "feature"], distance
    )


def sketched_ks_statistics(samples: DataFrame, features: Sequence[str]) -> DataFrame:
    """Approximate ``ks_statistics`` to within 0.003 in one pass, shuffling only quantile sketches."""
    sides = F.array_compact(
        F.array(F.when(F.col("in_baseline"), 1), F.when(F.col("in_current"), -1))
    )
    values_df = _values(
        samples.withColumn("side", F.explode(sides)), ["side"], features
    )
    sketches_df = values_df.groupBy("feature", "side").agg(
        F.count("*").alias("size"),
        quantile_sketch(F.col("feature_value")).alias("points"),
    )
    points_df = sketches_df.select(
        "feature", "side", "size", F.explode("points").alias("point")
    )
    rank_diff_df = points_df.withColumn(
        "lead", F.sum("side").over(Window.partitionBy("feature").orderBy("point"))
    )
    return rank_diff_df.groupBy("feature").agg(
        F.max(F.when(F.col("side") == 1, F.col("size")).otherwise(0)).alias(
            "n_baseline"
        ),
        F.max(F.when(F.col("side") == -1, F.col("size")).otherwise(0)).alias(
            "n_current"
        ),
        (F.max(F.abs("lead")) / SKETCH_POINTS).alias("ks_stat"),
    )


def has_min_sample_size() -> Column:
    """Return whether both samples are large enough for the statistic to be meaningful."""
    return F.least("n_baseline", "n_current") >= MIN_SAMPLE_SIZE


def with_drift_flag(
    statistics_df: DataFrame, significance: float = SIGNIFICANCE, exact: bool = False
) -> DataFrame:
    """Filter to the statistics that meet the minimum sample size and add ``p_value`` and the ``drifted`` flag.

    The asymptotic p-value is cheap but inaccurate for small samples. The ``exact`` p-value is valid at any size but
    takes one iteration per value, so it suits samples of up to about a million values.
    """
    n_baseline = F.col("n_baseline").cast("double")
    n_current = F.col("n_current")
    eligible_df = statistics_df.where(has_min_sample_size())
    if exact:
        scaled_stat = F.round(F.col("ks_stat") * n_baseline * n_current).cast("long")
        tested_df = eligible_df.withColumn(
            "p_value",
            exact_tail_probability(F.col("n_baseline"), n_current, scaled_stat),
        )
    else:
        scaled_df = eligible_df.withColumn(
            "p_value",
            F.col("ks_stat") ** 2 * n_baseline * n_current / (n_baseline + n_current),
        )
        tested_df = scaled_df.withColumn("p_value", kolmogorov_tail(F.col("p_value")))
    return tested_df.withColumn("drifted", F.col("p_value") < significance)
