"""Dashboard serving tables. Every panel uses current predictions: the latest valid record per ticker and date."""

import logging
from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foreshock import defaults
from foreshock.operators.ordering import add_row_numbers
from foreshock.plans.monitoring.evaluation import LIVE_MEASURES
from foreshock.schemas import (
    DATE,
    DOUBLE,
    INT,
    LANDING_SCHEMAS,
    LONG,
    PREDICTIONS_SCHEMA,
    SCORES_SCHEMA,
    STRING,
    TIME,
    schema_of,
)
from foreshock.sources.guard import conform_to_schema
from foreshock.sources.landing import Landing
from foreshock.sources.predictions import (
    deduplicate_predictions,
    is_alert,
    latest_prediction_date,
    filter_valid_predictions,
)
from foreshock.stores.run_log import EVALUATION_RUN
from foreshock.stores.warehouse import Warehouse, age_in_days
from foreshock.workspace import (
    run_concurrently,
    create_empty_df,
    materialize,
    create_literal_df,
    union_all,
)

log = logging.getLogger(__name__)

MAX_RECENT_ROWS = 2000
TOP_COMPANIES = 20
HISTOGRAM_BINS = 50
HISTORY_RUNS = 90
FILTER_STEP_PCT = 5
MIN_SCORE_PCTS = (0, 50, 90)

PANEL_LINES_SCHEMA = schema_of(
    min_score_pct=INT,
    panel=STRING,
    position=LONG,
    item=STRING,
    prediction_date=DATE,
    value=DOUBLE,
)
FRESHNESS_SCHEMA = schema_of(
    position=LONG, table_name=STRING, written_at=STRING, age_days=INT, refreshed_at=TIME
)

_BITMAP_BITS = 2**15


def _first(df: DataFrame, count: int, *order_by: Column) -> DataFrame:
    """Return the top ``count`` rows with their ``position``. A per-partition top-N keeps the window's input small."""
    return (
        df.orderBy(*order_by)
        .limit(count)
        .select(F.row_number().over(Window.orderBy(*order_by)).alias("position"), "*")
    )


def newest(logged: DataFrame, count: int = MAX_RECENT_ROWS) -> DataFrame:
    """Return the first ``count`` predictions, ordered by date descending and then by ticker.

    A bitmap of ticker hashes gives a lower bound on each date's distinct tickers, so older dates can be safely pruned
    before deduplication.
    """
    min_ticker_count = F.bitmap_count(
        F.bitmap_construct_agg(F.pmod(F.xxhash64("ticker"), F.lit(_BITMAP_BITS)))
    )
    daily_counts = sorted(
        filter_valid_predictions(logged)
        .groupBy("prediction_date")
        .agg(min_ticker_count)
        .collect(),
        reverse=True,
    )
    running_totals = accumulate(ticker_count for _, ticker_count in daily_counts)
    cutoff_date = next(
        (
            day
            for (day, _), total in zip(daily_counts, running_totals, strict=True)
            if total >= count
        ),
        None,
    )
    recent_df = (
        logged.where(F.col("prediction_date") >= cutoff_date) if cutoff_date else logged
    )
    return _first(
        deduplicate_predictions(recent_df).select(*SCORES_SCHEMA.names),
        count,
        F.desc("prediction_date"),
        F.asc("ticker"),
    )


def alert_list(predictions: DataFrame) -> DataFrame:
    """Return all alerts with display column names, ranked by descending score."""
    alerts_df = predictions.where(is_alert()).select(
        "ticker",
        F.col("prediction_date").alias("predicted_on"),
        "target_date",
        F.col("score").alias("distress_score"),
        F.col("model_version").alias("model"),
    )
    return add_row_numbers(
        alerts_df, F.desc("distress_score"), F.desc("predicted_on"), "ticker"
    )


def histogram(predictions: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Count predictions and alerts per score bin, including empty bins. A score of 1 falls in the last bin."""
    score_bin = (
        F.least(F.floor(F.col("score") * bins) + 1, F.lit(bins))
        .cast("int")
        .alias("bin")
    )
    by_bin = predictions.groupBy(score_bin)
    counts_df = by_bin.agg(
        F.count("*").alias("predictions"), F.count_if(is_alert()).alias("alerts")
    )
    bin_number = F.col("id")
    edges_df = predictions.sparkSession.range(1, bins + 1, numPartitions=1).select(
        bin_number.cast("int").alias("bin"),
        ((bin_number - 1) / bins).alias("lower_edge"),
        (bin_number / bins).alias("upper_edge"),
    )
    return edges_df.join(counts_df, "bin", "left").fillna(0, ["predictions", "alerts"])


def riskiest(
    logged: DataFrame, companies: DataFrame, count: int = TOP_COMPANIES
) -> DataFrame:
    """Return the top ``count`` scores of the latest run, joined with company names."""
    latest_run_df = deduplicate_predictions(
        logged.where(F.col("prediction_date") == latest_prediction_date(logged))
    )
    enriched_df = latest_run_df.join(companies, "ticker", "left").select(
        "ticker", "company_name", "prediction_date", "score"
    )
    return _first(enriched_df, count, F.desc("score"), F.asc("ticker")).withColumn(
        "alert", is_alert()
    )


def trend(logged: DataFrame, ticker: str) -> DataFrame:
    """Return one company's score history. ``ticker`` is trimmed and uppercased before matching."""
    ticker_df = deduplicate_predictions(
        logged.where(F.col("ticker") == ticker.strip().upper())
    )
    position = F.row_number().over(
        Window.partitionBy("ticker").orderBy("prediction_date")
    )
    return ticker_df.select(
        position.alias("position"),
        "ticker",
        "prediction_date",
        "score",
        is_alert().alias("alert"),
    )


def freshness(warehouse: Warehouse, now: datetime) -> DataFrame:
    """Return each table's last write time, formatted in UTC for display, and its age in whole days."""
    rows = []
    for position, (name, written_at) in enumerate(warehouse.write_times().items(), 1):
        display_time = (
            f"{written_at:%Y-%m-%d %H:%M} UTC" if written_at else "not yet generated"
        )
        rows.append(
            (
                position,
                name,
                display_time,
                age_in_days(written_at, now),
                now.replace(tzinfo=None),
            )
        )
    return create_literal_df(warehouse.spark, rows, FRESHNESS_SCHEMA)


def headline_figures(predictions: DataFrame) -> DataFrame:
    """Compute the dashboard's four headline KPIs for each minimum-score threshold.

    Predictions are pre-aggregated by the highest threshold they meet, so only the aggregates are exploded to the
    lower thresholds.
    """
    thresholds = range(0, 101, FILTER_STEP_PCT)
    highest_threshold = F.coalesce(
        *[F.when(F.col("score") >= pct / 100, pct) for pct in reversed(thresholds)]
    )
    binned_df = predictions.withColumn("level", highest_threshold)

    def explode_thresholds(counts_df: DataFrame) -> DataFrame:
        return counts_df.withColumn(
            "min_score_pct",
            F.explode(F.sequence(F.lit(0), "level", F.lit(FILTER_STEP_PCT))),
        )

    max_level_counts_df = (
        binned_df.groupBy("ticker")
        .agg(F.max("level").alias("level"))
        .groupBy("level")
        .count()
    )
    company_counts_df = (
        explode_thresholds(max_level_counts_df)
        .groupBy("min_score_pct")
        .agg(F.sum("count").alias("companies_tracked"))
    )

    daily_totals_df = binned_df.groupBy("level", "prediction_date").agg(
        F.count("*").alias("count"),
        F.count_if(is_alert()).alias("alerts"),
        F.sum("score").alias("score_sum"),
    )
    daily_kpis = F.struct(
        F.col("prediction_date").alias("latest_date"),
        F.sum("alerts").alias("high_risk_latest"),
        (F.sum("score_sum") / F.sum("count")).alias("avg_score_latest"),
    )
    daily_kpis_df = (
        explode_thresholds(daily_totals_df)
        .groupBy("min_score_pct", "prediction_date")
        .agg(daily_kpis.alias("day"))
    )
    latest_df = (
        daily_kpis_df.groupBy("min_score_pct")
        .agg(F.max("day").alias("day"))
        .select("min_score_pct", "day.*")
    )

    thresholds_df = create_literal_df(
        predictions.sparkSession,
        [(pct,) for pct in thresholds],
        schema_of(min_score_pct=INT),
    )
    kpis_df = thresholds_df.join(company_counts_df, "min_score_pct", "left").join(
        latest_df, "min_score_pct", "left"
    )
    return kpis_df.fillna(0, ["companies_tracked", "high_risk_latest"])


def get_evaluation_history(
    run_metrics: DataFrame, max_runs: int = HISTORY_RUNS, include_demo: bool = False
) -> DataFrame:
    """Return the latest evaluation runs in a run log. Demo runs are dropped, or included and flagged with ``is_demo``."""
    latest_metrics = [
        F.max_by(
            "metric_value", F.when(F.col("metric_name") == name, F.col("metric_id"))
        ).alias(name)
        for name in LIVE_MEASURES
    ]
    is_demo = F.bool_or(F.col("is_demo").eqNullSafe(True)).alias("is_demo")
    by_run = run_metrics.where(F.col("run_name") == EVALUATION_RUN).groupBy("run_key")
    runs_df = by_run.agg(
        F.min("started_at").alias("started_at"), *latest_metrics, is_demo
    )
    latest_df = runs_df.orderBy(F.desc("started_at"), "run_key").limit(max_runs)
    return (
        latest_df
        if include_demo
        else latest_df.where(~F.col("is_demo")).drop("is_demo")
    )


def _read_prediction_log(
    spark: SparkSession, input_dir: str, min_score: float = 0.0
) -> DataFrame:
    """Read the landed prediction log. Any score filter runs after deduplication so superseded scores cannot reappear."""
    log_df = Landing(spark, input_dir).table("prediction_log")
    return (
        deduplicate_predictions(log_df).where(F.col("score") >= min_score)
        if min_score > 0
        else log_df
    )


def get_latest_predictions(
    spark: SparkSession, input_dir: str, count: int = MAX_RECENT_ROWS
) -> DataFrame:
    """Return the latest predictions, ordered by date descending and then by ticker."""
    return newest(_read_prediction_log(spark, input_dir), count)


def risk_alerts(
    spark: SparkSession, input_dir: str, min_score: float = 0.0
) -> DataFrame:
    """Return all predictions at or above the distress threshold, ranked by descending score."""
    return alert_list(
        deduplicate_predictions(_read_prediction_log(spark, input_dir, min_score))
    )


def top_risk_companies(
    spark: SparkSession,
    input_dir: str,
    count: int = TOP_COMPANIES,
    min_score: float = 0.0,
) -> DataFrame:
    """Return the companies with the highest scores in the latest run."""
    return riskiest(
        _read_prediction_log(spark, input_dir, min_score),
        Landing(spark, input_dir).table("companies"),
        count,
    )


def score_histogram(
    spark: SparkSession, input_dir: str, min_score: float = 0.0
) -> DataFrame:
    """Count predictions and alerts in equal-width score bins."""
    return histogram(
        deduplicate_predictions(_read_prediction_log(spark, input_dir, min_score))
    )


def score_trend(
    spark: SparkSession,
    input_dir: str,
    ticker: str = defaults.RAW_TICKER_INPUT,
    min_score: float = 0.0,
) -> DataFrame:
    """Return one company's score history. ``ticker`` is trimmed and uppercased before matching."""
    return trend(_read_prediction_log(spark, input_dir, min_score), ticker)


def metric_history(
    spark: SparkSession, input_dir: str, include_demo: bool = False
) -> DataFrame:
    """Return precision, recall and ROC AUC for the latest evaluation runs."""
    return get_evaluation_history(
        Landing(spark, input_dir).table("run_metrics"), include_demo=include_demo
    )


def refresh_panels(
    warehouse: Warehouse, predictions: DataFrame, companies: DataFrame
) -> DataFrame:
    """Write the ``dashboard/<panel>`` serving tables from one snapshot of the log and return the headline KPIs."""
    panel_builders = {
        "figures": headline_figures,
        "alerts": alert_list,
        "histogram": histogram,
        "top_companies": partial(riskiest, companies=companies),
    }

    def refresh_panel(panel: str) -> DataFrame:
        return warehouse.save(f"dashboard/{panel}", panel_builders[panel](predictions))

    return run_concurrently(
        warehouse.spark, [partial(refresh_panel, panel) for panel in panel_builders]
    )[0]


def dashboard_refresh(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the dashboard's serving tables from the landed prediction log and return the headline KPIs."""
    landing = Landing(spark, input_dir, optional=["companies"])
    predictions_df = materialize(
        deduplicate_predictions(landing.table("prediction_log"))
    )
    return refresh_panels(
        Warehouse(spark, output_dir), predictions_df, landing.table("companies")
    )


def warehouse_dashboard_refresh(
    spark: SparkSession,
    output_dir: str,
    min_score_pcts: Sequence[int] = MIN_SCORE_PCTS,
    count: int = TOP_COMPANIES,
    ticker: str = defaults.RAW_TICKER_INPUT,
) -> DataFrame:
    """Write every ``dashboard/<panel>`` serving table using only warehouse data, and return the panel rows.

    Each prediction panel is computed once per minimum-score threshold, from the predictions that meet it.
    """
    warehouse = Warehouse(spark, output_dir)
    thresholds = sorted(set(min_score_pcts))
    log_df = warehouse.predictions.if_readable()
    predictions_df = materialize(
        filter_valid_predictions(
            create_empty_df(spark, PREDICTIONS_SCHEMA) if log_df is None else log_df
        )
    )
    if predictions_df.isEmpty():
        log.warning(
            "The prediction log is missing or empty, so the dashboard has no scores to show"
        )
    prediction_panels = {
        "alerts": alert_list,
        "top": lambda df: riskiest(
            df, create_empty_df(spark, LANDING_SCHEMAS["companies"]), count
        ).drop("company_name"),
        "trend": partial(trend, ticker=ticker),
        "histogram": histogram,
        "figures": lambda df: headline_figures(df).where("min_score_pct = 0"),
    }

    def build_per_threshold(panel: str) -> DataFrame:
        dfs_by_threshold = {
            pct: prediction_panels[panel](
                predictions_df.where(F.col("score") >= pct / 100)
            )
            for pct in thresholds
        }
        return union_all(
            df.withColumn("min_score_pct", F.lit(pct))
            for pct, df in dfs_by_threshold.items()
        )

    panel_builders = {
        panel: partial(build_per_threshold, panel) for panel in prediction_panels
    } | {
        "freshness": lambda: freshness(warehouse, datetime.now(UTC)),
        "metric_history": lambda: get_evaluation_history(warehouse.run_log.read()),
    }

    def refresh_panel(panel: str) -> tuple[str, DataFrame]:
        return panel, warehouse.save(f"dashboard/{panel}", panel_builders[panel]())

    return _to_panel_lines(
        dict(
            run_concurrently(
                spark, [partial(refresh_panel, panel) for panel in panel_builders]
            )
        ),
        thresholds,
    )


def _to_panel_lines(
    panel_dfs: dict[str, DataFrame], thresholds: Sequence[int]
) -> DataFrame:
    """Conform the serving tables to ``PANEL_LINES_SCHEMA`` and union them."""
    panel_dfs = panel_dfs | {
        "freshness": panel_dfs["freshness"].withColumn(
            "min_score_pct", F.explode(F.lit(list(thresholds)))
        )
    }
    null_col = F.lit(None)
    panel_columns = {
        "alerts": ("position", "ticker", "predicted_on", "distress_score"),
        "top": ("position", "ticker", "prediction_date", "score"),
        "trend": ("position", "ticker", "prediction_date", "score"),
        "histogram": ("bin", null_col, null_col, "predictions"),
        "freshness": ("position", "table_name", null_col, "age_days"),
    }
    projected_dfs = (
        panel_dfs[panel].select("min_score_pct", F.lit(panel), *columns)
        for panel, columns in panel_columns.items()
    )
    return union_all(
        conform_to_schema(df.toDF(*PANEL_LINES_SCHEMA.names), PANEL_LINES_SCHEMA)
        for df in projected_dfs
    )
