"""Apply changes to the tracked companies or the sentiment lexicon to an existing warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foreshock import defaults
from foreshock.operators.temporal import densify_daily
from foreshock.plans.daily import daily_run
from foreshock.plans.sentiment.tone import TextModels
from foreshock.sources.landing import TableSource, Landing
from foreshock.stores.warehouse import Warehouse
from foreshock.workspace import union_all


def stored_histories(
    warehouse: Warehouse, tickers_df: DataFrame, run_date: date
) -> DataFrame:
    """Summarise stored sentiment, labels and features for the distinct tickers in ``tickers_df``, defaulting to 0."""
    sentiment_by_ticker = warehouse.sentiment.read().groupBy("ticker")
    labels_by_ticker = warehouse.labels.read().groupBy("ticker")
    matrix_by_ticker = warehouse.matrix.read().groupBy("ticker")
    aggregate_dfs = [
        sentiment_by_ticker.agg(
            F.count("*").alias("sentiment_rows"),
            F.sum("mention_velocity").cast("long").alias("mention_sum"),
            F.sum("sentiment_score").alias("score_sum"),
        ),
        labels_by_ticker.agg(F.count("*").alias("label_rows")),
        matrix_by_ticker.agg(
            F.count("*").alias("matrix_rows"),
            F.sum("sentiment_score_ma7d").alias("matrix_ma7d_sum"),
            F.count_if(F.col("label") == 1).alias("positive_rows"),
        ),
    ]
    summary_df = densify_daily(
        tickers_df,
        [run_date],
        "run_date",
        union_all(aggregate_dfs).withColumn("run_date", F.lit(run_date)),
    )
    return summary_df.select("run_date", *summary_df.drop("run_date").columns)


def universe_change_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date = defaults.RUN_DATE,
    companies: TableSource = None,
    word_list: TableSource = None,
    text_models: TextModels = (),
) -> DataFrame:
    """Run the daily pipeline with the given companies and lexicon, and summarise each ticker's resulting history.

    An added company is fully backfilled, and notices matched to another company may be reassigned to it. A removed
    company's sentiment and labels are deleted, and a lexicon change rescores all past news. Earlier snapshots and the
    baseline are unchanged. No model is trained. The report covers both the given and landed companies, tracked or not.
    """
    warehouse = Warehouse(spark, output_dir)
    overrides = {
        "companies": companies,
        "word_list": word_list,
        "text_models": text_models,
    }
    daily_run(
        spark, input_dir, warehouse.folder.path, run_date, first_model=None, **overrides
    )
    landed_df = Landing(spark, input_dir, optional=["companies"]).table("companies")
    tracked_df = Landing(spark, input_dir, given={"companies": companies}).table(
        "companies"
    )
    return stored_histories(
        warehouse,
        landed_df.unionByName(tracked_df).select("ticker").distinct(),
        run_date,
    )
