"""The daily pipeline: ingest the landed feeds, build features and log a prediction for every company."""

import logging
import threading
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta
from functools import cache, cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foreshock import defaults
from foreshock.models.ensembles import RANDOM_FOREST, Ensemble
from foreshock.plans.employers.labels import fingerprint_label_inputs, update_labels
from foreshock.plans.employers.register import get_match_register
from foreshock.plans.features.latest import last_known_features
from foreshock.plans.features.matrix import feature_matrix, publish_matrix
from foreshock.plans.features.staging import Sources
from foreshock.plans.ingest.fundamentals import update_fundamentals
from foreshock.plans.ingest.macro import update_macro
from foreshock.plans.ingest.market import is_loaded_past, load_market
from foreshock.plans.ingest.notices import update_notices
from foreshock.plans.quality.data_tests import check_matrix_columns
from foreshock.plans.sentiment.daily import TEXT_SOURCES, SentimentLoad
from foreshock.plans.sentiment.tone import TextModels, choose_scorer
from foreshock.plans.serving.scoring import score_and_log, train_initial_model
from foreshock.schemas import SCORES_SCHEMA
from foreshock.sources.landing import TableSource, Landing
from foreshock.stores.history import find_changed_inputs
from foreshock.stores.model_store import ServingModel
from foreshock.stores.table import month_of
from foreshock.stores.warehouse import Warehouse
from foreshock.workspace import run_concurrently, materialize, union_all

log = logging.getLogger(__name__)

_POST_LOAD_STAGES = {"matrix", "column_tests", "scoring"}


@dataclass
class DailyRun:
    """The pipeline stages for one run date. Completed stages are recorded, so a restart for that date skips them.

    If the stored tables are already past the run date, they are left unchanged and the feature matrix is built directly
    from the landed feeds.
    """

    landing: Landing
    warehouse: Warehouse
    run_date: date
    strict: bool = False
    text_models: TextModels = ()

    def __post_init__(self) -> None:
        latest_run_date = self.warehouse.newest_run() or self.run_date
        self._is_past = latest_run_date > self.run_date or is_loaded_past(
            self.warehouse.market, self.run_date
        )
        self._stages = self.warehouse.stage_log(
            "past_run" if self._is_past else "daily_run"
        )
        self._finished = set(self._stages.finished(self.run_date))
        self._recording = threading.Lock()

    def run(self, load_model: Callable[[], ServingModel | None]) -> DataFrame:
        """Build, validate, score and return the feature matrix. The model is loaded concurrently with the build."""
        build_matrix = self._rebuild_past if self._is_past else self._build
        matrix, model = run_concurrently(self.landing.spark, [build_matrix, load_model])

        def column_tests() -> None:
            check_matrix_columns(matrix, self.strict)

        def scoring() -> None:
            if matrix.isEmpty():
                log.warning("Skipping scoring: no prices have been loaded yet")
            else:
                score_and_log(self.warehouse.predictions, matrix, model, self.run_date)

        self._in_turn(column_tests, scoring)
        self._stages.clear()
        return matrix

    @cached_property
    def _sentiment_load(self) -> SentimentLoad:
        return SentimentLoad(
            self.warehouse, self.landing, choose_scorer(self.landing, self.text_models)
        )

    def _reopen_outdated(self) -> None:
        """Invalidate completed stages whose companies or scorer have changed, along with their downstream stages."""
        fingerprints = {
            "sentiment": self._sentiment_load.inputs,
            "labels": fingerprint_label_inputs(self.landing.table("companies")),
        }
        for stage, table in {
            "sentiment": self.warehouse.sentiment,
            "labels": self.warehouse.labels,
        }.items():
            if (
                stage in self._finished
                and table.is_readable()
                and find_changed_inputs(table, fingerprints[stage])
            ):
                self._finished -= {stage, *_POST_LOAD_STAGES}
                self._stages.reset(self._finished, self.run_date)

    def _build(self) -> DataFrame:
        self.warehouse.begin_run(self.run_date)
        if self._finished:
            self._reopen_outdated()
        branches = [
            [self.market],
            [self.fundamentals],
            [self.sentiment],
            [self.macro],
            [self.notices, self.labels],
        ]
        run_concurrently(
            self.landing.spark, [partial(self._in_turn, *branch) for branch in branches]
        )
        self._in_turn(self.matrix)
        return self.warehouse.matrix.read()

    def _rebuild_past(self) -> DataFrame:
        matrix = materialize(
            feature_matrix(
                Sources.from_landing(self.landing, text_models=self.text_models)
            )
        )
        self.warehouse.features.publish(matrix, self.run_date, make_current=False)
        return matrix

    def _in_turn(self, *stages: Callable[[], None]) -> None:
        for stage in stages:
            if stage.__name__ in self._finished:
                log.info(
                    "Stage %s of %s is already finished", stage.__name__, self.run_date
                )
                continue
            stage()
            with self._recording:
                self._stages.record(stage.__name__, self.run_date)

    def market(self) -> None:
        load_market(self.warehouse.market, self.landing, self.run_date)

    def fundamentals(self) -> None:
        update_fundamentals(self.warehouse, self.landing, self.run_date)

    def sentiment(self) -> None:
        self._sentiment_load.run()

    def macro(self) -> None:
        update_macro(self.warehouse.macro, self.landing)

    def notices(self) -> None:
        update_notices(self.warehouse, self.landing, self.run_date)

    def labels(self) -> None:
        notices = self.warehouse.notices.read()
        companies = self.landing.table("companies")
        update_labels(
            self.warehouse.labels,
            notices,
            companies,
            get_match_register(self.warehouse),
        )

    def matrix(self) -> None:
        publish_matrix(
            self.warehouse,
            feature_matrix(Sources.from_warehouse(self.warehouse)),
            self.run_date,
        )


def run_report(warehouse: Warehouse, matrix: DataFrame, run_date: date) -> DataFrame:
    """Return the predictions logged for ``run_date``, with each ticker's matrix row counts and last trade date."""
    ticker_stats_df = matrix.groupBy("ticker").agg(
        F.count("*").alias("matrix_rows"),
        F.count_if(F.col("label") == 1).alias("positive_rows"),
        F.count_if(F.isnull("close_price")).alias("failed_rows"),
        F.max("trade_date").alias("last_trade_date"),
    )
    predictions_df = warehouse.predictions.read([month_of(run_date)]).where(
        F.col("prediction_date") == run_date
    )
    return predictions_df.select(*SCORES_SCHEMA.names).join(ticker_stats_df, "ticker")


def _serving_model(
    warehouse: Warehouse, landing: Landing, first_model: Ensemble | None
) -> ServingModel | None:
    train_initial_model(warehouse, landing, first_model)
    return warehouse.models.load_serving()


def daily_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
    strict: bool = False,
    first_model: Ensemble | None = RANDOM_FOREST,
    text_models: TextModels = (),
    companies: TableSource = None,
    word_list: TableSource = None,
) -> DataFrame:
    """Run the five loads, resolve notices, build and validate the feature matrix, and score every company.

    Only data that arrived by the end of ``run_date`` is read. If it is None, all data is read under the default date.
    With ``strict``, a failed column test aborts the run before scoring. If the warehouse has never had a model,
    ``first_model`` is fitted on the landed training matrix; if there is still none, scoring is skipped with a warning.

    ``companies`` and ``word_list`` override the landed tables. If either differs from what the warehouse was built
    with, historical news is rescored and existing notices are resolved again, so the result matches a full rebuild.
    """
    overrides = {"companies": companies, "tone_lexicon": word_list}
    landing = Landing(
        spark, input_dir, optional=TEXT_SOURCES, through=run_date, given=overrides
    )
    warehouse = Warehouse(spark, output_dir)
    run = DailyRun(
        landing, warehouse, run_date or defaults.RUN_DATE, strict, text_models
    )
    return run_report(
        warehouse,
        run.run(partial(_serving_model, warehouse, landing, first_model)),
        run.run_date,
    )


def daily_backfill(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    first: date = defaults.BACKFILL_START,
    last: date = defaults.RUN_DATE,
    first_model: Ensemble | None = RANDOM_FOREST,
    text_models: TextModels = (),
) -> DataFrame:
    """Replay the daily run for each day from ``first`` to ``last``, and return the predictions with their features.

    The same model scores all days. A restart skips completed days, and a rerun overwrites its own predictions.
    """
    if last < first:
        raise ValueError(f"The backfill ends on {last}, before it begins.")
    warehouse = Warehouse(spark, output_dir)
    progress = warehouse.stage_log("daily_backfill")
    load_model = cache(
        partial(_serving_model, warehouse, Landing(spark, input_dir), first_model)
    )
    days = [first + timedelta(days=offset) for offset in range((last - first).days + 1)]
    for day in days:
        if str(day) in progress.finished(last):
            log.info("The backfill of %s is already finished", day)
            continue
        landing = Landing(spark, input_dir, optional=TEXT_SOURCES, through=day)
        matrix = DailyRun(landing, warehouse, day, text_models=text_models).run(
            load_model
        )
        report_df = run_report(warehouse, matrix, day).drop(
            "model_version", "failed_rows"
        )
        warehouse.save(
            f"backfill/{day}",
            report_df.join(last_known_features(matrix).drop("trade_date"), "ticker"),
        )
        progress.record(str(day), last)
    progress.clear()
    return union_all(warehouse.read(f"backfill/{day}") for day in days)
