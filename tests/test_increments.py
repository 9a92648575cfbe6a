"""Tests for incremental runs against existing output. The rows and file corruption are synthetic."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from foreshock.plans.daily import daily_run
from foreshock.plans.ingest import market
from foreshock.plans.sentiment.daily import sentiment_daily_load
from foreshock.plans.serving.prediction_log import log_scores
from foreshock.schemas import LANDING_SCHEMAS, MARKET_SCHEMA, SCORES_SCHEMA
from foreshock.sources.landing import Landing
from foreshock.specs import build_spec_query
from foreshock.stores.table import Table
from foreshock.streaming import alerts, headlines, mentions, prices, statements
from foreshock.workspace import create_literal_df
from tests.support import (
    assert_matches_sql,
    corrupt_row_groups,
    day,
    write_landing,
    build_landing_table,
    timestamp_at,
    collect_sorted_rows,
    run_sql,
)


def write_filtered_landing(folder: Path, tables: str, **conditions: str) -> str:
    rows = {
        name: run_sql(
            f"FROM {name} WHERE {conditions.get(name, True)}", tables
        ).to_pylist()
        for name in LANDING_SCHEMAS
    }
    return write_landing(folder, **rows)


def corrupt_data_file(table: Table) -> None:
    """Overwrite one active data file with invalid bytes, leaving its checksum file unchanged."""
    Path(min(table.read().inputFiles()).removeprefix("file:")).write_bytes(
        b"twenty-four junk bytes.."
    )


@pytest.mark.parametrize(
    "job, statement, earlier",
    [
        (
            mentions.sentiment_hourly_refresh,
            "hourly_sentiment",
            {"feed_entries": "entry_id % 3 = 0"},
        ),
        (
            mentions.stream_daily_mentions,
            "daily_mentions",
            {"feed_entries": "fetched_at < '2025-03-01 12:00'"},
        ),
        (
            prices.stream_price_corrections,
            "corrected_closes",
            {"price_bars": "fetched_at < '2025-03-05'"},
        ),
        (
            headlines.stream_feed_dedup,
            "unique_headlines",
            {"feed_entries": "fetched_at < '2025-03-01 12:00'"},
        ),
        (
            alerts.stream_risk_alerts,
            "open_alerts",
            {"prediction_log": "prediction_date < '2025-06-01'"},
        ),
        (
            statements.stream_statements_resume,
            "statement_outcomes",
            {"statement_responses": "response_id % 2 = 0"},
        ),
    ],
    ids=["sentiment", "mentions", "prices", "headlines", "alerts", "statements"],
)
def test_restarted_stream_processes_new_source_rows(
    spark, few_tables, warehouse, tmp_path, job, statement, earlier
):
    job(
        spark,
        write_filtered_landing(tmp_path / "earlier", few_tables, **earlier),
        warehouse.folder.path,
        deliveries=1,
    )
    result_df = job(spark, few_tables, warehouse.folder.path, deliveries=1)
    assert_matches_sql(
        result_df.drop("attempt"), build_spec_query(statement), few_tables
    )


def test_corrupt_market_file_causes_no_data_loss(spark, few_tables, warehouse):
    market.market_incremental_load(spark, few_tables, warehouse.folder.path)
    corrupt_data_file(warehouse.market)
    reloaded_df = market.market_incremental_load(
        spark, few_tables, warehouse.folder.path
    )
    assert_matches_sql(
        reloaded_df, build_spec_query("market_after_increment"), few_tables
    )


def test_daily_run_recovers_all_corrupt_tables(spark, few_tables, warehouse, caplog):
    daily_run(spark, few_tables, warehouse.folder.path, first_model=None)
    for name in [*warehouse.write_times(), "labels", "notice_sightings"]:
        corrupt_data_file(Table.stored_at(warehouse.folder / name))
    daily_run(spark, few_tables, warehouse.folder.path, first_model=None)
    assert "The stored sentiment table is unreadable" in caplog.text
    assert_matches_sql(
        warehouse.matrix.read(), build_spec_query("feature_matrix"), few_tables
    )


def test_hourly_stream_and_daily_load_preserve_each_others_scores(
    spark, warehouse, tmp_path
):
    def write_inputs(*poll_offsets: float) -> str:
        response_body = '{"articles": [{"title": "fine"}]}'
        entry = {"ticker": "A", "title": "layoff"}
        return write_landing(
            tmp_path / str(len(poll_offsets)),
            companies=[{"company_id": 1, "ticker": "A"}],
            tone_lexicon=[
                {"word": "fine", "valence": 2.0},
                {"word": "layoff", "valence": -2.0},
            ],
            news_responses=[
                {
                    "response_id": n,
                    "ticker": "A",
                    "body": response_body,
                    "fetched_at": timestamp_at(n),
                }
                for n in (0, 1)
            ],
            feed_entries=[
                entry | {"entry_id": n, "fetched_at": timestamp_at(offset)}
                for n, offset in enumerate(poll_offsets)
            ],
        )

    def run_and_collect_scores(job, folder: str) -> list[float]:
        return [
            score
            for _, score in collect_sorted_rows(
                job(spark, folder, warehouse.folder.path), "run_date", "sentiment_score"
            )
        ]

    assert run_and_collect_scores(
        mentions.sentiment_hourly_refresh, write_inputs(0, 1)
    ) == [-1, -1]
    assert run_and_collect_scores(sentiment_daily_load, write_inputs(0, 1)) == [0, 0]
    updated_input_dir = write_inputs(0, 1, 1.5, 0.5)
    assert run_and_collect_scores(
        mentions.sentiment_hourly_refresh, updated_input_dir
    ) == pytest.approx([0, -1 / 3])
    assert run_and_collect_scores(
        sentiment_daily_load, updated_input_dir
    ) == pytest.approx([-1 / 3, -1 / 3])


def test_incremental_loads_skip_row_groups_from_earlier_days(
    spark, warehouse, tmp_path, monkeypatch
):
    folder = write_landing(
        tmp_path / "landed", companies=[{"company_id": 1, "ticker": "A"}]
    )

    def write_feeds(num_days: int) -> None:
        base_rows = [
            {"ticker": "A", "fetched_at": timestamp_at(n)} for n in range(num_days)
        ]
        feeds = {
            "price_bars": [
                row | {"bar_id": n, "bar_time": timestamp_at(n)}
                for n, row in enumerate(base_rows)
            ],
            "feed_entries": [
                row | {"entry_id": n, "title": "layoff"}
                for n, row in enumerate(base_rows)
            ],
        }
        for name, rows in feeds.items():
            path = Path(folder) / f"{name}.parquet"
            pq.write_table(
                build_landing_table(name, rows),
                path,
                row_group_size=10,
                use_dictionary=False,
            )
            if num_days > 100:
                corrupt_row_groups(path, 9)

    def load_and_count(num_days: int) -> list[int]:
        market.load_market(
            warehouse.market,
            Landing(spark, folder, through=day(num_days)),
            day(num_days),
        )
        overlap_df = market.market_incremental_load(
            spark, folder, f"{tmp_path}/other", day(num_days - 5)
        )
        sentiment_df = sentiment_daily_load(spark, folder, warehouse.folder.path).where(
            "mention_velocity = 1"
        )
        return [
            df.count() for df in (warehouse.market.read(), overlap_df, sentiment_df)
        ]

    write_feeds(100)
    assert load_and_count(100) == [100] * 3
    write_feeds(105)
    checked_paths = []
    original_is_readable = Table.is_readable
    monkeypatch.setattr(
        Table,
        "is_readable",
        lambda table: checked_paths.append(table.folder.path)
        or original_is_readable(table),
    )
    assert load_and_count(105) == [105] * 3
    assert len(checked_paths) == len(set(checked_paths)) == 3


def test_late_arriving_bars_with_lower_ids_are_merged(
    spark, few_tables, warehouse, tmp_path
):
    for folder in (
        write_filtered_landing(
            tmp_path / "part", few_tables, price_bars="bar_id % 7 > 0"
        ),
        few_tables,
    ):
        market.load_market(warehouse.market, Landing(spark, folder), date(2025, 7, 1))
    assert_matches_sql(
        warehouse.market.read().select(*MARKET_SCHEMA.names),
        build_spec_query("market_table"),
        few_tables,
    )


def test_next_prediction_id_does_not_read_earlier_partitions(spark, warehouse):
    def log_prediction(day_offset: int) -> None:
        log_scores(
            warehouse.predictions,
            create_literal_df(
                spark,
                [("A", day(day_offset), day(day_offset + 90), 0.5, "v1")],
                SCORES_SCHEMA,
            ),
        )

    log_prediction(0)
    corrupt_data_file(warehouse.predictions)
    log_prediction(40)
    assert collect_sorted_rows(
        warehouse.predictions.read([202502]), "prediction_id"
    ) == [(2,)]
