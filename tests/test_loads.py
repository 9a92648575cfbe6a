"""Tests for how loads handle existing data, interruptions and malformed input. Vendor responses are synthetic."""

import json
import logging
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from foreshock.plans.employers.labels import notice_labels_build
from foreshock.plans.features.matrix import exact_date_matrix_build
from foreshock.plans.ingest import fundamentals, macro, market, notices
from foreshock.schemas import LANDING_SCHEMAS, MARKET_SCHEMA
from foreshock.sources.landing import Landing
from foreshock.sources.prices import WIDE_DOWNLOADS_SCHEMA, unpivot_downloads
from foreshock.specs import build_spec_query
from foreshock.stores.progress import ProgressTracker
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    day,
    write_landing,
    build_landing_table,
    timestamp_at,
    collect_sorted_rows,
)


@pytest.fixture
def bars(spark):
    def build_bars_df(rows, first_id=0):
        records = [
            {
                "bar_id": bar_id,
                "ticker": ticker,
                "bar_time": timestamp_at(day_offset),
                "close_price": close,
                "fetched_at": timestamp_at(day_offset),
            }
            for bar_id, (ticker, day_offset, close) in enumerate(rows, first_id)
        ]
        return spark.createDataFrame(
            build_landing_table("price_bars", records), LANDING_SCHEMAS["price_bars"]
        )

    return build_bars_df


@pytest.fixture
def stop_after_first_wave(monkeypatch):
    """Interrupt the next load right after it records progress for its first batch."""
    original_record = ProgressTracker.record

    def record_and_interrupt(self, items, run_date):
        original_record(self, items, run_date)
        monkeypatch.setattr(ProgressTracker, "record", original_record)
        raise InterruptedError

    monkeypatch.setattr(ProgressTracker, "record", record_and_interrupt)


def test_backfill_logs_duplicates_and_handles_empty_input(warehouse, bars, caplog):
    caplog.set_level(logging.INFO, "foreshock")
    bars_df = bars(
        [("a", 0, 1.0), ("a", 0.5, 999.0), ("a", 1, float("nan")), (None, 1, 5.0)]
    )
    market.backfill_market(warehouse.market, bars_df)
    assert "dropped 1 bars" in caplog.text
    market.backfill_market(warehouse.market, bars_df.where("bar_id < 0"))
    assert collect_sorted_rows(
        warehouse.market.read(), "trade_date", "close_price"
    ) == [(day(0), 999.0), (day(1), None)]


def test_incremental_load_matches_backfill_without_rewriting_old_partitions(
    warehouse, bars
):
    history = [("dense", n, 10.0 + n % 7) for n in range(200)] + [
        ("sparse", n, 5.0 + n % 4) for n in range(0, 150, 5)
    ]
    increment = [
        ("dense", 196, 50.0),
        ("dense", 220, 12.0),
        ("sparse", 201, 9.0),
        ("new", 202, 1.0),
    ]
    market.backfill_market(warehouse.market, bars(history))
    old_partition_files = warehouse.market.read(range(202501, 202507)).inputFiles()
    for _ in range(2):
        market.apply_increment(
            warehouse.market, bars([("dense", 195, 77.0), *increment], 1000), day(221)
        )
        assert_same_rows(
            warehouse.market.read().select(*MARKET_SCHEMA.names),
            market.market_table(bars(history + increment)),
        )
    assert set(old_partition_files) <= set(warehouse.market.read().inputFiles())


def test_unreadable_market_table_is_reloaded_with_two_year_lookback(warehouse, bars):
    market.backfill_market(warehouse.market, bars([("a", 999, 1.0)]))
    for path in Path(warehouse.market.folder.path).rglob("*.parquet"):
        path.write_text("junk")
    market.apply_increment(
        warehouse.market, bars([("a", 266, 1.0), ("a", 267, 2.0)]), run_date=day(1000)
    )
    assert collect_sorted_rows(warehouse.market.read(), "trade_date", "change") == [
        (day(267), "inserted")
    ]


def test_unpivot_downloads_skips_missing_tickers(spark):
    wide_df = spark.createDataFrame(
        [(1, day(0), {"A": 1.0, "B.X": float("inf"), "UNASKED": 3.0})],
        WIDE_DOWNLOADS_SCHEMA,
    )
    requested_df = spark.createDataFrame(
        [(1, "A"), (1, "B.X"), (1, "GONE"), (2, "UNASKED")], ["download_no", "ticker"]
    )
    assert collect_sorted_rows(unpivot_downloads(wide_df, requested_df)) == [
        (1, "A", day(0), 1.0),
        (1, "B.X", day(0), None),
    ]


def test_secondary_vendor_is_used_only_as_fallback(spark, tmp_path, caplog):
    def build_quarterly_body(*reports):
        return json.dumps(
            {
                "quarterlyReports": [
                    {"fiscalDateEnding": "2025-01-01", **report} for report in reports
                ]
            }
        )

    ratios_body = json.dumps(
        [{"date": "2025-01-02", "debtEquityRatio": 7, "currentRatio": 0.5}]
    )
    responses = [
        (
            "A",
            "balance_sheet",
            build_quarterly_body(
                {"totalCurrentAssets": "9", "totalCurrentLiabilities": "3"}
            ),
        ),
        (
            "A",
            "balance_sheet",
            build_quarterly_body(
                {}, {"longTermDebt": "1E1", "totalShareholderEquity": "-4"}
            ),
        ),
        (
            "A",
            "income_statement",
            build_quarterly_body({"netIncome": "1", "totalRevenue": "0"}),
        ),
        ("A", "ratios", ratios_body),
        (
            "B",
            "income_statement",
            build_quarterly_body({"netIncome": "1", "totalRevenue": "2"}),
        ),
        ("B", "balance_sheet", build_quarterly_body({})[:-1]),
        ("B", "ratios", ratios_body),
        (None, "ratios", ratios_body),
    ]
    rows = [
        {
            "response_id": response_id,
            "ticker": ticker,
            "report_kind": report_kind,
            "body": body,
        }
        for response_id, (ticker, report_kind, body) in enumerate(responses)
    ]
    assert collect_sorted_rows(
        fundamentals.fundamentals_load(
            spark, write_landing(tmp_path, statement_responses=rows)
        )
    ) == [
        ("A", day(0), -2.5, None, None, "statements"),
        ("B", day(1), 7.0, 0.5, None, "ratios"),
    ]
    assert "Skipped 2 statement responses" in caplog.text


def test_resumed_fundamentals_load_preserves_completed_tickers(
    spark, tables, warehouse, stop_after_first_wave
):
    responses_df = Landing(spark, tables).table("statement_responses")
    with pytest.raises(InterruptedError):
        fundamentals.load_fundamentals(warehouse, responses_df, day(0))
    completed_tickers = [
        ticker
        for (ticker,) in warehouse.progress("fundamentals").finished(day(0)).collect()
    ]
    assert 0 < len(completed_tickers) < 40

    nulled_bodies_df = responses_df.withColumn(
        "body", F.when(~F.col("ticker").isin(completed_tickers), F.col("body"))
    )
    fundamentals.load_fundamentals(warehouse, nulled_bodies_df, day(0), waves=2)
    assert_matches_sql(
        warehouse.fundamentals.read(), build_spec_query("fundamentals_table"), tables
    )
    assert warehouse.progress("fundamentals").finished(day(0)) is None

    fundamentals.load_fundamentals(warehouse, nulled_bodies_df, day(0))
    assert (
        warehouse.fundamentals.read()
        .where(F.col("ticker").isin(completed_tickers))
        .isEmpty()
    )


def test_macro_load_applies_revisions_and_logs_failures(spark, tmp_path, caplog):
    def build_response_body(status, *observations):
        data = [
            {"year": "2025", "period": period, "value": value}
            for period, value in observations
        ]
        return json.dumps(
            {
                "status": status,
                "Results": {"series": [{"seriesID": "UR_ALL", "data": data}]},
            }
        )

    bodies = [
        build_response_body("REQUEST_SUCCEEDED", ("M01", "1.0"), ("M02", "2.0")),
        build_response_body(
            "REQUEST_SUCCEEDED",
            ("M01", "3.0"),
            ("M01", "9.9"),
            ("M02", "-"),
            ("M13", "5.0"),
        ),
        build_response_body("REQUEST_NOT_PROCESSED", ("M01", "0.0")),
        "<html>",
        None,
    ]
    input_dir = write_landing(
        tmp_path,
        macro_responses=[
            {"response_id": n, "body": body} for n, body in enumerate(bodies)
        ],
    )
    monthly_df = macro.macro_load(spark, input_dir)
    assert collect_sorted_rows(monthly_df, "month_end", "unemployment_rate_total") == [
        (day(30), 9.9),
        (day(58), 2.0),
    ]
    assert "1 failed" in caplog.text and "2 unreadable" in caplog.text


def test_notices_accumulate_across_overlapping_and_empty_scrapes(
    spark, tables, warehouse
):
    scraped_df = Landing(spark, tables).table("layoff_notices")
    for predicate in (
        "length(company) > 14",
        "company IS NULL OR length(company) < 20",
        "false",
    ):
        notices.load_notices(warehouse, scraped_df.where(predicate), day(0))
    assert_matches_sql(
        warehouse.notices.read(), build_spec_query("notices_table"), tables
    )


def test_resumed_notices_load_preserves_completed_states(
    spark, tables, warehouse, stop_after_first_wave
):
    scraped_df = Landing(spark, tables).table("layoff_notices")
    with pytest.raises(InterruptedError):
        notices.load_notices(warehouse, scraped_df, day(0))
    completed_states = warehouse.progress("notices").finished(day(0)).collect()
    assert (
        0
        < len(completed_states)
        < scraped_df.select("state_code").dropna().distinct().count()
    )
    is_completed = F.col("state_code").isin([row.item for row in completed_states])
    renumbered_df = scraped_df.withColumn(
        "notice_id",
        F.when(is_completed, -F.col("notice_id")).otherwise(F.col("notice_id")),
    )
    notices.load_notices(warehouse, renumbered_df, day(0))
    assert_matches_sql(
        warehouse.notices.read(), build_spec_query("notices_table"), tables
    )


def test_notices_load_skips_corrupt_state_partition(spark, tables, tmp_path, caplog):
    scraped_df = Landing(spark, tables).table("layoff_notices")
    scraped_df.write.partitionBy("state_code").parquet(
        f"{tmp_path}/layoff_notices.parquet"
    )
    state_code = scraped_df.agg(F.min("state_code")).first()[0]
    (
        tmp_path
        / "layoff_notices.parquet"
        / f"state_code={state_code}"
        / "late.parquet"
    ).write_text("junk")
    expected_sql = f"SELECT * FROM ({build_spec_query('notices_table')}) WHERE state_code IS DISTINCT FROM '{state_code}'"
    assert_matches_sql(notices.notices_load(spark, str(tmp_path)), expected_sql, tables)
    assert f"Skipping the register of {state_code}" in caplog.text


def test_notices_upsert_is_idempotent_across_batch_counts(
    spark, tables, warehouse, caplog
):
    scraped_df = Landing(spark, tables).table("layoff_notices")
    assert not notices.upsert_notices(warehouse, scraped_df.drop("date_text"))
    assert (
        "date_text" in caplog.text and not notices.notice_register(warehouse).exists()
    )
    for num_batches in (3, 1):
        register_df = notices.notices_upsert(
            spark, tables, warehouse.folder.path, num_batches
        )
        assert_matches_sql(register_df, build_spec_query("notice_register"), tables)
    assert_same_rows(
        notices.rejected_notices(warehouse).read(), scraped_df.where("company IS NULL")
    )


def test_labels_are_preserved_when_notices_table_is_missing(spark, tmp_path):
    company = {"company_id": 1, "ticker": "A", "company_name": "Abcd"}
    with_notices_dir = write_landing(
        tmp_path / "full",
        companies=[company],
        layoff_notices=[{"notice_id": 1, "company": "ABCD"}],
    )
    without_notices_dir = write_landing(
        tmp_path / "bare", companies=[company], layoff_notices=None
    )
    output_dir = str(tmp_path / "warehouse")
    assert (
        collect_sorted_rows(notice_labels_build(spark, without_notices_dir, output_dir))
        == []
    )
    assert collect_sorted_rows(
        notice_labels_build(spark, with_notices_dir, output_dir)
    ) == [(1, "A", None, None)]
    assert collect_sorted_rows(
        notice_labels_build(spark, without_notices_dir, output_dir)
    ) == [(1, "A", None, None)]


def test_fallback_matrix_requires_only_prices(spark, bars, tmp_path, warehouse):
    bars([("a", 0, 1.0)]).write.parquet(f"{tmp_path}/price_bars.parquet")
    spark.range(1).write.parquet(f"{tmp_path}/statement_responses.parquet")
    (tmp_path / "macro_responses.parquet").write_text("junk")
    matrix_df = exact_date_matrix_build(spark, str(tmp_path), warehouse.folder.path)
    assert collect_sorted_rows(matrix_df) == [("a", day(0), 1.0, *[None] * 12, 0)]
    assert len(warehouse.features.versions()) == 1
    assert (tmp_path / "macro_responses.parquet").read_text() == "junk"


def test_skipped_count_is_logged_when_all_responses_are_invalid(
    spark, tmp_path, caplog
):
    invalid_responses = [
        {
            "response_id": response_id,
            "ticker": "A",
            "report_kind": "ratios",
            "body": "{}",
        }
        for response_id in range(3)
    ]
    assert fundamentals.fundamentals_load(
        spark, write_landing(tmp_path, statement_responses=invalid_responses)
    ).isEmpty()
    assert "Skipped 3 statement responses" in caplog.text


@pytest.mark.parametrize(
    "feed, load",
    [
        ("statement_responses", fundamentals.load_fundamentals),
        ("layoff_notices", notices.load_notices),
    ],
    ids=["fundamentals", "notices"],
)
def test_batched_load_scans_input_once(spark, tables, warehouse, feed, load):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_scanned_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    source_df = Landing(spark, tables).table(feed)
    load(warehouse, source_df.mapInArrow(count_scanned_rows, source_df.schema), day(0))
    assert rows_scanned.value == source_df.count()
