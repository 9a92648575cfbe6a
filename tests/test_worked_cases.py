"""Tests for reports on small synthetic inputs with hand-computed expected results."""

import json

from foreshock.plans.employers.labels import resolution_coverage
from foreshock.plans.features.alignment import fundamentals_lookahead_audit
from foreshock.plans.features.latest import latest_features
from foreshock.plans.features.matrix import point_in_time_matrix
from foreshock.plans.ingest.watermarks import load_watermarks
from foreshock.plans.quality.coverage import source_freshness
from tests.support import day, write_landing, timestamp_at, collect_sorted_rows


def bars(*day_offsets: int) -> list[dict]:
    return [
        {
            "bar_id": n,
            "ticker": "A",
            "bar_time": timestamp_at(n),
            "fetched_at": timestamp_at(n + 1),
        }
        for n in day_offsets
    ]


def ratios(report_day: int, fetch_day: int, current_ratio: float) -> dict:
    body = json.dumps([{"date": str(day(report_day)), "currentRatio": current_ratio}])
    return {
        "response_id": fetch_day,
        "ticker": "A",
        "report_kind": "ratios",
        "fetched_at": timestamp_at(fetch_day),
        "body": body,
    }


def test_watermarks_use_only_data_fetched_before_run_date(spark, tmp_path):
    landing_dir = write_landing(
        tmp_path,
        price_bars=bars(9),
        feed_entries=[{"entry_id": 1, "fetched_at": timestamp_at(10.5)}],
    )
    schedule = collect_sorted_rows(
        load_watermarks(spark, landing_dir, day(10), day(60))
    )
    assert [row for row in schedule if row[1] in (day(10), day(11), day(60))] == [
        ("market", day(10), day(-720), day(-723), True),
        ("market", day(11), day(9), day(6), False),
        ("market", day(60), day(9), day(6), False),
        ("sentiment", day(10), day(3), day(2), True),
        ("sentiment", day(11), day(10), day(9), False),
        ("sentiment", day(60), day(10), day(30), False),
    ]


def test_report_counts_as_lookahead_until_first_fetch_date(spark, tmp_path):
    responses = [ratios(5, 8, 1.0), ratios(20, 30, 2.0), ratios(20, 40, 3.0)]
    landing_dir = write_landing(
        tmp_path, price_bars=bars(4, 5, 20, 30), statement_responses=responses
    )
    assert collect_sorted_rows(
        fundamentals_lookahead_audit(spark, landing_dir).drop("ticker")
    ) == [
        (day(4), None, None, None),
        (day(5), day(5), None, 3),
        (day(20), day(20), day(5), 10),
        (day(30), day(20), day(20), 0),
    ]


def test_publication_lag_is_45_days_for_reports_and_35_for_labour_data(spark, tmp_path):
    january_data = [{"year": "2025", "period": "M01", "value": "4.5"}]
    series = [
        {"seriesID": series_id, "data": january_data}
        for series_id in ("UR_ALL", "LR_ALL")
    ]
    labour_response = {
        "response_id": 1,
        "body": json.dumps(
            {"status": "REQUEST_SUCCEEDED", "Results": {"series": series}}
        ),
    }
    responses = {
        "statement_responses": [ratios(0, 1, 2.0)],
        "macro_responses": [labour_response],
    }
    landing_dir = write_landing(tmp_path, price_bars=bars(44, 45, 64, 65), **responses)
    assert collect_sorted_rows(
        point_in_time_matrix(spark, landing_dir),
        "trade_date",
        "current_ratio",
        "unemployment_rate_total",
    ) == [
        (day(44), None, None),
        (day(45), 2.0, None),
        (day(64), 2.0, None),
        (day(65), 2.0, 4.5),
    ]


def test_feeds_are_stale_after_two_hours_and_prices_at_three_days(spark, tmp_path):
    polls = [("edge", 10 - 2 / 24), ("slow", 10 - 3 / 24), ("slow", 11)]
    entries = [
        {"entry_id": n, "feed_name": name, "fetched_at": timestamp_at(fetch_day)}
        for n, (name, fetch_day) in enumerate(polls)
    ]
    freshness_df = source_freshness(
        spark,
        write_landing(tmp_path, feed_entries=entries, price_bars=bars(6)),
        timestamp_at(10),
    )
    assert collect_sorted_rows(freshness_df, "unit", "age_hours", "stale") == [
        ("A", 72, True),
        ("edge", 2, False),
        ("slow", 3, True),
    ]


def test_last_value_forward_fills_and_last_row_does_not(spark, tmp_path):
    history = [(0, 1.0, 0.1), (1, 2.0, float("nan")), (2, None, float("inf"))]
    rows = [
        {"ticker": "A", "trade_date": day(n), "close_price": close, "vol_7d": vol}
        for n, close, vol in history
    ]
    latest_df = latest_features(spark, write_landing(tmp_path, feature_archive=rows))
    assert collect_sorted_rows(
        latest_df, "pick", "trade_date", "close_price", "vol_7d", "vol_14d"
    ) == [
        ("last_row", day(2), None, None, None),
        ("last_value", day(2), 2.0, 0.1, None),
    ]


def test_resolution_coverage_deduplicates_notices(spark, tmp_path):
    scraped_rows = [("Acme", "TX", "1/2/2025", 5)] * 2 + [
        ("ACME LLC", "TX", "TBD", 6),
        ("Zyx", "TX", None, 7),
    ]
    scraped_rows += [("Other", "TX", None, 1), ("Zyx", None, None, None)]
    columns = ("notice_id", "company", "state_code", "date_text", "employees_affected")
    notices = [
        dict(zip(columns, (notice_id, *row), strict=True))
        for notice_id, row in enumerate(scraped_rows)
    ]
    tracked_company = {"company_id": 1, "ticker": "A", "company_name": "Acme"}
    landing_dir = write_landing(
        tmp_path, companies=[tracked_company], layoff_notices=notices
    )
    assert collect_sorted_rows(resolution_coverage(spark, landing_dir)) == [
        ("TX", 4, 2, 1, 1, 50.0, 8),
        ("unknown", 1, 0, 0, 0, 0.0, 0),
    ]
