"""Test that incremental warehouse updates match a full rebuild after any input change. All data is synthetic."""

import json
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from foreshock.plans.daily import daily_run
from foreshock.plans.employers import labels
from foreshock.plans.ingest.fundamentals import update_fundamentals
from foreshock.plans.ingest.macro import update_macro
from foreshock.plans.ingest.notices import update_notices
from foreshock.plans.quality.gates import ValidationFailed
from foreshock.plans.sentiment import daily
from foreshock.plans.universe import universe_change_run
from foreshock.schemas import LANDING_SCHEMAS, NOTICES_SCHEMA
from foreshock.sources.landing import Landing
from foreshock.specs import build_spec_query
from foreshock.stores.feature_store import BASELINE, CURRENT
from foreshock.stores.progress import ProgressTracker
from foreshock.workspace import create_literal_df
from tests.support import (
    assert_matches_sql,
    corrupt_row_groups,
    day,
    write_landing,
    build_landing_table,
    timestamp_at,
    collect_sorted_rows,
)

ACME = {"company_id": 2, "ticker": "A", "company_name": "Acme Tools"}
TOOLE_COMPANY = {"company_id": 1, "ticker": "T", "company_name": "Acme Toole"}
BOLT_COMPANY = {"company_id": 3, "ticker": "B", "company_name": "Bolt"}
NEGATIVE_TERM = {"word": "layoff", "valence": -2.0}
POSITIVE_TERM = {"word": "averted", "valence": 4.0}


def make_headline(number: int, title: str) -> dict:
    return {
        "entry_id": number,
        "feed_name": "wire",
        "title": title,
        "fetched_at": timestamp_at(number),
    }


FEEDS = {
    "feed_entries": [
        make_headline(0, "Acme layoff"),
        make_headline(40, "Bolt layoff averted"),
        make_headline(80, "Nut layoff"),
    ],
    "news_responses": [
        {
            "response_id": 1,
            "ticker": "B",
            "body": '{"articles": [{"title": "averted"}]}',
            "fetched_at": timestamp_at(0),
        }
    ],
    "price_bars": [
        {
            "bar_id": 3 * day_offset + index,
            "ticker": ticker,
            "bar_time": timestamp_at(day_offset),
            "fetched_at": timestamp_at(day_offset),
        }
        for day_offset in (0, 40, 80)
        for index, ticker in enumerate("ABT")
    ],
    "layoff_notices": [
        {
            "notice_id": 1,
            "company": "Acme Toole",
            "date_text": "2025-02-01",
            "scraped_at": timestamp_at(1),
        }
    ],
}


def test_sentiment_history_is_rescored_when_companies_or_lexicon_change(
    spark, warehouse, tmp_path, monkeypatch
):
    rescored_tickers = []
    original_rescore = daily.SentimentLoad._rescore

    def rescore_spy(loader, companies, through):
        rescored_tickers.extend(
            ticker for (ticker,) in collect_sorted_rows(companies, "ticker")
        )
        original_rescore(loader, companies, through)

    def run_load(
        scenario: str, companies: list[dict], lexicon: list[dict]
    ) -> list[str]:
        rescored_tickers.clear()
        folder = write_landing(
            tmp_path / scenario, companies=companies, tone_lexicon=lexicon, **FEEDS
        )
        assert_matches_sql(
            daily.sentiment_daily_load(spark, folder, warehouse.folder.path),
            sql,
            folder,
        )
        return rescored_tickers

    sql = build_spec_query("sentiment_table")
    monkeypatch.setattr(daily.SentimentLoad, "_rescore", rescore_spy)
    assert run_load("first", [ACME, TOOLE_COMPANY], [NEGATIVE_TERM]) == []
    assert run_load("added and dropped", [ACME, BOLT_COMPANY], [NEGATIVE_TERM]) == ["B"]
    assert run_load(
        "more words", [ACME, BOLT_COMPANY], [NEGATIVE_TERM, POSITIVE_TERM]
    ) == ["A", "B"]
    assert run_load(
        "renamed and reordered",
        [BOLT_COMPANY, ACME | {"company_name": "Nut"}],
        [POSITIVE_TERM, NEGATIVE_TERM],
    ) == ["A"]


def test_adding_company_reassigns_existing_notices_and_preserves_snapshots(
    spark, warehouse, tmp_path
):
    folder = write_landing(
        tmp_path / "landed",
        companies=[ACME, TOOLE_COMPANY],
        tone_lexicon=[NEGATIVE_TERM],
        **FEEDS,
    )
    company_subset_path = (
        f"{write_landing(tmp_path / 'fewer', companies=[ACME])}/companies.parquet"
    )
    run = partial(universe_change_run, spark, folder, warehouse.folder.path)
    report_columns = ("ticker", "sentiment_rows", "label_rows", "positive_rows")
    assert collect_sorted_rows(
        run(day(80), companies=company_subset_path), *report_columns
    ) == [("A", 3, 1, 1), ("T", 0, 0, 0)]
    baseline_rows = collect_sorted_rows(warehouse.matrix.read())

    report_df = run(day(81))
    assert collect_sorted_rows(report_df, *report_columns) == [
        ("A", 3, 0, 0),
        ("T", 3, 1, 1),
    ]
    assert_matches_sql(
        report_df.drop("run_date"),
        f"FROM ({build_spec_query('stored_histories')}) WHERE ticker <> 'B'",
        folder,
    )
    assert_matches_sql(
        warehouse.features.read(CURRENT), build_spec_query("feature_matrix"), folder
    )
    assert collect_sorted_rows(warehouse.features.read(BASELINE)) == baseline_rows


def test_restart_with_changed_companies_reruns_dependent_stages(
    spark, warehouse, tmp_path
):
    output_path = warehouse.folder.path
    with pytest.raises(ValidationFailed):
        daily_run(
            spark,
            write_landing(tmp_path / "one", companies=[ACME], **FEEDS),
            output_path,
            strict=True,
            first_model=None,
        )
    fundamentals_written_at = warehouse.fundamentals.written_at()
    folder = write_landing(tmp_path / "two", companies=[ACME, TOOLE_COMPANY], **FEEDS)
    daily_run(spark, folder, output_path, first_model=None)
    assert_matches_sql(
        warehouse.matrix.read(), build_spec_query("feature_matrix"), folder
    )
    assert warehouse.fundamentals.written_at() == fundamentals_written_at


def test_rerun_after_day_without_bars_excludes_later_notices(
    spark, warehouse, tmp_path
):
    late_notices = [
        notice | {"scraped_at": timestamp_at(81)} for notice in FEEDS["layoff_notices"]
    ]
    folder = write_landing(
        tmp_path, companies=[ACME], **FEEDS | {"layoff_notices": late_notices}
    )
    for day_offset in (80, 81, 80):
        daily_run(
            spark, folder, warehouse.folder.path, day(day_offset), first_model=None
        )
    earlier, later = warehouse.features.versions()
    assert warehouse.features.pointer(CURRENT).name == later.id
    for version, expected_positives in ((earlier, 0), (later, 1)):
        assert (
            warehouse.features.read_version(version.id).where("label = 1").count()
            == expected_positives
        )


def test_resolves_only_unlabeled_notices(spark, warehouse, monkeypatch):
    resolved_counts = []
    original_notice_labels = labels.notice_labels
    monkeypatch.setattr(
        labels,
        "notice_labels",
        lambda *args: resolved_counts.append(args[0].count())
        or original_notice_labels(*args),
    )
    companies_df = spark.createDataFrame(
        build_landing_table("companies", [ACME, BOLT_COMPANY]),
        LANDING_SCHEMAS["companies"],
    )
    notices = [
        (notice_id, name, "CA", day(0), 5, 1)
        for notice_id, name in enumerate(["Acme Tool", "Other", "Bolt"])
    ]
    for count in (2, 3, 3):
        labels.update_labels(
            warehouse.labels,
            create_literal_df(spark, notices[:count], NOTICES_SCHEMA),
            companies_df,
        )
    assert resolved_counts == [2, 1]
    assert collect_sorted_rows(
        warehouse.labels.read(), "first_notice_id", "ticker"
    ) == [(0, "A"), (1, None), (2, "B")]


def statement(number: int) -> dict:
    report = {
        "fiscalDateEnding": str(day(number // 9)),
        "longTermDebt": str(number),
        "totalShareholderEquity": "2",
    }
    body = json.dumps(
        {"quarterlyReports": [report | {"netIncome": str(number), "totalRevenue": "8"}]}
    )
    kind = ("balance_sheet", "income_statement")[number % 2]
    return {"ticker": "ABCDE"[number % 5], "report_kind": kind, "body": body}


def labour_answer(number: int) -> dict:
    data_point = {
        "year": "2024",
        "period": f"M{number % 12 + 1:02d}",
        "value": str(number),
    }
    series = [{"seriesID": "UR_ALL" if number % 5 else "LR_ALL", "data": [data_point]}]
    return {
        "body": json.dumps(
            {"status": "REQUEST_SUCCEEDED", "Results": {"series": series}}
        )
    }


def scraped_notice(number: int) -> dict:
    return {
        "notice_id": number,
        "company": "ABCDEFG"[number % 7],
        "state_code": "CA",
        "scraped_at": timestamp_at(number),
    }


def write_in_row_groups(folder: Path, name: str, row_factory, count: int) -> None:
    rows = [
        {"response_id": number, "fetched_at": timestamp_at(number)}
        | row_factory(number)
        for number in range(count)
    ]
    folder.mkdir(exist_ok=True)
    pq.write_table(
        build_landing_table(name, rows),
        folder / f"{name}.parquet",
        row_group_size=10,
        use_dictionary=False,
    )


@pytest.mark.parametrize(
    "table, feed, make",
    [
        ("fundamentals", "statement_responses", statement),
        ("macro", "macro_responses", labour_answer),
        ("notices", "layoff_notices", scraped_notice),
    ],
)
def test_incremental_load_reads_only_new_data(
    spark, warehouse, tmp_path, table, feed, make
):
    def update_and_verify(day_offset: int) -> None:
        landing = Landing(spark, str(tmp_path / "landed"), through=day(day_offset))
        if table == "macro":
            update_macro(warehouse.macro, landing)
        else:
            (update_notices if table == "notices" else update_fundamentals)(
                warehouse, landing, day(day_offset)
            )
        assert_matches_sql(
            warehouse.read(table),
            build_spec_query(f"{table}_table", day(day_offset)),
            tmp_path / "intact",
        )

    write_in_row_groups(tmp_path / "intact", feed, make, 60)
    write_in_row_groups(tmp_path / "landed", feed, make, 50)
    update_and_verify(44)
    write_in_row_groups(tmp_path / "landed", feed, make, 60)
    corrupt_row_groups(tmp_path / "landed" / f"{feed}.parquet", 4)
    update_and_verify(57)


def test_response_skipped_on_restart_is_ingested_next_day(
    spark, warehouse, tmp_path, monkeypatch
):
    original_record = ProgressTracker.record

    def record_and_interrupt(tracker, items, run_date):
        original_record(tracker, items, run_date)
        raise InterruptedError

    landing = Landing(spark, str(tmp_path))
    write_in_row_groups(tmp_path, "statement_responses", statement, 30)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ProgressTracker, "record", record_and_interrupt)
        update_fundamentals(warehouse, landing, day(60))
    write_in_row_groups(tmp_path, "statement_responses", statement, 60)
    for day_offset in (60, 61):
        update_fundamentals(warehouse, landing, day(day_offset))
    assert_matches_sql(
        warehouse.fundamentals.read(), build_spec_query("fundamentals_table"), tmp_path
    )
