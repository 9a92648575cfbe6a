"""Test streaming jobs against restarts, replayed batches and batch boundary edge cases. Inline data is synthetic."""

import uuid
from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from foreshock.specs import build_spec_query
from foreshock.stores.table import Table
from foreshock.streaming import (
    alerts,
    headlines,
    inbox,
    mentions,
    prices,
    state,
    statements,
)
from foreshock.streaming.follow import follow_inbox
from tests.support import (
    assert_matches_sql,
    day,
    write_landing,
    build_landing_table,
    timestamp_at,
    collect_sorted_rows,
    run_sql,
)


@pytest.fixture
def deliver(spark, few_tables, warehouse, tmp_path):
    """Return a helper that writes rows to an inbox and runs a stream until all available input is processed."""
    inbox_dir = tmp_path / "inbox"
    inbox_dir.mkdir()

    def write_and_process(stream_name: str, table_name: str, rows: list[dict]) -> None:
        pq.write_table(
            build_landing_table(table_name, rows),
            inbox_dir / f"{uuid.uuid4().hex}.parquet",
        )
        follow_inbox(
            spark, few_tables, warehouse.folder.path, stream_name, str(inbox_dir)
        )

    return write_and_process


@pytest.mark.parametrize(
    "module, job, statement",
    [
        (mentions, mentions.sentiment_hourly_refresh, "hourly_sentiment"),
        (state, mentions.stream_daily_mentions, "daily_mentions"),
        (state, prices.stream_price_corrections, "corrected_closes"),
        (headlines, headlines.stream_feed_dedup, "unique_headlines"),
        (alerts, alerts.stream_risk_alerts, "open_alerts"),
        (statements, statements.stream_statements_resume, "statement_outcomes"),
    ],
    ids=["sentiment", "mentions", "prices", "headlines", "alerts", "statements"],
)
def test_batch_replay_after_crash_is_idempotent(
    spark, few_tables, warehouse, monkeypatch, module, job, statement
):
    def crashing_into_table(stream, table, apply_batch):
        def apply_and_crash(batch_df, batch_id):
            apply_batch(batch_df, batch_id)
            raise InterruptedError

        return inbox.into_table(stream, table, apply_and_crash)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(module, "into_table", crashing_into_table)
        job(spark, few_tables, warehouse.folder.path, deliveries=2)
    assert_matches_sql(
        job(spark, few_tables, warehouse.folder.path).drop("attempt"),
        build_spec_query(statement),
        few_tables,
    )


def test_late_entries_update_subsequent_sentiment_means(few_tables, warehouse, deliver):
    entries = run_sql("FROM feed_entries ORDER BY entry_id", few_tables).to_pylist()
    late_entries = entries[400:600] + entries[650:700:2]
    for batch in (
        [row for row in entries if row not in late_entries],
        late_entries + entries[350:400],
    ):
        deliver("sentiment", "feed_entries", batch)
    assert_matches_sql(
        warehouse.sentiment.read(), build_spec_query("hourly_sentiment"), few_tables
    )

    last_write_time = warehouse.sentiment.written_at()
    deliver("sentiment", "feed_entries", [])
    assert warehouse.sentiment.written_at() == last_write_time
    assert not mentions.warn_if_stale(warehouse.sentiment)
    assert mentions.warn_if_stale(
        warehouse.sentiment, datetime.now(UTC) + timedelta(hours=2, minutes=1)
    )


def test_price_corrections_are_accepted_within_three_days_of_prior_days_watermark(
    warehouse, deliver
):
    def bar(bar_id, trade_offset, fetch_offset):
        timestamps = {
            "bar_time": timestamp_at(trade_offset),
            "fetched_at": timestamp_at(fetch_offset),
        }
        return {
            "bar_id": bar_id,
            "ticker": "A",
            "close_price": float(bar_id),
            **timestamps,
        }

    deliver("prices", "price_bars", [bar(1, 10, 11.1), bar(1, 10, 11.1)])
    deliver("prices", "price_bars", [bar(1, 10, 11.1), bar(2, 0, 11.5)])
    deliver(
        "prices",
        "price_bars",
        [bar(3, 7, 12), bar(4, 6, 12), bar(5, 0, 12), bar(6, 10, 12)],
    )
    closes_table = prices.current_closes(warehouse)
    closes = collect_sorted_rows(
        closes_table.read(), "trade_date", "bar_id", "versions"
    )
    assert closes == [(day(0), 2, 1), (day(7), 3, 1), (day(10), 6, 2)]
    assert closes_table.notes()["too_late"] == 2

    deliver("prices", "price_bars", [bar(9, 30, 31)])
    deliver("prices", "price_bars", [bar(7, 12, 13), bar(8, 1, 13), bar(4, 6, 12)])
    assert (
        collect_sorted_rows(closes_table.read(), "bar_id")
        == [(2,), (3,), (6,), (7,), (9,)]
        and closes_table.notes()["too_late"] == 3
    )
    assert collect_sorted_rows(
        prices.bar_ledger(warehouse).read().where("NOT in_time"), "bar_id"
    ) == [(4,), (5,), (8,)]


def test_each_duplicate_headline_extends_the_deduplication_window(warehouse, deliver):
    def entry(entry_id, fetch_offset, summary=None):
        headline = {"feed_name": "wire", "title": "Same", "summary": summary}
        return {
            "entry_id": entry_id,
            "fetched_at": timestamp_at(fetch_offset),
            **headline,
        }

    deliver(
        "headlines", "feed_entries", [entry(2, 0), entry(1, 0), entry(3, 0, summary="")]
    )
    deliver(
        "headlines",
        "feed_entries",
        [entry(3, 0, summary=""), entry(4, 3), entry(5, 3.5)],
    )
    deliver(
        "headlines", "feed_entries", [entry(6, 6.5), entry(7, 9.5001), entry(7, 9.5001)]
    )
    deduplicated_df = headlines.unique_headlines(warehouse).read()
    assert collect_sorted_rows(deduplicated_df, "entry_id", "summary") == [
        (1, None),
        (3, ""),
        (7, None),
    ]


def test_backfills_split_and_merge_alert_periods(warehouse, deliver):
    def ingest_and_get_alerts(*rows):
        batch = [
            {
                "prediction_id": row_id,
                "ticker": "A",
                "prediction_date": day(offset),
                "score": score,
            }
            for row_id, offset, score in rows
        ]
        deliver("alerts", "prediction_log", batch)
        return collect_sorted_rows(
            alerts.open_alerts(warehouse).read(),
            "prediction_date",
            "score",
            "alert_since",
        )

    assert ingest_and_get_alerts((1, 0, 0.1), (2, 1, 0.9), (3, 2, 0.85)) == [
        (day(2), 0.85, day(1))
    ]
    assert ingest_and_get_alerts((4, 9, 0.95), (5, 10, 37.5)) == [
        (day(9), 0.95, day(1))
    ]
    assert ingest_and_get_alerts((7, 1, 0.2)) == [(day(9), 0.95, day(2))]
    assert ingest_and_get_alerts((6, 1, 0.99), (8, 0, 0.9)) == [(day(9), 0.95, day(2))]
    assert ingest_and_get_alerts((9, 1, 0.99)) == [(day(9), 0.95, day(0))]
    assert ingest_and_get_alerts((10, 11, 0.5)) == [(day(11), 0.5, None)]


def test_backfill_reads_history_only_back_to_last_non_alert_day(
    warehouse, deliver, monkeypatch
):
    original_read, months_read = Table.read, []

    def read_and_record_months(table, months=None):
        if table.folder.name == "score_history":
            months = table.months() if months is None else list(months)
            months_read.extend(months)
        return original_read(table, months)

    def ingest_and_track_reads(*rows):
        months_read.clear()
        batch = [
            {
                "prediction_id": row_id,
                "ticker": "A",
                "prediction_date": day(offset),
                "score": score,
            }
            for row_id, offset, score in rows
        ]
        deliver("alerts", "prediction_log", batch)
        return (
            *collect_sorted_rows(
                alerts.open_alerts(warehouse).read(), "last_calm", "alert_since"
            )[0],
            months_read,
        )

    monkeypatch.setattr(Table, "read", read_and_record_months)
    assert ingest_and_track_reads(
        (1, 0, 0.1), (2, 40, 0.9), (3, 70, 0.2), (4, 100, 0.9)
    ) == (day(70), day(100), [])
    assert ingest_and_track_reads((5, 35, 0.3), (6, 101, 0.9)) == (
        day(70),
        day(100),
        [],
    )
    assert ingest_and_track_reads((7, 80, 0.9)) == (day(70), day(80), [202503, 202504])
    assert ingest_and_track_reads((8, 70, 0.9)) == (
        day(35),
        day(40),
        [202501, 202502, 202503, 202504],
    )


def test_live_inbox_resumes_from_replayed_state(spark, few_tables, warehouse, deliver):
    replayed_rows = collect_sorted_rows(
        alerts.stream_risk_alerts(
            spark, few_tables, warehouse.folder.path, deliveries=1
        )
    )
    deliver(
        "alerts",
        "prediction_log",
        [{"prediction_id": 0, "ticker": "~", "prediction_date": day(0), "score": 0.9}],
    )
    assert collect_sorted_rows(warehouse.read("open_alerts").drop("last_calm")) == [
        *replayed_rows,
        ("~", day(0), 0.9, True, day(0)),
    ]


def test_statement_ledger_survives_restart_and_rerun_writes_nothing(
    spark, tmp_path, warehouse
):
    bodies = [
        '{"quarterlyReports": [{}, 1]}',
        "[{}]",
        '{"Note": "no"}',
        '{"quarterlyReports": [',
        "7",
        None,
    ]
    rows = [
        {"response_id": response_id, "report_kind": "balance_sheet", "body": body}
        for response_id, body in enumerate(bodies)
    ]
    landing_dir = write_landing(tmp_path, statement_responses=rows)
    ledger_rows = collect_sorted_rows(
        statements.stream_statements_resume(spark, landing_dir, warehouse.folder.path)
    )
    assert [row[3:5] for row in ledger_rows] == [
        (2, "loaded"),
        *[(0, "empty")] * 2,
        *[(0, "unreadable")] * 3,
    ]
    assert {row[5] for row in ledger_rows} == {1, 2}

    last_write_time = statements.statement_ledger(warehouse).written_at()
    assert (
        collect_sorted_rows(
            statements.stream_statements_resume(
                spark, landing_dir, warehouse.folder.path
            )
        )
        == ledger_rows
    )
    assert statements.statement_ledger(warehouse).written_at() == last_write_time
