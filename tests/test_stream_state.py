"""Tests for stateful streams backed by Spark's state store. Rows are synthetic."""

import json
import os
import threading
import time
import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from foreshock.schemas import DATE, LONG, STRING, schema_of
from foreshock.specs import build_spec_query
from foreshock.stores import table
from foreshock.stores.upserts import UpsertTable
from foreshock.streaming import prices
from foreshock.streaming.audit import delivery_outcomes, stream_delivery_audit
from foreshock.streaming.follow import follow_inbox
from foreshock.streaming.state import FactStore
from foreshock.workspace import create_literal_df
from tests.support import (
    assert_matches_sql,
    day,
    build_landing_table,
    timestamp_at,
    collect_sorted_rows,
)


def make_bar(
    bar_id: int, trade_day: float, fetch_day: float, ticker: str | None = "A"
) -> dict:
    timestamps = {
        "bar_time": timestamp_at(trade_day),
        "fetched_at": timestamp_at(fetch_day),
    }
    return {
        "bar_id": bar_id,
        "ticker": ticker,
        "close_price": float(bar_id),
        **timestamps,
    }


@pytest.fixture
def inbox(tmp_path) -> Path:
    (folder := tmp_path / "inbox").mkdir()
    return folder


@pytest.fixture
def deliver(spark, few_tables, warehouse, inbox):
    """Return a function that writes bars to an inbox file of a given age and runs the price stream until caught up."""

    def write_and_process(bars: list[dict], age_days: int = 0) -> None:
        path = inbox / f"{uuid.uuid4().hex}.parquet"
        modified_at = time.time() - age_days * 86_400
        pq.write_table(build_landing_table("price_bars", bars), path)
        os.utime(path, (modified_at, modified_at))
        follow_inbox(spark, few_tables, warehouse.folder.path, "prices", str(inbox))

    return write_and_process


def test_delivery_audit_reconciles_with_source_row_counts(spark, few_tables, warehouse):
    audit_df = stream_delivery_audit(
        spark, few_tables, warehouse.folder.path, deliveries=2
    )
    assert_matches_sql(audit_df, build_spec_query("delivery_outcomes"), few_tables)
    for feed, row_count in collect_sorted_rows(
        audit_df.groupBy("feed").sum("n_rows").toDF("feed", "rows")
    ):
        assert row_count == pq.read_metadata(f"{few_tables}/{feed}.parquet").num_rows
    assert_matches_sql(
        warehouse.read("daily_mentions"), build_spec_query("daily_mentions"), few_tables
    )
    assert_matches_sql(
        warehouse.read("current_closes"),
        build_spec_query("corrected_closes"),
        few_tables,
    )


def test_micro_batch_reads_no_history_and_writes_only_changed_rows(
    spark, warehouse, deliver
):
    deliver([make_bar(i, 10, 11, f"T{i}") for i in range(500)])
    original_contents = {
        path: path.read_bytes()
        for path in Path(warehouse.folder.path).rglob("*.parquet")
    }
    for path in original_contents:
        path.write_bytes(b"")
    late_file_bars = [
        make_bar(7, 10, 11, "T7"),
        make_bar(500, 10, 12, "T3"),
        make_bar(501, 2, 12),
        make_bar(502, 10, 12, None),
    ]
    deliver(late_file_bars, age_days=30)
    new_files = set(
        Path(warehouse.folder.path, "current_closes").rglob("*.parquet")
    ) - set(original_contents)
    assert sum(pq.read_metadata(path).num_rows for path in new_files) == 1

    for path, content in original_contents.items():
        path.write_bytes(content)
    closes_df = warehouse.read("current_closes")
    assert closes_df.count() == 500 and collect_sorted_rows(
        closes_df.where("versions > 1")
    ) == [("T3", day(10), 500, 500.0, 2)]
    outcomes = collect_sorted_rows(
        delivery_outcomes(spark, warehouse.folder.path), "outcome", "n_rows"
    )
    assert outcomes == [
        ("counted", 501),
        ("incomplete", 1),
        ("repeated", 1),
        ("too_late", 1),
    ]

    provider_key = "spark.sql.streaming.stateStore.providerClass"
    offset_metadata = (
        Path(warehouse.folder.path, "current_closes/stream/offsets/1")
        .read_text()
        .splitlines()[1]
    )
    assert (
        "RocksDB" in json.loads(offset_metadata)["conf"][provider_key]
        and spark.conf.get(provider_key, None) is None
    )


@pytest.mark.parametrize(
    "store, write, is_done",
    [
        (FactStore, "publish", False),
        (UpsertTable, "upsert", False),
        (UpsertTable, "upsert", True),
    ],
)
def test_exactly_once_after_failure_at_either_write(
    warehouse, deliver, monkeypatch, store, write, is_done
):
    original_write = getattr(store, write)

    def failing_write(*args):
        if is_done:
            original_write(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(store, write, failing_write)
        deliver([make_bar(1, 10, 11), make_bar(2, 1, 12)])
    deliver([make_bar(1, 10, 11), make_bar(2, 1, 12), make_bar(3, 10, 13)])
    closes_table = prices.current_closes(warehouse)
    assert collect_sorted_rows(closes_table.read(), "bar_id", "versions") == [(3, 2)]
    assert [
        closes_table.notes()[outcome] for outcome in ("counted", "repeated", "too_late")
    ] == [2, 2, 1]


def test_job_terminates_when_either_query_stops(spark, few_tables, warehouse, inbox):
    args = (spark, few_tables, warehouse.folder.path, "prices", str(inbox), 1)
    (
        job_thread := threading.Thread(target=follow_inbox, args=args, daemon=True)
    ).start()
    while job_thread.is_alive() and len(spark.streams.active) < 2:
        time.sleep(0.1)
    spark.streams.active[0].stop()
    job_thread.join(60)
    assert not job_thread.is_alive() and not spark.streams.active


def test_upsert_replaces_rows_and_compaction_drops_superseded_versions(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(table, "FOLDERS_PER_MONTH", 2)
    schema = schema_of(ticker=STRING, day=DATE, value=LONG)
    upsert_table = UpsertTable(
        warehouse.folder / "values", schema, ["ticker", "day"], "day"
    )
    assert upsert_table.read().isEmpty()
    for version, rows in [
        (0, [("A", day(0), 1), ("B", day(0), 2)]),
        *[(1, [("A", day(0), None)])] * 2,
    ]:
        upsert_table.upsert(create_literal_df(spark, rows, schema), version)
    assert (
        collect_sorted_rows(upsert_table.read())
        == collect_sorted_rows(warehouse.read("values"))
        == [("A", day(0), None), ("B", day(0), 2)]
    )
    assert table.Table.stored_at(upsert_table.folder).read().count() == 2
