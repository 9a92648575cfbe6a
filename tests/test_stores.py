"""Tests for tables, snapshots, progress records and guarded reads. Invalid and corrupt files are synthetic."""

import io
import re
import threading
from contextlib import redirect_stdout
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from foreshock.schemas import DATE, INT, STRING, schema_of
from foreshock.sources.guard import MissingColumns, conform_to_schema, read_guarded
from foreshock.sources.landing import Landing
from foreshock.stores import table as table_module
from foreshock.stores.feature_store import BASELINE, CURRENT, version_id
from foreshock.stores.files import Location
from foreshock.stores.history import read_max_date_from_stats, read_watermark
from foreshock.workspace import (
    run_concurrently,
    materialize,
    new_scratch_path,
    get_scratch_root,
    create_literal_df,
)
from tests.support import day, collect_sorted_rows

SCHEMA = schema_of(ticker=STRING, on=DATE, value=INT)
ROWS = [("a", None, 0), ("a", day(0), 1), ("a", day(40), 2)]


@pytest.fixture
def frame(spark):
    return lambda rows: create_literal_df(spark, rows, SCHEMA)


@pytest.fixture
def table(warehouse, frame):
    example_table = warehouse.table("example", SCHEMA, dated_by="on")
    example_table.replace(frame(ROWS))
    return example_table


def corrupt_files(folder: Location, pattern: str) -> None:
    for path in Path(folder.path).rglob(pattern):
        path.write_text("junk")


def test_merge_rewrites_only_affected_month_partitions(table, frame):
    files_before = set(table.read().inputFiles())
    table.merge(
        frame([("b", day(41), 3)]),
        lambda existing_df, updates_df: existing_df.union(updates_df),
        notes={"batch": 4},
    )
    assert collect_sorted_rows(table.read()) == [*ROWS, ("b", day(41), 3)]
    assert len(files_before & set(table.read().inputFiles())) == 2
    assert (table.months(), table.notes()) == ([0, 202501, 202502], {"batch": 4})


def test_failed_write_leaves_table_unchanged(table):
    failing_df = table.read().withColumn(
        "value", F.when(F.col("value") == 2, F.raise_error("stop")).otherwise(9)
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    assert collect_sorted_rows(table.read()) == ROWS


def test_replace_from_same_table_preserves_snapshot_for_existing_readers(table):
    old_df = table.read()
    table.replace(old_df.where("value = 1"))
    assert (collect_sorted_rows(table.read()), collect_sorted_rows(old_df)) == (
        ROWS[1:2],
        ROWS,
    )
    assert len(table.superseded()) == 1


def test_empty_input_does_not_overwrite_table(table, warehouse, frame):
    table.replace_unless_empty(frame([]))
    assert collect_sorted_rows(table.read()) == ROWS
    new_table = warehouse.table("new", SCHEMA)
    new_table.replace_unless_empty(frame([]))
    assert (
        new_table.exists()
        and new_table.read().schema == SCHEMA
        and new_table.read().isEmpty()
    )


def test_repeated_appends_trigger_compaction(table, frame, monkeypatch):
    monkeypatch.setattr(table_module, "FOLDERS_PER_MONTH", 2)
    for value in (5, 6):
        assert table.append(frame([("b", day(1), value)])) == [202501]
    assert table.read().count() == 5 and len(table.read([202501]).inputFiles()) == 1


def test_watermark_is_max_date_or_fallback(table, warehouse, frame):
    assert read_watermark(table, day(100), 30) == day(40)
    other_table = warehouse.table("other", SCHEMA, dated_by="on")
    assert read_watermark(other_table, day(100), 30) == day(70)
    other_table.replace(frame([]))
    assert read_watermark(other_table, day(100), 30) == day(70)
    assert read_watermark(
        warehouse.table("example", schema_of(absent=DATE), "absent"), day(100), 30
    ) == day(70)
    corrupt_files(table.folder, "*.parquet")
    assert read_watermark(table, day(100), 30) == day(70)


def test_watermark_uses_aggregate_pushdown_without_changing_session_config(
    spark, table, frame
):
    with redirect_stdout(io.StringIO()) as plan:
        read_max_date_from_stats(table).explain("formatted")
    assert "PushedAggregation: [MAX(on)]" in plan.getvalue()
    assert spark.conf.get("spark.sql.parquet.aggregatePushdown") == "false"
    table.replace(frame(ROWS[:1]))
    assert read_watermark(table, day(100), 30) == day(70)


def test_progress_is_scoped_to_run_date(spark, warehouse):
    progress = warehouse.progress("load")
    items_df = spark.createDataFrame([("a",), ("b",), ("c",), (None,)], "key string")

    def get_pending_keys(run_date):
        return [
            key
            for (key,) in collect_sorted_rows(
                progress.pending(items_df, "key", run_date)
            )
        ]

    assert get_pending_keys(day(0)) == [None, "a", "b", "c"]
    progress.record(items_df.where("key = 'a'"), day(0))
    progress.record(items_df.where("key = 'b' OR key IS NULL"), day(0))
    assert (get_pending_keys(day(0)), get_pending_keys(day(1))) == (
        [None, "c"],
        [None, "a", "b", "c"],
    )
    progress.record(items_df.where("key = 'c'"), day(1))
    assert get_pending_keys(day(1)) == [None, "a", "b"]
    progress.clear()
    assert get_pending_keys(day(1)) == [None, "a", "b", "c"]


@pytest.mark.parametrize("pattern", ["*.json", "*.parquet"])
def test_corrupt_progress_record_resets_progress(spark, warehouse, caplog, pattern):
    progress = warehouse.progress("load")
    items_df = spark.createDataFrame([("a",)], "key string")
    progress.record(items_df, day(0))
    corrupt_files(progress.table.folder, pattern)
    assert progress.pending(items_df, "key", day(0)).count() == 1
    assert "unreadable" in caplog.text
    progress.record(items_df, day(0))
    assert progress.pending(items_df, "key", day(0)).count() == 0


def test_snapshots_are_versioned_by_date_and_content_hash(warehouse, frame):
    store = warehouse.features
    first = store.publish(frame(ROWS[:2]), day(0))
    second = store.publish(frame(ROWS), day(1))
    files = store.read(CURRENT).inputFiles()
    republished = store.publish(frame(ROWS[::-1]), day(1))
    assert re.fullmatch("20250101_[0-9a-f]{8}", first.version_id)
    assert (first.written, second.written, republished) == (
        True,
        True,
        (second.version_id, False),
    )
    assert store.read(CURRENT).inputFiles() == files
    assert (
        collect_sorted_rows(store.read(BASELINE)),
        collect_sorted_rows(store.read(CURRENT)),
    ) == (ROWS[:2], ROWS)
    assert collect_sorted_rows(
        store.catalog(), "version_id", "row_count", "is_current"
    ) == [
        (first.version_id, 2, False),
        (second.version_id, 3, True),
    ]


def test_version_listing_ignores_partial_writes_and_unrelated_directories(
    warehouse, frame
):
    store = warehouse.features
    published = store.publish(frame(ROWS), day(0))
    partial_version_id = published.version_id.replace("20250101", "20250102")
    for name in (partial_version_id, "notes", "20251399_00000000"):
        (store.location(name) / "part-0.parquet").write_text("junk")
    assert [version.id for version in store.versions()] == [published.version_id]
    assert collect_sorted_rows(store.catalog(), "version_id") == [
        (published.version_id,)
    ]
    assert store.publish(frame(ROWS), day(1)) == (partial_version_id, True)
    assert collect_sorted_rows(store.read(CURRENT)) == ROWS


def test_catalog_filesystem_calls_do_not_grow_with_snapshot_count(
    warehouse, frame, monkeypatch
):
    store = warehouse.features
    calls = []
    original_open = Location._open
    monkeypatch.setattr(
        Location,
        "_open",
        lambda location: calls.append(location) or original_open(location),
    )

    def publish_and_count_catalog_calls(*day_offsets: int) -> int:
        for offset in day_offsets:
            store.publish(
                frame([(f"{i * 7919 % 10007}", day(offset), i) for i in range(5000)]),
                day(offset),
            )
        calls.clear()
        catalog_rows = collect_sorted_rows(store.catalog(), "version_id", "size_mb")
        call_count = len(calls)
        assert catalog_rows == [
            (version.id, round(store.location(version.id).size_bytes() / 1e6, 2))
            for version in store.versions()
        ]
        return call_count

    assert publish_and_count_catalog_calls(0) == publish_and_count_catalog_calls(
        1, 2, 3
    )


def test_external_feature_matrix_is_identified_by_content_hash(
    spark, warehouse, frame, tmp_path
):
    published = warehouse.features.publish(frame(ROWS), day(0))
    frame(ROWS).write.parquet(str(tmp_path / "copy"))
    assert version_id(warehouse.features.pointer(CURRENT)) == published.version_id
    assert version_id(
        Location(spark, str(tmp_path / "copy"))
    ) == published.version_id.replace("20250101", "live")


def test_run_log_is_append_only(warehouse):
    warehouse.run_log.append(
        "first", {"precision": 0.5}, {"folds": 5}, registered_version=3
    )
    warehouse.run_log.append("second", {"recall": 1})
    columns = (
        "metric_id",
        "run_name",
        "registered_version",
        "metric_name",
        "metric_value",
        "parameter_value",
    )
    assert collect_sorted_rows(warehouse.run_log.read(), *columns) == [
        (1, "first", 3, "precision", 0.5, None),
        (2, "first", 3, "folds", None, "5"),
        (3, "second", None, "recall", 1.0, None),
    ]


def test_guarded_read_does_not_modify_source_files(spark, frame, tmp_path, caplog):
    frame(ROWS).withColumn("extra", F.lit(1)).toDF(
        "TICKER", "On", "value", "extra"
    ).write.parquet(f"{tmp_path}/good")
    frame(ROWS).drop("value").write.parquet(f"{tmp_path}/incomplete")
    (tmp_path / "broken").write_text("junk")
    contents_before = {
        path: path.read_bytes() for path in tmp_path.rglob("*") if path.is_file()
    }

    df, is_usable = read_guarded(spark, [f"{tmp_path}/good"], SCHEMA)
    assert is_usable and df.schema == SCHEMA and collect_sorted_rows(df) == ROWS
    for name in ("incomplete", "broken", "absent"):
        df, is_usable = read_guarded(spark, [f"{tmp_path}/{name}"], SCHEMA)
        assert (
            not is_usable
            and df.schema == SCHEMA
            and df.isEmpty()
            and name in caplog.text
        )
    assert contents_before == {
        path: path.read_bytes() for path in tmp_path.rglob("*") if path.is_file()
    }
    with pytest.raises(MissingColumns, match="on, value"):
        conform_to_schema(frame(ROWS).select("ticker"), SCHEMA)


def test_only_unsplittable_files_are_repartitioned(spark, tables, tmp_path):
    entries = pq.read_table(f"{tables}/feed_entries.parquet")
    for rows_per_group, is_repartitioned in [(len(entries), True), (1000, False)]:
        folder = tmp_path / str(rows_per_group)
        folder.mkdir()
        pq.write_table(
            entries, folder / "feed_entries.parquet", row_group_size=rows_per_group
        )
        landing = Landing(spark, str(folder))
        assert (
            landing.spread("feed_entries").sameSemantics(landing.table("feed_entries"))
            != is_repartitioned
        )
        assert landing.spread("feed_entries").count() == len(entries)


def test_scratch_space_uses_configured_checkpoint_dir(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    checkpoints_before = set(Path(root).rglob("rdd-*"))
    assert new_scratch_path(spark, "work").startswith(f"{root}/work-")
    assert materialize(spark.range(3)).count() == 3
    assert len(set(Path(root).rglob("rdd-*")) - checkpoints_before) == 1


def test_concurrent_jobs_inherit_isolated_local_properties(spark):
    sc = spark.sparkContext
    barrier = threading.Barrier(3)

    def run_job(name: str) -> tuple[str, str]:
        sc.setLocalProperty("own", name)
        barrier.wait(timeout=30)
        return sc.getLocalProperty("inherited"), sc.getLocalProperty("own")

    sc.setLocalProperty("inherited", "yes")
    assert run_concurrently(spark, [partial(run_job, name) for name in "abc"]) == [
        ("yes", name) for name in "abc"
    ]


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(cluster_session)
