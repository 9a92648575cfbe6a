"""Tests for deduplication, upserts, skew-safe joins and global ordering."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from foreshock.operators.dedup import (
    deduplicate_latest,
    upsert_rows,
    repeat_rows,
    find_duplicate_keys,
    upsert,
)
from foreshock.operators.fingerprint import fingerprint
from foreshock.operators.joins import SkewSafeLookup, fits_broadcast, salted_join
from foreshock.operators.ordering import (
    build_batch_predicates,
    add_row_numbers,
    running_totals,
)
from tests.support import assert_same_rows, timestamp_at, collect_sorted_rows

ROW_SCHEMA = "id long, key string, kept string, value int"


def test_deduplicate_and_upsert_keep_entire_latest_row(spark):
    df = spark.createDataFrame(
        [(1, "a", "x", 1), (3, "a", "z", None), (2, "a", "y", 2), (4, "b", "w", 4)],
        ROW_SCHEMA,
    )
    assert collect_sorted_rows(deduplicate_latest(df.union(df), ["key"], "id")) == [
        (3, "a", "z", None),
        (4, "b", "w", 4),
    ]
    assert collect_sorted_rows(find_duplicate_keys(df, ["key"])) == [("a", 3)]
    updates_df = spark.createDataFrame([(0, "b", None, 9)], ROW_SCHEMA)
    assert collect_sorted_rows(
        upsert_rows(df.where("id > 2"), updates_df, ["key"])
    ) == [(0, "b", None, 9), (3, "a", "z", None)]


def test_upsert_updates_selected_columns_and_never_matches_null_keys(spark):
    target_df = spark.createDataFrame(
        [(7, "a", "old", 1), (2, None, "old", 2)], ROW_SCHEMA
    )
    batch = [
        (4, "a", "new", 4),
        (5, "a", "new", None),
        (6, None, "new", 6),
        (8, "b", "first", 8),
        (9, "b", "next", 9),
    ]
    updates_df = spark.createDataFrame(batch, ROW_SCHEMA)
    merged_df = upsert(target_df, updates_df, ["key"], "id", refresh=["value"])
    assert collect_sorted_rows(merged_df) == [
        (2, None, "old", 2),
        (6, None, "new", 6),
        (7, "a", "old", None),
        (8, "b", "first", 9),
    ]
    assert collect_sorted_rows(
        upsert(merged_df, updates_df, ["key"], "id", refresh=["value"])
    ) == collect_sorted_rows(merged_df)


def test_repeat_rows_replicates_each_row_by_count(spark):
    counts = {"none": 0, "one": 1, "edge": 10_000, "many": 25_001}
    repeated_df = repeat_rows(
        spark.createDataFrame(list(counts.items()), "key string, n long"), "n"
    )
    assert Counter(key for (key,) in repeated_df.collect()) == Counter(counts)


@pytest.fixture
def skewed(spark):
    join_key = F.when(F.col("id") < 20_000, 0).when(
        F.col("id") > 20_010, F.col("id") % 500
    )
    return spark.range(40_000).withColumn("key", join_key)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    right_df = spark.range(600).select(
        (F.col("id") % 300).alias("key"), F.col("id").alias("value")
    )
    assert_same_rows(
        salted_join(skewed, right_df, ["key"], how, rows_per_piece=1000),
        skewed.join(right_df, "key", how),
    )


def test_salted_join_spreads_hot_key_across_partitions(spark, skewed, as_if_large):
    joined_df = salted_join(
        skewed, spark.range(500).toDF("key"), ["key"], rows_per_piece=1000
    )
    assert (
        joined_df.where("key = 0").select(F.spark_partition_id()).distinct().count() > 3
    )


def test_lookup_is_broadcast_only_when_measured_size_fits_threshold(
    spark, skewed, configure
):
    def get_physical_plan(lookup_df):
        return (
            SkewSafeLookup(lookup_df, ["key"])
            .join(skewed)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )

    configure({"spark.sql.autoBroadcastJoinThreshold": "10k"})
    narrow_df = spark.range(100).toDF("key")
    wide_df = narrow_df.withColumn("text", F.repeat(F.col("key").cast("string"), 500))
    assert fits_broadcast(narrow_df) and not fits_broadcast(wide_df)
    assert "BroadcastHashJoin" in get_physical_plan(
        narrow_df
    ) and "Broadcast" not in get_physical_plan(wide_df)


def test_row_numbers_are_consecutive_across_partitions(spark, as_if_large):
    values = random.Random(1).sample(range(10_000), 3000)
    numbered_df = add_row_numbers(
        spark.createDataFrame([(value,) for value in values], "value int"),
        F.desc("value"),
    )
    assert numbered_df.rdd.getNumPartitions() > 1
    assert collect_sorted_rows(numbered_df) == list(
        enumerate(sorted(values, reverse=True), 1)
    )
    assert add_row_numbers(spark.range(0), "id").count() == 0


def test_running_totals_span_partitions_and_reset_per_group(spark, as_if_large):
    group_sizes = {"a": 5, "b": 2000, "c": 1}
    rows = [
        (group, step, step % 7)
        for group, size in group_sizes.items()
        for step in range(size)
    ]
    totals_df = running_totals(
        spark.createDataFrame(rows, "g string, step int, n long"),
        ["g"],
        F.col("step"),
        ["n"],
    )
    expected_sums = {
        group: list(accumulate(step % 7 for step in range(size)))
        for group, size in group_sizes.items()
    }
    assert collect_sorted_rows(totals_df) == [
        (group, step, n, expected_sums[group][step], expected_sums[group][-1])
        for group, step, n in rows
    ]


def test_ordering_is_stable_after_shuffle_output_loss(spark, as_if_large):
    numbered_df = add_row_numbers(spark.range(5000), F.xxhash64("id"))
    totals_df = running_totals(numbered_df, [], F.col("position"), ["id"])
    rows_before_loss = sorted(totals_df.collect())
    # Simulate executor loss by unregistering its shuffle output, as Spark itself does.
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(totals_df.collect()) == rows_before_loss
    assert [row.running_id for row in rows_before_loss] == list(
        accumulate(row.id for row in rows_before_loss)
    )


@pytest.mark.parametrize(
    "arrivals, kind",
    [
        ([1, 2], "long"),
        ([5, 5], "long"),
        ([1, 2, 3, 50, 900], "long"),
        ([timestamp_at(n / 3) for n in range(9)], "timestamp_ntz"),
    ],
)
def test_batch_predicates_cover_every_row_once_in_order(spark, arrivals, kind):
    df = spark.createDataFrame([(value,) for value in arrivals], f"arrival {kind}")
    batches = [
        collect_sorted_rows(df.where(predicate))
        for predicate in build_batch_predicates(df, "arrival", 3)
    ]
    assert [value for batch in batches for (value,) in batch] == arrivals
    assert sum(map(bool, batches)) >= min(len(set(arrivals)), 2)


def test_fingerprint_depends_only_on_content(spark):
    def fingerprint_rows(rows):
        return fingerprint(
            spark.createDataFrame(rows, "a double, b double").repartition(len(rows))
        )

    rows = [(1.0, None), (2.0, 3.0), (4.0, 5.0)]
    assert fingerprint_rows(rows) == fingerprint_rows(rows[::-1])
    variants = [
        rows[1:],
        [(None, 1.0), *rows[1:]],
        rows + rows[:1] * 2,
        [(1.0, None), (2.0, 5.0), (4.0, 3.0)],
    ]
    assert len({fingerprint_rows(variant) for variant in [rows, *variants]}) == 5
