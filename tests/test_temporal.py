"""Tests for as-of joins, forward filling and trailing windows."""

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from foreshock import schemas
from foreshock.operators.rolling import (
    get_trailing_rows,
    log_return,
    rolling_mean,
    rolling_volatility,
)
from foreshock.operators.temporal import (
    AsOfSource,
    asof_join,
    asof_join_shared,
    densify_daily,
    forward_fill_daily,
)
from foreshock.plans.features import matrix
from foreshock.plans.features.alignment import forward_label, next_event_source
from foreshock.plans.features.staging import Sources
from foreshock.workspace import create_empty_df
from tests.support import day, collect_sorted_rows


@pytest.mark.parametrize("direction", ["backward", "forward", "exact"])
@pytest.mark.parametrize("lag", [0, 4])
def test_asof_join_matches_brute_force_search(spark, as_if_large, direction, lag):
    rng = random.Random(7)
    spine_rows = [
        (key, day(n))
        for key in ["a", "b", "c", None]
        for n in rng.sample(range(60), 30)
    ] + [("a", None)]
    source_days = [
        (key, n) for key in ["a", "b", "d", None] for n in rng.sample(range(60), 9)
    ]
    source_rows = [(key, day(n), rng.choice([n, None])) for key, n in source_days]
    source_rows.append(("b", None, 1))

    def find_nearest_match(key, spine_date):
        candidates = [
            row[1:]
            for row in source_rows
            if key and spine_date and row[0] == key and row[1]
        ]
        rows_by_gap = {(spine_date - row[0]).days - lag: row for row in candidates}
        valid_gaps = [
            gap
            for gap in rows_by_gap
            if {"backward": gap >= 0, "forward": gap <= 0, "exact": gap == 0}[direction]
        ]
        return rows_by_gap[min(valid_gaps, key=abs)] if valid_gaps else (None, None)

    source = AsOfSource(
        spark.createDataFrame(source_rows, "key string, dated date, value int"),
        "dated",
        direction,
        lag,
    )
    joined_df = asof_join(
        spark.createDataFrame(spine_rows, "key string, day date"),
        ["key"],
        "day",
        source,
    )
    assert sorted(collect_sorted_rows(joined_df), key=str) == sorted(
        [(*row, *find_nearest_match(*row)) for row in spine_rows], key=str
    )


def test_asof_join_shared_matches_whole_rows_with_unbounded_lookback(spark):
    series_df = spark.createDataFrame(
        [(day(1), 1.0), (day(3), None), (day(5), 5.0)], "dated date, value double"
    )
    spine_df = spark.createDataFrame(
        [(None,), *[(day(n),) for n in (0, 1, 2, 4, 900)]], "day date"
    )
    assert collect_sorted_rows(
        asof_join_shared(spine_df, "day", series_df, "dated")
    ) == [
        (None, None, None),
        (day(0), None, None),
        (day(1), day(1), 1.0),
        (day(2), day(1), 1.0),
        (day(4), day(3), None),
        (day(900), day(5), 5.0),
    ]
    assert (
        asof_join_shared(spine_df, "day", series_df.limit(0), "dated")
        .where("dated IS NULL")
        .count()
        == 6
    )


def test_forward_fill_preserves_nulls_and_stops_at_last_row(spark):
    rows = [("a", day(0), 1), ("a", day(2), None), ("a", day(4), 3), ("b", day(1), 9)]
    filled_df = forward_fill_daily(
        spark.createDataFrame(rows, "key string, dated date, value int"),
        ["key"],
        "dated",
    )
    assert collect_sorted_rows(filled_df, "key", "calendar_date", "value") == [
        *[("a", day(n), value) for n, value in enumerate([1, 1, None, None, 3])],
        ("b", day(1), 9),
    ]


def test_densify_zero_fills_missing_days_and_drops_unknown_keys(spark):
    rows = [("a", day(0), 2), ("a", day(9), 1), ("x", day(0), 5)]
    measures_df = spark.createDataFrame(rows, "key string, day date, n int")
    dense_df = densify_daily(
        spark.createDataFrame([("a",), ("b",)], "key string"),
        [day(0), day(2)],
        "day",
        measures_df,
    )
    assert collect_sorted_rows(dense_df) == [
        ("a", day(0), 2),
        ("a", day(2), 0),
        ("b", day(0), 0),
        ("b", day(2), 0),
    ]


def test_densify_adds_missing_days_after_aggregation(spark, capsys):
    rows = [
        ("a", day(2), 2),
        ("a", day(2), 3),
        ("a", None, 7),
        ("b", day(0), None),
        (None, day(0), 1),
    ]
    measures_df = spark.createDataFrame(rows, "key string, day date, n int")
    entities_df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "key string")
    dense_df = densify_daily(entities_df, [day(0), day(2), day(0)], "day", measures_df)
    expected_sums = {None: (1, 0), "a": (0, 5), "b": (0, 0)}
    assert collect_sorted_rows(dense_df) == [
        (key, day(2 * i), n)
        for key, sums in expected_sums.items()
        for i, n in enumerate(sums)
    ]
    assert densify_daily(entities_df, [], "day", measures_df).isEmpty()
    dense_df.explain()
    plan_after_explode, _ = capsys.readouterr().out.split("Generate")
    assert (
        "Aggregate" not in plan_after_explode and "Exchange" not in plan_after_explode
    )


def test_forward_label_covers_day_0_to_day_90_inclusive(spark):
    spine_df = spark.createDataFrame(
        [("a", day(n)) for n in (9, 10, 100, 101)], "ticker string, trade_date date"
    )
    rows = [("a", day(100)), ("a", day(100)), (None, day(9)), ("a", None)]
    events_df = spark.createDataFrame(rows, "ticker string, event_date date")
    labelled_df = asof_join(
        spine_df, ["ticker"], "trade_date", next_event_source(events_df)
    ).select("trade_date", forward_label())
    assert [label for _, label in collect_sorted_rows(labelled_df)] == [0, 1, 1, 0]


def test_trailing_windows_are_row_based_and_match_pandas(spark):
    rng = random.Random(3)
    prices = [
        rng.choice([None, 0.0, -2.0]) if rng.random() < 0.1 else rng.uniform(5, 9)
        for _ in range(80)
    ]
    sparse_rows = [("a", day(3 * n), price) for n, price in enumerate(prices)]
    series_df = spark.createDataFrame(sparse_rows, "key string, day date, p double")
    actual_df = series_df.withColumn("r", log_return("p", ["key"], "day")).select(
        "day",
        rolling_mean("p", ["key"], "day", 7),
        *[rolling_volatility("r", ["key"], "day", n) for n in (7, 21)]
    )
    closes = pd.Series(prices, dtype=float)
    returns = np.log(closes.where(closes > 0)).diff()
    volatilities = [
        returns.rolling(window, min_periods).std() * math.sqrt(252)
        for window, min_periods in [(7, 3), (21, 10)]
    ]
    expected = np.column_stack([closes.rolling(7, min_periods=1).mean(), *volatilities])
    np.testing.assert_allclose(
        np.array([row[1:] for row in collect_sorted_rows(actual_df)], float),
        expected,
        atol=1e-9,
    )
    assert collect_sorted_rows(
        get_trailing_rows(series_df, ["key"], "day", 2).select(F.col("day"))
    ) == [(day(234),), (day(237),)]


def test_feature_matrix_filters_zero_sentiment_before_join_and_zero_fills_after(
    spark, monkeypatch
):
    nonzero_by_day = {1: (-0.5, 0.0, 0.0), 3: (0.0, 0.25, 0.0), 5: (0.0, 0.0, 2.0)}
    zero_or_missing_by_day = {
        0: (0.0, 0.0, 0.0),
        2: (0.0, 0.0, 0.0),
        4: (None, math.nan, 0.0),
    }
    sentiment_df = spark.createDataFrame(
        [
            ("a", day(n), *values)
            for n, values in (nonzero_by_day | zero_or_missing_by_day).items()
        ],
        schemas.SENTIMENT_SCHEMA,
    )
    market_df = spark.createDataFrame(
        [("a", day(n), 1.0, None, None, None) for n in range(7)], schemas.MARKET_SCHEMA
    )
    reports_df, macro_df, labels_df = (
        create_empty_df(spark, schema)
        for schema in (
            schemas.FUNDAMENTALS_SCHEMA,
            schemas.MACRO_SCHEMA,
            schemas.LABELS_SCHEMA,
        )
    )
    join_inputs = {}

    def asof_join_spy(spine, by, on, *sources):
        join_inputs.update({source.on: source.rows for source in sources})
        return asof_join(spine, by, on, *sources)

    monkeypatch.setattr(matrix, "asof_join", asof_join_spy)
    matrix_df = matrix.feature_matrix(
        Sources(market_df, reports_df, sentiment_df, macro_df, labels_df)
    )
    expected = [(day(n), *nonzero_by_day.get(n, (0.0, 0.0, 0.0))) for n in range(7)]
    assert (
        collect_sorted_rows(matrix_df, "trade_date", *schemas.SENTIMENT_FEATURES)
        == expected
    )
    assert collect_sorted_rows(join_inputs["run_date"], "run_date") == [
        (day(n),) for n in nonzero_by_day
    ]
