"""Tests for diffing two versions of a table. The inline rows are synthetic."""

import math
from datetime import date

import pytest

from foreshock import defaults
from foreshock.operators.diff import diff_values
from foreshock.plans.features import revisions
from foreshock.schemas import DOUBLE, INT, MATRIX_SCHEMA, STRING, schema_of
from foreshock.stores.feature_store import BASELINE, CURRENT
from foreshock.workspace import create_literal_df
from tests.support import assert_matches_sql, collect_sorted_rows


def test_diff_detects_each_change_type_in_both_directions(spark):
    schema = schema_of(key=STRING, old=DOUBLE, change=INT)
    before = [
        ("a", 1.0, 0),
        ("b", None, 1),
        ("c", 1.0, None),
        ("gone", 2.0, 1),
        ("nan", math.nan, 1),
        (None, 1.0, 1),
    ]
    after = [
        ("a", 1.5, 1),
        ("b", 2.0, None),
        ("c", 1.75, None),
        ("new", None, None),
        ("nan", math.nan, 1),
    ]
    before_df = create_literal_df(spark, before, schema)
    after_df = create_literal_df(spark, [*after, (None, math.inf, 1)], schema)
    expected = [
        (None, "old", "revised", 1.0, math.inf),
        ("a", "change", "revised", 0.0, 1.0),
        ("b", "change", "cleared", 1.0, None),
        ("b", "old", "filled", None, 2.0),
        ("c", "old", "revised", 1.0, 1.75),
        ("gone", "row", "removed", None, None),
        ("new", "row", "added", None, None),
    ]
    assert (
        collect_sorted_rows(
            diff_values(before_df, after_df, ["key"], ["old", "change"], tolerance=0.5)
        )
        == expected
    )
    inverse_change = {
        "added": "removed",
        "removed": "added",
        "filled": "cleared",
        "cleared": "filled",
        "revised": "revised",
    }
    expected_reversed = [
        (key, name, inverse_change[change], new, old)
        for key, name, change, old, new in expected
    ]
    assert (
        collect_sorted_rows(
            diff_values(after_df, before_df, ["key"], ["old", "change"], tolerance=0.5)
        )
        == expected_reversed
    )
    assert diff_values(
        after_df, after_df.repartition(3), ["key"], ["old", "change"]
    ).isEmpty()


def test_snapshot_diff_after_a_month_of_new_data_matches_reference_sql(
    spark, odd_tables, warehouse
):
    store = warehouse.features
    output_dir = warehouse.folder.path
    current_version_id = store.publish(
        create_literal_df(spark, [], MATRIX_SCHEMA), date(2025, 8, 1)
    ).version_id
    changes = revisions.snapshot_diff(spark, odd_tables, output_dir)
    assert_matches_sql(changes, revisions.MATRIX_CHANGES_SQL, odd_tables)
    assert_matches_sql(
        revisions.summarise_revisions(changes),
        revisions.REVISION_SUMMARY_SQL,
        odd_tables,
    )
    assert {"added", "revised"} <= {
        change for (change,) in collect_sorted_rows(changes, "change")
    }

    old, new, _ = store.versions()
    assert (old.day, new.day) == (defaults.PREVIOUS_RUN_DATE, defaults.RUN_DATE)
    assert (
        store.pointer(CURRENT).name
        == store.pointer(BASELINE).name
        == current_version_id
    )
    assert revisions.compare_snapshots(spark, output_dir, new.id, new.id).isEmpty()
    assert (
        revisions.compare_snapshots(
            spark, output_dir, new.id, current_version_id
        ).count()
        == store.read_version(new.id).count()
    )
    with pytest.raises(FileNotFoundError, match="no snapshot"):
        revisions.compare_snapshots(spark, output_dir, old.id, "20250101_00000000")
