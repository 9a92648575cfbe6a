"""Tests for the persisted register of employer name matches. All names are synthetic."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from foreshock.plans.employers import register
from foreshock.plans.employers.register import (
    employer_matches_refresh,
    get_match_register,
    resolve_by_register,
)
from foreshock.schemas import LANDING_SCHEMAS, STRING, schema_of
from foreshock.specs import build_spec_query
from foreshock.workspace import create_literal_df
from tests import brute_force
from tests.support import assert_matches_sql, collect_sorted_rows

NAMES = ["marlowex", "marlowix", "tendrila", "zuzuzuzu", "", None]
MARLOW = (5, "M", "marlowax")
TENDRIL = (6, "T", "tendrila")


def reference_best_match(
    name: str | None, companies: list[tuple], cutoff: int
) -> tuple:
    ranked = sorted(
        (-brute_force.similarity(name or "", company_name), company_id, ticker)
        for company_id, ticker, company_name in companies
    )
    return (
        (ranked[0][2], -ranked[0][0])
        if ranked and -ranked[0][0] >= cutoff
        else (None, None)
    )


@pytest.fixture
def searches_for(spark, warehouse, monkeypatch):
    """Provide a function that resolves names and checks the result against a brute-force reference.

    The function returns the names and targets passed to each similarity search.
    """
    original_search = register.similar_to_targets
    search_calls = []

    def search_spy(texts, targets, cutoff):
        search_calls.append(
            tuple(
                [text for (text,) in collect_sorted_rows(df, "text")]
                for df in (texts, targets)
            )
        )
        return original_search(texts, targets, cutoff)

    def resolve_and_verify(
        names: list[str | None], companies: list[tuple], cutoff: int = 80
    ) -> list[tuple]:
        search_calls.clear()
        names_df = create_literal_df(
            spark, [(name,) for name in names], schema_of(company=STRING)
        )
        companies_df = create_literal_df(spark, companies, LANDING_SCHEMAS["companies"])
        resolved_rows = collect_sorted_rows(
            resolve_by_register(
                get_match_register(warehouse), names_df, companies_df, cutoff
            )
        )
        assert len(resolved_rows) == len(names)
        assert set(resolved_rows) == {
            (name, *reference_best_match(name, companies, cutoff)) for name in names
        }
        return search_calls

    monkeypatch.setattr(register, "similar_to_targets", search_spy)
    return resolve_and_verify


def test_searches_only_changed_names_and_companies(warehouse, searches_for):
    untracked_names = ["marlowex", "marlowix", "zuzuzuzu"]
    tracked_names = ["marlowax", "tendrila"]
    assert searches_for(NAMES, [MARLOW, TENDRIL]) == [(untracked_names, tracked_names)]
    initial_write_time = get_match_register(warehouse).written_at()
    assert searches_for(NAMES * 2, [MARLOW, TENDRIL]) == []
    assert get_match_register(warehouse).written_at() == initial_write_time

    # The new company ties on similarity and wins on its lower ID. Stored names outside this request are rematched too.
    tied_company = (1, "R", "marlowox")
    search_calls = searches_for(["tendrilo"], [MARLOW, TENDRIL, tied_company])
    assert search_calls == [
        (["tendrilo"], ["marlowax", "marlowox", "tendrila"]),
        (untracked_names, ["marlowox"]),
    ]
    assert searches_for(NAMES, [MARLOW, TENDRIL, tied_company]) == []

    # Remove the tied company and change another company's ticker.
    search_calls = searches_for([*NAMES, "tendrilo"], [MARLOW, (6, "U", "tendrila")])
    assert search_calls == [
        (["marlowex", "marlowix", "marlowox", "tendrilo"], tracked_names),
        (["zuzuzuzu"], ["tendrila"]),
    ]


def test_cutoff_change_or_corrupt_file_triggers_full_rebuild(warehouse, searches_for):
    full_search = [(["marlowex"], ["marlowax"])]
    assert searches_for(["marlowex"], [MARLOW], cutoff=90) == full_search
    assert searches_for(["marlowex"], [MARLOW]) == full_search
    for path in Path(urlparse(get_match_register(warehouse).folder.path).path).rglob(
        "*.parquet"
    ):
        path.write_bytes(b"broken")
    assert searches_for(["marlowex"], [MARLOW]) == full_search


def test_initial_refresh_matches_spec_query(spark, odd_tables):
    assert_matches_sql(
        employer_matches_refresh(spark, odd_tables),
        build_spec_query("employer_matches"),
        odd_tables,
    )
