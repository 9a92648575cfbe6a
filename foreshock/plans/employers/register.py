"""The match register: a persistent cache of each employer name's best match, so no pair of names is compared twice.

Matching cost is roughly the number of employers times the number of companies, and both change little from day to day.
A cached match is still the best among the companies it was compared with, so only newly added companies can replace it.
A full search is needed only for new names and for names whose matched company has been removed.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foreshock.operators.joins import SkewSafeLookup
from foreshock.operators.similarity import similar_to_targets
from foreshock.plans.employers.matching import (
    MATCH_CUTOFF,
    normalise_for_matching,
    count_employer_names,
    normalise_tracked_names,
)
from foreshock.schemas import DOUBLE, LONG, STRING, schema_of
from foreshock.sources.landing import TableSource, Landing
from foreshock.stores.table import Table
from foreshock.stores.warehouse import Warehouse
from foreshock.workspace import materialize, union_all

# ``text`` and ``target`` are match keys. A tracked name is its own target, and an unmatched name has a null target.
MATCHES_SCHEMA = schema_of(
    text=STRING, target=STRING, company_id=LONG, ticker=STRING, similarity=DOUBLE
)
_COMPANY_COLUMNS = ["target", "company_id", "ticker"]


def get_match_register(warehouse: Warehouse) -> Table:
    """Return the table of all employer names seen so far. It also stores the tracked names, so one write commits both."""
    return warehouse.table("employer_matches", MATCHES_SCHEMA)


def refresh_register(
    register: Table,
    keyed_df: DataFrame,
    companies: DataFrame,
    cutoff: int = MATCH_CUTOFF,
) -> None:
    """Add the ``text`` values of ``keyed_df`` to the register, and update each name's best match among ``companies``.

    A company whose name, ticker or id has changed is treated as a delete plus an insert. The register is rebuilt if it
    is unreadable or was built with a different cutoff. The write is skipped if it is already up to date.
    """
    universe_df = normalise_tracked_names(companies)
    tracked_df = universe_df.withColumns(
        {"target": F.col("text"), "similarity": F.lit(100.0)}
    )
    is_usable = register.is_readable() and register.notes().get("cutoff") == cutoff
    stored_df = register.read(None if is_usable else [])
    new_companies_df = tracked_df.join(
        stored_df, ["text", *_COMPANY_COLUMNS], "left_anti"
    ).select(*universe_df.columns)

    untracked_df = stored_df.join(universe_df, "text", "left_anti")
    still_matched_df = SkewSafeLookup(
        tracked_df.select(*_COMPANY_COLUMNS), _COMPANY_COLUMNS
    ).join(untracked_df.dropna(subset="target"), "left_semi")
    retained_df = materialize(
        untracked_df.where(F.isnull("target")).unionByName(still_matched_df)
    )
    names_df = (
        keyed_df.select("text")
        .union(stored_df.select("text"))
        .where(F.col("text") != "")
    )
    pending_df = materialize(
        names_df.subtract(retained_df.select("text").union(universe_df.select("text")))
    )

    searches = [(pending_df, universe_df)] if not pending_df.isEmpty() else []
    has_new_companies = not new_companies_df.isEmpty()
    if has_new_companies and not retained_df.isEmpty():
        searches.append((retained_df.select("text"), materialize(new_companies_df)))
    if searches or has_new_companies or not is_usable:
        candidate_dfs = [
            similar_to_targets(texts, targets, cutoff) for texts, targets in searches
        ]
        register.replace(
            _select_best_match(
                union_all([tracked_df, retained_df, pending_df, *candidate_dfs])
            ),
            {"cutoff": cutoff},
        )


def _select_best_match(candidates: DataFrame) -> DataFrame:
    sort_key = F.when(
        F.col("target").isNotNull(), F.struct(-F.col("similarity"), "company_id")
    )
    best_match = F.min_by(F.struct(*_COMPANY_COLUMNS, "similarity"), sort_key)
    return (
        candidates.groupBy("text")
        .agg(best_match.alias("best"))
        .select("text", "best.*")
    )


def resolve_by_register(
    register: Table, rows: DataFrame, companies: DataFrame, cutoff: int = MATCH_CUTOFF
) -> DataFrame:
    """Return the same result as ``resolve_employers``, running only the comparisons not cached in ``register``."""
    keyed_df = materialize(rows.withColumn("text", normalise_for_matching("company")))
    refresh_register(register, keyed_df, companies, cutoff)
    matches_df = (
        register.read().dropna(subset="target").select("text", "ticker", "similarity")
    )
    return (
        SkewSafeLookup(matches_df, ["text"])
        .join(keyed_df, "left")
        .select(*rows.columns, "ticker", "similarity")
    )


def employer_matches_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
    companies: TableSource = None,
) -> DataFrame:
    """Refresh the match register and return the best-matching company for each raw employer name.

    Only notices that arrived by ``run_date`` are read. If given, ``companies`` overrides the landed table.
    """
    landing = Landing(
        spark, input_dir, through=run_date, given={"companies": companies}
    )
    names_df = count_employer_names(landing).select("company")
    return resolve_by_register(
        get_match_register(Warehouse(spark, output_dir)),
        names_df,
        landing.table("companies"),
    )
