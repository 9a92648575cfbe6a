"""The label table: layoff notices with their employer resolved to a ticker."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foreshock.operators.fingerprint import fingerprint
from foreshock.operators.tally import RowCounter
from foreshock.plans.employers.matching import resolve_employers
from foreshock.plans.employers.register import resolve_by_register
from foreshock.plans.ingest.notices import notices_table
from foreshock.schemas import LABELS_SCHEMA
from foreshock.sources.landing import Landing
from foreshock.stores.history import find_changed_inputs
from foreshock.stores.table import Table
from foreshock.stores.warehouse import Warehouse

log = logging.getLogger(__name__)


def notice_labels(
    notices: DataFrame, companies: DataFrame, register: Table | None = None
) -> DataFrame:
    """Return one label per notice. Unresolved notices are kept with a null ticker, so that coverage can be measured.

    If a match ``register`` is given, its cached results are reused instead of comparing the same names again.
    """
    resolve = partial(resolve_by_register, register) if register else resolve_employers
    resolved_df = resolve(notices.drop("state_code", "sightings"), companies)
    return resolved_df.withColumn(
        "employees_affected", F.col("employees_affected").cast("double")
    ).select(*LABELS_SCHEMA.names)


def write_labels(table: Table, labels: DataFrame, notes: dict | None = None) -> None:
    """Overwrite the table unless ``labels`` is empty, and log the matched and unresolved counts."""
    counter = RowCounter(
        labels, matched=F.count("ticker"), other=F.count_if(F.isnull("ticker"))
    )
    table.replace_unless_empty(counter.rows, notes)
    log.info("Notices: %(matched)d matched, %(other)d unresolved", counter.counts())


def fingerprint_label_inputs(companies: DataFrame) -> dict[str, str]:
    """Return fingerprints of the label inputs other than the notices."""
    return {"universe": fingerprint(companies)}


def update_labels(
    table: Table,
    notices: DataFrame,
    companies: DataFrame,
    register: Table | None = None,
) -> None:
    """Resolve unlabelled notices incrementally, or recompute all labels if the companies have changed.

    A newly added company may be a better match for an old notice than its current one.
    """
    fingerprints = fingerprint_label_inputs(companies)
    if not table.is_readable() or find_changed_inputs(table, fingerprints):
        labels = notice_labels(notices, companies, register)
    else:
        labels = table.read().join(notices, "first_notice_id", "left_semi")
        unlabelled_df = notices.join(table.read(), "first_notice_id", "left_anti")
        if not unlabelled_df.isEmpty():
            labels = labels.unionByName(
                notice_labels(unlabelled_df, companies, register)
            )
    write_labels(table, labels, fingerprints)


def notice_labels_build(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resolve the landed notices and write the label table. If there are no notices, existing labels are kept."""
    landing = Landing(spark, input_dir)
    table = Warehouse(spark, output_dir).labels
    write_labels(
        table, notice_labels(notices_table(landing), landing.table("companies"))
    )
    return table.read()


def resolution_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report per state how many notices resolve to a tracked company, and how many of those are usable as labels."""
    landing = Landing(spark, input_dir)
    resolved_df = resolve_employers(notices_table(landing), landing.table("companies"))
    is_matched = F.col("ticker").isNotNull()
    return resolved_df.groupBy(
        F.coalesce("state_code", F.lit("unknown")).alias("state_code")
    ).agg(
        F.count("*").alias("notices"),
        F.count_if(is_matched).alias("matched"),
        F.count_if(is_matched & F.col("event_date").isNotNull()).alias("usable_labels"),
        F.count_distinct("ticker").alias("tickers"),
        (100 * F.count_if(is_matched) / F.count("*")).alias("match_pct"),
        F.coalesce(
            F.sum(F.when(~is_matched, F.col("employees_affected"))), F.lit(0)
        ).alias("unmatched_employees"),
    )
