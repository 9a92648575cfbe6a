"""Backfill classification metrics as of each past date, without duplicating the input rows per date."""

from collections.abc import Callable, Iterator, Sequence
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foreshock.functions.numeric import safe_divide
from foreshock.operators.metrics import FLAG_THRESHOLD, score_counts
from foreshock.schemas import DATE, DOUBLE, schema_of

_COUNTS = ("positives", "negatives", "hits", "false_alarms", "wins")
_STATE_SCHEMA = schema_of(
    lowest_score=DOUBLE, cutoff=DATE, **dict.fromkeys(_COUNTS, DOUBLE)
)

Batches = Iterator[pd.DataFrame]


def compute_cumulative_metrics(
    scored_df: DataFrame,
    group_cols: Sequence[str],
    date_col: str,
    cutoffs: Sequence[date],
) -> DataFrame:
    """Compute counts, precision, recall and exact ROC AUC per group and ``cutoff``, over rows dated on or before it.

    Rows are sorted once by score and processed in small slices. Each slice is replayed in date order to count its
    concordant pairs (``wins``), where a positive outscores a negative. Pairs across slices are derived from the
    slices' class counts alone.
    """
    counts_df = score_counts(scored_df, [*group_cols, date_col]).withColumn(
        date_col, F.unix_date(date_col)
    )
    sorted_df = counts_df.repartitionByRange(*group_cols, "score").sortWithinPartitions(
        *group_cols, "score"
    )
    schema = StructType([*counts_df.select(*group_cols).schema, *_STATE_SCHEMA])
    states_df = sorted_df.mapInPandas(
        _make_slice_replayer(list(group_cols), date_col, sorted(cutoffs)), schema
    )

    lower_slices_window = (
        Window.partitionBy(*group_cols, "cutoff")
        .orderBy("lowest_score")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cross_slice_pairs = F.col("positives") * F.coalesce(
        F.sum("negatives").over(lower_slices_window), F.lit(0.0)
    )
    positives, negatives, true_positives, false_positives, concordant_pairs = (
        F.sum(name) for name in _COUNTS
    )
    return (
        states_df.withColumn("wins", F.col("wins") + cross_slice_pairs)
        .groupBy(*group_cols, "cutoff")
        .agg(
            (positives + negatives).cast("long").alias("cases"),
            positives.cast("long").alias("positives"),
            safe_divide(true_positives, true_positives + false_positives).alias(
                "precision"
            ),
            safe_divide(true_positives, positives).alias("recall"),
            safe_divide(concordant_pairs, positives * negatives).alias("roc_auc"),
        )
    )


def _make_slice_replayer(
    group_cols: list[str], date_col: str, cutoffs: list[date]
) -> Callable[[Batches], Batches]:
    cutoff_days = np.array(cutoffs, "datetime64[D]").astype(int)

    def replay_slice(pdf: pd.DataFrame) -> pd.DataFrame:
        scores, ranks = np.unique(pdf["score"].to_numpy(), return_inverse=True)
        flagged = slice(np.searchsorted(scores, FLAG_THRESHOLD), None)
        first_cutoff_idx = np.searchsorted(cutoff_days, pdf[date_col].to_numpy())
        rows_by_cutoff = pd.Series(first_cutoff_idx).groupby(first_cutoff_idx).indices
        label_counts = pdf[["positives", "negatives"]].to_numpy(float)
        positives, negatives = np.zeros((2, len(scores)))
        states = np.zeros((len(cutoffs), len(_COUNTS)))
        for cutoff_idx, new_rows in sorted(rows_by_cutoff.items()):
            np.add.at(positives, ranks[new_rows], label_counts[new_rows, 0])
            np.add.at(negatives, ranks[new_rows], label_counts[new_rows, 1])
            concordant_pairs = (positives * (negatives.cumsum() - negatives / 2)).sum()
            states[cutoff_idx:] = (
                positives.sum(),
                negatives.sum(),
                positives[flagged].sum(),
                negatives[flagged].sum(),
                concordant_pairs,
            )
        key_values = {name: pdf[name].iloc[0] for name in group_cols} | {
            "lowest_score": scores[0],
            "cutoff": cutoffs,
        }
        return pd.DataFrame(key_values | dict(zip(_COUNTS, states.T, strict=True)))

    def replay_slices(batches: Batches) -> Batches:
        carryover_pdf = None
        for batch in batches:
            pdf = pd.concat([carryover_pdf, batch], ignore_index=True)
            # Carry over the last score's rows: the next batch may continue that score, and ties must share a slice.
            is_last_score = (
                pdf[[*group_cols, "score"]] == pdf[[*group_cols, "score"]].iloc[-1]
            ).all(axis=1)
            yield from (
                replay_slice(group)
                for _, group in pdf[~is_last_score].groupby(group_cols)
            )
            carryover_pdf = pdf[is_last_score]
        if carryover_pdf is not None:
            yield replay_slice(carryover_pdf)

    return replay_slices
