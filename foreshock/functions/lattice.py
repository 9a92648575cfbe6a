"""Exact distribution of the two-sample Kolmogorov-Smirnov statistic, computed from lattice paths (Hodges, 1958).

Traverse the pooled values in sorted order, stepping right for each of the m values in the first sample and up for each
of the n in the second. All paths to (m, n) are equally likely. A path's *gap*, the maximum of |i n - j m| over its
points (i, j), equals m n times the statistic. Path counts would overflow doubles, so each point instead stores the
fraction of paths to it that have reached the gap (Viehmann, 2021). This also preserves full precision for very small
p-values.
"""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TEST_BATCH_SIZE = 128
_LOG_UNDERFLOW_THRESHOLD = -750


def gap_tails(first: pd.Series, second: pd.Series, gaps: pd.Series) -> pd.Series:
    """Return the fraction of paths that reach each test's gap, given the sample sizes ``first`` and ``second``."""
    unique_tests, inverse = np.unique(
        np.array([gaps, first, second], np.int64), axis=1, return_inverse=True
    )
    gap, m, n = unique_tests
    # Reaching the gap implies that one sample deviates at least this much from the true distribution.
    # Skip tests for which the resulting bound (Massart, 1990) underflows to 0 in double precision.
    log_bound = -2 * (gap / (m * np.sqrt(n) + n * np.sqrt(m))) ** 2
    p_values = (gap <= 0).astype(float)
    pending_indices = np.flatnonzero((gap > 0) & (log_bound > _LOG_UNDERFLOW_THRESHOLD))
    for start in range(0, len(pending_indices), _TEST_BATCH_SIZE):
        batch_indices = pending_indices[start : start + _TEST_BATCH_SIZE]
        p_values[batch_indices] = _sweep_lattice_diagonals(
            *unique_tests[:, batch_indices, None]
        )
    return pd.Series(p_values[inverse])


def _sweep_lattice_diagonals(
    gap: np.ndarray, m: np.ndarray, n: np.ndarray
) -> np.ndarray:
    """Compute p-values for column vectors of tests, one diagonal at a time, visiting only the band within the gap."""
    total = m + n
    band = np.arange((2 * gap // total).max() + 1)
    band_start = -gap // total + 1
    reach_probs = np.ones((len(gap), len(band) + 2))
    p_values = np.ones(len(gap))
    reach_probs[:, 1:-1] = band_start + band != 0
    for step in range(1, total.max() + 1):
        prev_band_start = band_start
        band_start = (step * m - gap) // total + 1
        prev_probs = np.where(
            band_start > prev_band_start, reach_probs[:, 1:], reach_probs[:, :-1]
        )
        right_steps = band_start + band
        left_weight = np.clip(right_steps / step, 0, 1)
        probs = left_weight * prev_probs[:, :-1] + (1 - left_weight) * prev_probs[:, 1:]
        reach_probs[:, 1:-1] = np.where(right_steps * total - step * m >= gap, 1, probs)
        finished = np.flatnonzero(total == step)
        p_values[finished] = probs[finished, (m - band_start)[finished, 0]]
    return p_values


def exact_tail_probability(first: Column, second: Column, gap: Column) -> Column:
    """Apply ``gap_tails`` to non-null columns.

    The UDF is marked nondeterministic so that Spark does not re-evaluate it for every reference to its result.
    """
    return F.pandas_udf(gap_tails, "double").asNondeterministic()(first, second, gap)
