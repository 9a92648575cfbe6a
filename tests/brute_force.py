"""Brute-force reference implementations of the operators."""

from collections.abc import Hashable, Iterable, Sequence
from itertools import accumulate, combinations
from math import comb

import numpy as np


def lcs_length(first: str, second: str) -> int:
    row = [0] * (len(second) + 1)
    for first_char in first:
        prev_row, row = row, [0]
        for j, second_char in enumerate(second):
            row.append(
                prev_row[j] + 1
                if first_char == second_char
                else max(row[-1], prev_row[j + 1])
            )
    return row[-1]


def similarity(first: str, second: str) -> float:
    return 200 * lcs_length(first, second) / (len(first) + len(second))


def min_node_by_component(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def roc_auc(scores: Sequence[float], labels: Sequence[int]) -> float:
    scores = np.asarray(scores)
    is_positive = np.asarray(labels) == 1
    if is_positive.all() or not is_positive.any():
        return 0.0
    return float(
        (np.sign(scores[is_positive, None] - scores[~is_positive]).mean() + 1) / 2
    )


def average_precision(scores: Sequence[float], labels: Sequence[int]) -> float:
    scores, is_positive = np.asarray(scores), np.asarray(labels) == 1
    return float(
        np.mean(
            [is_positive[scores >= score].mean() for score in scores[is_positive]]
            or [0]
        )
    )


def ks_statistic(first: Sequence[float], second: Sequence[float]) -> float:
    first, second = np.sort(first), np.sort(second)
    values = np.concatenate([first, second])
    ecdfs = [
        np.searchsorted(sample, values, side="right") / len(sample)
        for sample in (first, second)
    ]
    return float(np.abs(ecdfs[0] - ecdfs[1]).max())


def enumerate_ks_statistics(m: int, n: int) -> list[int]:
    """Return the Kolmogorov-Smirnov statistic, scaled by m * n, for every split of m + n distinct values."""
    splits = combinations(range(m + n), m)
    return [
        max(map(abs, accumulate(n if value in first else -m for value in range(m + n))))
        for first in splits
    ]


def exact_p_value(m: int, n: int, scaled_statistic: int) -> float:
    """Return the fraction of splits that reach ``scaled_statistic``, counting the complement with exact integers."""
    paths = [1] + [0] * n
    for i in range(m + 1):
        for j in range(n + 1):
            paths[j] = (paths[j] + (j and paths[j - 1])) * (
                abs(i * n - j * m) < scaled_statistic
            )
    return (comb(m + n, m) - paths[n]) / comb(m + n, m)
