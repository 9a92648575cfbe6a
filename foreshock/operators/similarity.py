"""Similarity joins of short texts, implemented as equi-joins on signatures.

Similarity is 200 times the length of the longest common subsequence (LCS) divided by the sum of the lengths. Only pairs
that share a signature become candidates. Cheap bounds prune most of them in the join itself, and the rest are scored.

Names are matched in tiles, so their signatures are never shuffled. A frequent word such as 'energy' would make all the
names that contain it candidates for each other, so the tiles defer those names to a fallback join. It counts the target
signatures, and a text with too many candidates from frequent signatures uses its most selective window instead.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foreshock.functions.subsequence import lcs_length
from foreshock.operators.joins import SkewSafeLookup
from foreshock.operators.signatures import (
    LONG_LCS_LENGTH,
    block_signatures,
    letter_signatures,
    sliding_signatures,
    window_cost,
    window_count,
    window_signatures,
    word_signatures,
)
from foreshock.operators.tiles import tiled_similarity_join
from foreshock.workspace import materialize, get_shuffle_partitions, union_all

# The work per signature bucket grows with the product of its two sides, so salting starts at a low threshold.
_TEXTS_PER_SALT = 2_000
# A signature is frequent if more than this many targets share it.
COMMON_TARGETS = 16
# The threshold is this many times higher in a tile, where candidate pairs are not materialized as rows.
_CHEAPER_IN_TILES = 32

_PROFILE_COLUMNS = ["text", "length", "letters"]
# A band is a text combined with a minimum LCS length; it covers the pairs that require that length.
_BAND_COLUMNS = [*_PROFILE_COLUMNS, "common"]


def gram_length(targets: int) -> int:
    """Return the characters per block signature: 4 by default, 5 from 10,000 targets and 6 from 100,000.

    Each extra character roughly doubles the signatures to shuffle and cuts the much cheaper false positives to a third.
    """
    return min(max(int(math.log10(max(targets, 1))) + 1, 4), 6)


def similar_to_targets(
    texts: DataFrame, targets: DataFrame, cutoff: int, exhaustive: bool = True
) -> DataFrame:
    """Return the ``text`` and ``target`` pairs whose ``similarity`` is at least the cutoff.

    Both DataFrames must hold distinct, non-empty values of ``text`` and are read several times. Other columns of
    ``targets`` are passed through. Disabling ``exhaustive`` generates far fewer candidates but misses pairs with typos
    throughout their words.
    """
    if exhaustive:
        pairs_df = _find_similar_pairs(
            texts.select("text"), targets.select("text"), cutoff
        )
    else:
        pairs_df = _scored(
            generate_candidate_pairs(texts, targets.select("text"), cutoff, exhaustive),
            [],
            cutoff,
        )
    passthrough_columns = [name for name in targets.columns if name != "text"]
    return pairs_df.join(targets.withColumnRenamed("text", "target"), "target").select(
        *passthrough_columns, *pairs_df.columns
    )


def _find_similar_pairs(texts: DataFrame, targets: DataFrame, cutoff: int) -> DataFrame:
    """Union the matches from the tiled join, the fallback join for deferred names, and the join for long texts."""
    combined_df = texts.withColumn("is_target", F.lit(False)).union(
        targets.withColumn("is_target", F.lit(True))
    )
    profiles_df = _assign_text_ids(combined_df)
    is_target = F.col("is_target")
    length_counts = {
        (side, length): count
        for side, length, count in profiles_df.groupBy(is_target, "length")
        .count()
        .collect()
    }
    target_counts = {
        length: count for (side, length), count in length_counts.items() if side
    }
    gram = gram_length(sum(target_counts.values()))
    max_target_length = max(target_counts, default=0)

    tiled_df = materialize(
        tiled_similarity_join(
            profiles_df, length_counts, cutoff, gram, _CHEAPER_IN_TILES * COMMON_TARGETS
        )
    )
    match_dfs = [
        tiled_df.dropna().select(
            "text", "target", _similarity(F.col("common")).alias("similarity")
        )
    ]
    deferred_texts_df = tiled_df.where(F.isnull("target")).select("text")
    if not deferred_texts_df.isEmpty():
        deferred_targets_df = tiled_df.where(F.isnull("text")).select(
            F.col("target").alias("text")
        )
        match_dfs.append(
            _scored(
                generate_candidate_pairs(
                    deferred_texts_df.distinct(), deferred_targets_df.distinct(), cutoff
                ),
                [],
                cutoff,
            )
        )
    if max_target_length >= LONG_LCS_LENGTH:
        eligible_df = profiles_df.where(
            ~is_target
            & (F.col("length") * cutoff <= max_target_length * (200 - cutoff))
        )
        probes = sliding_signatures(eligible_df, LONG_LCS_LENGTH, cutoff, True)
        index = sliding_signatures(
            profiles_df.where(is_target), LONG_LCS_LENGTH, cutoff, False
        )
        match_dfs.append(
            _scored(
                _find_candidates_by_id(profiles_df, probes, index, [], cutoff),
                [],
                cutoff,
            )
        )
    return union_all(match_dfs).distinct()


def generate_candidate_pairs(
    texts: DataFrame, targets: DataFrame, cutoff: int, exhaustive: bool = True
) -> DataFrame:
    """Return one ``text`` and ``target`` row per shared signature; the row count measures the cost of the join."""
    num_targets, max_target_length = targets.agg(
        F.count("*"), F.coalesce(F.max(F.length("text")), F.lit(0))
    ).first()
    texts = _with_text_profile(
        texts.where(F.length("text") * cutoff <= max_target_length * (200 - cutoff))
    )
    targets = _with_text_profile(targets)
    if not exhaustive:
        return _met(word_signatures(texts), word_signatures(targets), by=[])
    probes = block_signatures(
        texts, cutoff, gram_length(num_targets), True, max_target_length
    )
    index = block_signatures(
        targets, cutoff, gram_length(num_targets), False, max_target_length
    )
    frequent_df = materialize(
        _count_signatures(index.dropna(subset=["common"])).where(
            F.col("frequency") > COMMON_TARGETS
        )
    )
    if not frequent_df.isEmpty():
        probes, index = _replace_frequent_signatures(
            SkewSafeLookup(frequent_df, ["signature"]), probes, index
        )
    return _met(
        probes.select(*_PROFILE_COLUMNS, "signature"),
        index.select(*_PROFILE_COLUMNS, "signature"),
        by=[],
    )


def _count_signatures(index: DataFrame) -> DataFrame:
    return index.groupBy("signature").agg(F.count("*").alias("frequency"))


def _replace_frequent_signatures(
    frequent_lookup: SkewSafeLookup, probes: DataFrame, index: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the probes and index, replacing a band's frequent signatures with its most selective window where cheaper.

    A pair that shares a rare signature still joins on it. In any other pair the target has a frequent signature, so
    only those targets need window signatures. A band with no candidates in one of its windows matches none of them.
    """
    frequent_probes_df = materialize(frequent_lookup.join(probes))
    block_costs_df = frequent_probes_df.groupBy(*_BAND_COLUMNS).agg(
        F.sum("frequency").alias("by_blocks")
    )
    hot_bands_df = materialize(block_costs_df.where(F.col("by_blocks") > window_cost()))
    if hot_bands_df.isEmpty():
        return probes, index
    window_index_df = materialize(
        window_signatures(
            _repartition_texts(
                frequent_lookup.join(index, "left_semi")
                .select(*_BAND_COLUMNS)
                .distinct()
            )
        )
    )
    window_hits_df = materialize(
        SkewSafeLookup(_count_signatures(window_index_df), ["signature"]).join(
            window_signatures(_repartition_texts(hot_bands_df))
        )
    )
    window_costs_df = window_hits_df.groupBy(*_BAND_COLUMNS, "window").agg(
        F.sum("frequency").alias("by_window")
    )
    best_window = F.when(
        F.count("*") == window_count(), F.min(F.struct("by_window", "window"))
    )
    best_windows_df = (
        window_costs_df.groupBy(*_BAND_COLUMNS)
        .agg(best_window.alias("least"))
        .select(*_BAND_COLUMNS, "least.*")
    )
    replacements_df = materialize(
        hot_bands_df.join(best_windows_df, _BAND_COLUMNS, "left")
        .fillna({"by_window": 0})
        .where("by_window < by_blocks")
    )
    probe_dfs = [
        frequent_lookup.join(probes, "left_anti"),
        frequent_probes_df.join(replacements_df, _BAND_COLUMNS, "left_anti"),
        window_hits_df.join(replacements_df, [*_BAND_COLUMNS, "window"], "left_semi"),
    ]
    return union_all(probe_dfs), union_all([index, window_index_df])


def similarity_self_join(texts: DataFrame, by: Sequence[str], cutoff: int) -> DataFrame:
    """Return each similar pair in a group once, as ``text``, ``target`` and ``similarity``. Intended for high cutoffs.

    ``texts`` must hold the columns ``by`` and distinct, non-empty values of ``text``, and is read several times.
    """
    profiles_df = _assign_text_ids(texts)
    candidates_df = _find_candidates_by_id(
        profiles_df, *letter_signatures(profiles_df, cutoff), by, cutoff
    )
    length_diff = F.col("target_length") - F.col("length")
    return _scored(
        candidates_df.where(
            (length_diff > 0) | ((length_diff == 0) & (F.col("text") < F.col("target")))
        ),
        by,
        cutoff,
    )


def _letter_mask(text: Column) -> Column:
    """Build a bitmask over 32 character classes, with one bit if a class occurs and another if it repeats.

    An insertion or deletion flips at most one bit.
    """

    def add_character(mask: Column, character: Column) -> Column:
        bit = F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.ascii(character) % 32
        )
        return mask.bitwiseOR(bit).bitwiseOR(F.shiftleft(mask.bitwiseAND(bit), 32))

    return F.aggregate(F.split(text, ""), F.lit(0).cast("long"), add_character)


def _repartition_texts(texts: DataFrame) -> DataFrame:
    """Repartition by text hash. Spark would keep these small rows in few tasks, but each yields dozens of signatures."""
    return texts.repartition(
        get_shuffle_partitions(texts.sparkSession), F.xxhash64("text")
    )


def _with_text_profile(texts: DataFrame) -> DataFrame:
    return _repartition_texts(texts).withColumns(
        {"length": F.length("text"), "letters": _letter_mask(F.col("text"))}
    )


def _assign_text_ids(texts: DataFrame) -> DataFrame:
    """Add the text profile and a unique ``_number`` ID. Materializing first keeps IDs stable across task retries."""
    return materialize(
        materialize(_with_text_profile(texts)).withColumn(
            "_number", F.monotonically_increasing_id()
        )
    )


def _find_candidates_by_id(
    profiles_df: DataFrame,
    probes: DataFrame,
    index: DataFrame,
    by: Sequence[str],
    cutoff: int,
) -> DataFrame:
    """Return the pairs of different rows of ``profiles_df`` that share a signature and may reach the cutoff.

    Longer texts have more signatures, so carrying the text with each one would take space quadratic in its length.
    The join uses IDs instead, and the texts are looked up once the pairs are known.
    """
    projection = [F.col("_number").alias("text"), *by, "length", "letters", "signature"]
    candidates_df = _met(
        probes.select(*projection), index.select(*projection), by
    ).drop("signature")
    pairs_df = materialize(
        candidates_df.where(
            (F.col("text") != F.col("target")) & _can_reach_cutoff(cutoff)
        ).distinct()
    )
    text_lookup = SkewSafeLookup(
        profiles_df.select("_number", F.col("text").alias("_spelling")), ["_number"]
    )
    for side in ("text", "target"):
        pairs_df = text_lookup.join(pairs_df.withColumnRenamed(side, "_number"))
        pairs_df = pairs_df.drop("_number").withColumnRenamed("_spelling", side)
    return pairs_df


def _met(texts: DataFrame, targets: DataFrame, by: Sequence[str]) -> DataFrame:
    renamed_df = targets.withColumnsRenamed(
        {"text": "target", "length": "target_length", "letters": "target_letters"}
    )
    return SkewSafeLookup(renamed_df, [*by, "signature"]).join(
        texts, rows_per_piece=_TEXTS_PER_SALT
    )


def _can_reach_cutoff(cutoff: int) -> Column:
    """Return whether the lower bound on indel distance from a pair's lengths and letter masks allows the cutoff."""
    length_diff = F.abs(F.col("length") - F.col("target_length"))
    hamming_distance = F.bit_count(F.col("letters").bitwiseXOR(F.col("target_letters")))
    return 100 * F.greatest(length_diff, hamming_distance) <= (100 - cutoff) * (
        F.col("length") + F.col("target_length")
    )


def _similarity(common_length: Column) -> Column:
    return 200 * common_length / (F.length("text") + F.length("target"))


def _scored(candidates_df: DataFrame, kept: Sequence[str], cutoff: int) -> DataFrame:
    pairs_df = (
        candidates_df.where(_can_reach_cutoff(cutoff))
        .select(*kept, "text", "target")
        .distinct()
    )
    scored_df = pairs_df.withColumn(
        "similarity", _similarity(lcs_length(F.col("text"), F.col("target")))
    )
    return scored_df.where(F.col("similarity") >= cutoff)
