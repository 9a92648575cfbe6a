"""Signatures (blocking keys) for similarity joins: join keys that similar texts share.

The similarity of texts of n and m characters is 200 L / (n + m), where L is the length of their longest common
subsequence (LCS). The n + m - 2 L characters outside the LCS are *indels* (insertions and deletions). A cutoff c allows
at most (200 - 2 c) / c indels per LCS character. The block, sliding and letter schemes apply the pigeonhole principle
to that budget and have no false negatives, nor does any single window. The word scheme is a cheaper heuristic.
"""

import math
import zlib
from collections.abc import Iterator, Mapping
from functools import cache
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from foreshock.schemas import INT, schema_of
from foreshock.workspace import materialize, create_literal_df, union_all

# At or above this LCS length (for letter signatures, this length of the longer text), there are too many indel
# placements to enumerate. Such pairs are matched on sliding signatures taken from every position in the text.
LONG_LCS_LENGTH = 30
LONG_TEXT_LENGTH = 64

# Vowels first, then consonants by descending frequency, so that round-robin assignment gives balanced classes.
_LETTERS = "eaoiurtnsldcmhpgbkvfwyzjqx"
_SUBSTRING_LENGTH = 7
_WINDOW_GRAM_SIZE = 5
_LONGEST_GRAM, _PICKS_PER_PLACE = 12, 60


class SignaturePattern(NamedTuple):
    """Character positions to hash into a signature. Similar texts match on some pair of patterns with the same tag."""

    tag: str
    positions: tuple[int, ...]


def min_lcs_length(total_length: int, cutoff: int) -> int:
    """Return the minimum LCS length for two texts with a combined ``total_length`` to reach the cutoff."""
    return -(-cutoff * total_length // 200)


@cache
def block_picks(
    length: int, common: int, cutoff: int, gram: int, probing: bool
) -> list[SignaturePattern]:
    """Return one side's patterns for texts of ``length``, for pairs whose minimum LCS length is exactly ``common``."""
    other_lengths = range(common, 200 * common // cutoff - length + 1)
    indel_budgets = [
        (length - common, other - common)
        for other in other_lengths
        if min_lcs_length(length + other, cutoff) == common
    ]
    return [
        pattern
        for budgets in indel_budgets
        for pattern in generate_pair_patterns(
            common, *(budgets if probing else budgets[::-1]), gram, probing
        )
    ]


def generate_pair_patterns(
    common: int, probe_budget: int, target_budget: int, gram: int, probing: bool
) -> Iterator[SignaturePattern]:
    """Yield one side's patterns for a pair of texts with the given indel budgets.

    Split the LCS into blocks of about ``gram`` characters and give each prefix of blocks a proportional share of the
    budget. The full LCS is within budget, so there is a first block whose prefix is too. The indels before that block
    exceeded the previous prefix's share, which leaves only a few for the block itself. A tag encodes the lengths of the
    pair, the block index, and how the indels before and within the block are split between the two texts.
    """
    budget = probe_budget + target_budget
    num_blocks = max(common // gram, 1)
    block_size = min(common // num_blocks, gram + 1)
    for block in range(num_blocks):
        indels_before = budget * block // num_blocks + 1 if block else 0
        block_budget = budget * (block + 1) // num_blocks - indels_before
        for probe_before in range(
            max(indels_before - target_budget, 0), min(indels_before, probe_budget) + 1
        ):
            target_before = indels_before - probe_before
            start = block * block_size + (probe_before if probing else target_before)
            for probe_within in range(
                min(block_budget, probe_budget - probe_before) + 1
            ):
                tag = f"{common}/{probe_budget}/{target_budget}/{block}/{probe_before}/{probe_within}"
                max_target_within = min(
                    block_budget - probe_within, target_budget - target_before
                )
                for indels_within in (
                    [probe_within] if probing else range(max_target_within + 1)
                ):
                    last = start + block_size + indels_within - 1
                    yield from (
                        SignaturePattern(tag, (*leading, last))
                        for leading in combinations(range(start, last), block_size - 1)
                    )


def generate_sliding_patterns(
    min_lcs: int, cutoff: int, probing: bool
) -> Iterator[SignaturePattern]:
    """Yield the patterns to apply at every position of a long text, as relative offsets.

    At least one block of a long LCS contains no more than the average number of indels. The block size is the largest
    that keeps the number of indel placements within the limit.
    """

    def max_block_indels(gram: int) -> int:
        num_blocks = min_lcs // gram
        return (
            (200 - 2 * cutoff) * ((num_blocks + 1) * gram - 1) // cutoff // num_blocks
        )

    gram_sizes = range(2, min(_LONGEST_GRAM, min_lcs) + 1)
    gram = max(
        (
            size
            for size in gram_sizes
            if math.comb(size - 1 + max_block_indels(size), size - 1)
            <= _PICKS_PER_PLACE
        ),
        default=2,
    )
    for probe_within in range(max_block_indels(gram) + 1):
        for indels_within in (
            [probe_within]
            if probing
            else range(max_block_indels(gram) - probe_within + 1)
        ):
            last = gram + indels_within - 1
            for inner in combinations(range(1, last), gram - 2):
                yield SignaturePattern(f"long/{probe_within}", (0, *inner, last))


def block_signatures(
    texts: DataFrame, cutoff: int, gram: int, probing: bool, max_target_length: int
) -> DataFrame:
    """Return one row per ``text`` and block ``signature``. These stay selective at low cutoffs, despite many indels.

    Each signature applies to pairs whose minimum LCS length is ``common``, which is null for sliding signatures.
    """
    lcs_lengths = range(1, min(max_target_length, LONG_LCS_LENGTH - 1) + 1)
    patterns_by_kind = {
        length * LONG_LCS_LENGTH
        + common: block_picks(length, common, cutoff, gram, probing)
        for common in lcs_lengths
        for length in range(common, common * (200 - cutoff) // cutoff + 1)
    }
    length = F.length("text")
    required_lcs_lengths = F.sequence(
        F.floor(length * cutoff / (200 - cutoff)).cast("int"), length
    )
    bands_df = texts.where(
        length * cutoff < LONG_LCS_LENGTH * (200 - cutoff)
    ).withColumn("common", F.explode(required_lcs_lengths))
    chars_df = bands_df.where(F.col("common") < LONG_LCS_LENGTH).withColumns(
        {
            "_spelled": F.split("text", ""),
            "_kind": length * LONG_LCS_LENGTH + F.col("common"),
            "_start": F.lit(0),
        }
    )
    short_df = _apply_patterns(chars_df, patterns_by_kind, gram + 1).select(
        *bands_df.columns, "signature"
    )
    if max_target_length < LONG_LCS_LENGTH:
        return short_df
    return union_all(
        [short_df, sliding_signatures(texts, LONG_LCS_LENGTH, cutoff, probing)]
    )


def window_count() -> Column:
    """Return the number of windows a text has for pairs whose minimum LCS length is ``common``."""
    return F.ceil(F.col("common") / _WINDOW_GRAM_SIZE).cast("int")


def window_cost() -> Column:
    """Return an upper bound on the number of ``window_signatures`` for a row."""
    indels = F.length("text") - F.col("common")
    return window_count() * math.prod(
        (indels + k) / k for k in range(1, _WINDOW_GRAM_SIZE + 1)
    )


def window_signatures(texts: DataFrame) -> DataFrame:
    """Expand each ``text`` and its minimum LCS length ``common`` into one row per ``window`` and ``signature``.

    Five consecutive LCS characters lie within a window of five characters plus the text's own indels. Two similar texts
    therefore share a subsequence in every window, so any single window has no false negatives. A window has more
    signatures than a block, but it can be chosen from the most selective part of the text.
    """
    common = F.col("common")
    suffix = F.col("_rest")
    chars_needed = F.col("_left")
    gram_size = F.least(common, F.lit(_WINDOW_GRAM_SIZE))
    start = F.least(F.col("window") * _WINDOW_GRAM_SIZE, common - gram_size)
    windows_df = texts.withColumn(
        "window", F.explode(F.sequence(F.lit(0), window_count() - 1))
    ).withColumns(
        {
            "signature": F.xxhash64(common, "window"),
            "_rest": F.substring(
                "text", start + 1, gram_size + F.length("text") - common
            ),
            "_left": gram_size,
        }
    )
    for _ in range(_WINDOW_GRAM_SIZE):
        # Greedily match each letter at its first occurrence, which leaves the longest suffix for the remaining ones.
        next_chars = F.when(
            chars_needed > 0, F.left(suffix, F.length(suffix) - chars_needed + 1)
        ).otherwise(" ")
        windows_df = windows_df.withColumn(
            "_letter", F.explode(F.array_distinct(F.split(next_chars, "")))
        ).withColumns(
            {
                "signature": F.xxhash64("signature", "_letter"),
                "_rest": F.substr(suffix, F.position("_letter", suffix) + 1),
                "_left": chars_needed - 1,
            }
        )
    return windows_df.select(*texts.columns, "window", "signature")


def sliding_signatures(
    texts: DataFrame, min_lcs: int, cutoff: int, probing: bool
) -> DataFrame:
    """Return one row per ``text`` and ``signature``, for pairs with an LCS length of at least ``min_lcs``.

    A long text has thousands of signatures, so they are computed and stored without repeating the text for each one.
    """
    patterns = list(generate_sliding_patterns(min_lcs, cutoff, probing))
    gram = len(patterns[0].positions)
    long_texts_df = texts.where(F.length("text") >= min_lcs).withColumn(
        "_digest", F.xxhash64("text")
    )
    kind = F.least(F.length("text"), F.lit(min_lcs)).alias("_kind")
    chars_df = long_texts_df.select(
        "_digest", F.split("text", "").alias("_spelled"), kind
    )
    positions_df = chars_df.withColumn(
        "_start", F.explode(F.sequence(F.lit(0), F.size("_spelled") - gram))
    )
    signatures_df = _apply_patterns(positions_df, {min_lcs: patterns}, gram)
    signature_sets_df = signatures_df.groupBy("_digest").agg(
        F.collect_set("signature").alias("_own")
    )
    return materialize(long_texts_df.join(signature_sets_df, "_digest")).select(
        *texts.columns, F.explode("_own").alias("signature")
    )


def _apply_patterns(
    chars_df: DataFrame,
    patterns_by_kind: Mapping[int, list[SignaturePattern]],
    width: int,
) -> DataFrame:
    """Add a ``signature`` for each pattern of a row's ``_kind``, hashing ``_spelled`` from offset ``_start``."""

    def encode_pattern(pattern: SignaturePattern) -> list[int]:
        padded_positions = pattern.positions + pattern.positions[-1:] * (
            width - len(pattern.positions)
        )
        return [zlib.crc32(pattern.tag.encode()) // 2, *padded_positions]

    pattern_rows = [
        (kind, list(map(encode_pattern, patterns)))
        for kind, patterns in patterns_by_kind.items()
    ]
    patterns_df = create_literal_df(
        chars_df.sparkSession,
        pattern_rows,
        schema_of(_kind=INT, _picks=ArrayType(ArrayType(INT))),
    )
    # Safe to broadcast: the cutoff and gram length bound the number of patterns, regardless of the data.
    exploded_df = chars_df.join(F.broadcast(patterns_df), "_kind").withColumn(
        "_pick", F.explode("_picks")
    )
    chars = [
        F.get("_spelled", F.col("_start") + F.get("_pick", i + 1)) for i in range(width)
    ]
    return exploded_df.withColumn("signature", F.xxhash64(F.get("_pick", 0), *chars))


def letter_signatures(texts: DataFrame, cutoff: int) -> tuple[DataFrame, DataFrame]:
    """Return two DataFrames of ``text`` and ``signature``: for the shorter text of a pair, and for the longer.

    Partition the alphabet into k + 2 classes, where k is the indel budget of the longer text. At least two classes then
    have no indels, so both texts are identical when filtered to either class. Every signature draws on the whole text,
    which separates names that share a frequent word such as 'logistics'.
    """
    length = F.length("text")
    char_codes = F.col("_spelled")
    max_match_length = F.floor(length * (200 - cutoff) / cutoff)

    def count_classes(text_length: Column) -> Column:
        return F.floor(text_length * (100 - cutoff) / 50).cast("int") + 2

    def hash_class(letter_class: Column) -> Column:
        return F.xxhash64(
            F.filter(char_codes, lambda code: code % F.col("_classes") == letter_class)
        )

    def encode_character(character: Column) -> Column:
        position = F.instr(F.lit(_LETTERS), character)
        return F.when(position > 0, position).otherwise(F.ascii(character))

    class_counts = F.sequence(
        count_classes(length),
        count_classes(F.least(max_match_length, F.lit(LONG_TEXT_LENGTH - 1))),
    )
    class_hashes_df = materialize(
        texts.where(length < LONG_TEXT_LENGTH)
        .withColumn("_spelled", F.transform(F.split("text", ""), encode_character))
        .withColumn("_classes", F.explode(class_counts))
        .select(
            *texts.columns,
            "_classes",
            F.transform(_index_sequence("_classes"), hash_class).alias("_readings"),
        )
    )
    class_pairs_df = class_hashes_df.withColumn(
        "_second", F.explode(_index_sequence("_classes"))
    ).where(F.col("_second") > 0)
    class_pairs_df = class_pairs_df.withColumn(
        "_first", F.explode(_index_sequence("_second"))
    )
    pair_hashes = [F.get("_readings", "_first"), F.get("_readings", "_second")]
    signatures_df = class_pairs_df.withColumn(
        "signature", F.xxhash64("_classes", "_first", "_second", *pair_hashes)
    )

    def add_sliding_signatures(
        short_df: DataFrame, max_length: Column, probing: bool
    ) -> DataFrame:
        min_lcs = LONG_TEXT_LENGTH * cutoff // (200 - cutoff)
        long_df = sliding_signatures(
            texts.where(max_length >= LONG_TEXT_LENGTH), min_lcs, cutoff, probing
        )
        return short_df.select(*long_df.columns).unionByName(long_df)

    longer_side_df = signatures_df.where(F.col("_classes") == count_classes(length))
    return add_sliding_signatures(
        signatures_df, max_match_length, True
    ), add_sliding_signatures(longer_side_df, length, False)


def _index_sequence(count_column: str) -> Column:
    return F.sequence(F.lit(0), F.col(count_column) - 1)


def word_signatures(texts: DataFrame) -> DataFrame:
    """Return one row per ``text`` and ``signature``, hashing each single-character deletion of each n-gram of a word.

    Texts become candidates if they share an n-gram up to one typo, which nearly all similar names do.
    """
    words = F.filter(F.split("text", " "), lambda word: F.length(word) > 2)
    tokens = F.when(F.size(words) > 0, words).otherwise(F.array("text"))
    last_start = F.greatest(F.size("_spelled") - _SUBSTRING_LENGTH, F.lit(0))
    ngrams_df = (
        texts.withColumn("_word", F.explode(tokens))
        .withColumn("_spelled", F.split("_word", ""))
        .withColumn("_start", F.explode(F.sequence(F.lit(0), last_start)))
    )
    chars = [
        F.get("_spelled", F.col("_start") + offset)
        for offset in range(_SUBSTRING_LENGTH)
    ]
    signatures = F.array(
        *[
            F.xxhash64(*variant)
            for variant in combinations(chars, _SUBSTRING_LENGTH - 1)
        ]
    )
    return ngrams_df.select(*texts.columns, F.explode(signatures).alias("signature"))
