"""Substring matching of dictionary words against texts, where both sides may be too large to broadcast."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foreshock.functions.text import LETTER_OR_DIGIT, split_at_space
from foreshock.operators.joins import SkewSafeLookup
from foreshock.workspace import materialize

_DIGEST_LENGTH = 64


class SubstringMatcher:
    """Match each dictionary ``word`` as a substring. With ``whole_words``, it must not be next to a letter or digit.

    Words contain no whitespace, so a match lies within a single token. Each distinct token is therefore expanded once
    into its substrings of the dictionary's word lengths, which are then equi-joined to the dictionary.
    """

    def __init__(self, dictionary: DataFrame, whole_words: bool = False):
        self._words = SkewSafeLookup(dictionary, ["word"])
        self._whole_words = whole_words

    @cached_property
    def _lengths(self) -> list[int]:
        return sorted(
            length
            for (length,) in self._words.rows.select(F.length("word"))
            .distinct()
            .collect()
        ) or [1]

    def find(self, texts: DataFrame) -> DataFrame:
        """Return the distinct combinations of both DataFrames' other columns for which ``word`` occurs in ``text``.

        ``texts`` is read twice.
        """
        text_columns = [name for name in texts.columns if name != "text"]
        word_columns = [name for name in self._words.rows.columns if name != "word"]
        token = F.col("token")
        distinct_tokens = F.array_distinct(split_at_space(F.col("text")))
        # Key long tokens by their digest, so that each substring row does not carry the full token.
        token_key = F.when(F.length(token) < _DIGEST_LENGTH, token).otherwise(
            F.sha2(token, 256)
        )
        tokens_df = (
            texts.select(*text_columns, F.explode(distinct_tokens).alias("token"))
            .where(F.length(token) >= self._lengths[0])
            .withColumn("token_key", token_key)
        )
        substrings_df = self._substrings(
            tokens_df.select("token", "token_key").distinct()
        )
        matches_df = materialize(
            self._words.join(substrings_df)
            .select("token_key", *word_columns)
            .distinct()
        )
        return (
            SkewSafeLookup(matches_df, ["token_key"])
            .join(tokens_df.drop("token"))
            .select(*text_columns, *word_columns)
            .distinct()
        )

    def _substrings(self, vocabulary_df: DataFrame) -> DataFrame:
        start_boundary = f"(?<!{LETTER_OR_DIGIT})" if self._whole_words else ""
        # At each start position, capture enough characters for the longest word and the character after it.
        lookahead_pattern = f"(?s){start_boundary}(?=(.{{{self._lengths[0]},{self._lengths[-1] + 1}}}))."
        lookaheads = F.array_distinct(
            F.regexp_extract_all("token", F.lit(lookahead_pattern), 1)
        )
        candidates_df = (
            vocabulary_df.select("token_key", F.explode(lookaheads).alias("ahead"))
            .withColumn("length", F.explode(F.lit(self._lengths)))
            .where(F.col("length") <= F.length("ahead"))
        )
        if self._whole_words:
            candidates_df = candidates_df.where(
                ~F.substring("ahead", F.col("length") + 1, 1).rlike(LETTER_OR_DIGIT)
            )
        return candidates_df.select(
            "token_key", F.left("ahead", "length").alias("word")
        )
