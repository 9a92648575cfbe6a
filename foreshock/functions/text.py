"""Unicode-aware text expressions."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from foreshock.functions.columns import any_of

SPACE = r"\p{IsWhite_Space}"
NON_SPACE = r"\P{IsWhite_Space}"

# Java lookbehind only steps by whole code points if the pattern contains a non-BMP character, hence U+20000.
LETTER_OR_DIGIT = "[\\p{L}\\p{N}\U00020000]"


def has_text(text: Column) -> Column:
    """Check whether the text contains a non-whitespace character. Returns null for null input."""
    return text.rlike(NON_SPACE)


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace, unlike ``trim``, which only removes plain spaces."""
    return F.regexp_extract(text, rf"(?s){NON_SPACE}(?:.*{NON_SPACE})?", 0)


def join_text(*parts: Column) -> Column:
    """Concatenate the parts with single spaces, treating nulls as empty strings."""
    return F.concat_ws(" ", *[F.coalesce(part, F.lit("")) for part in parts])


def split_at_space(text: Column) -> Column:
    """Split the text on whitespace into non-empty tokens."""
    return F.regexp_extract_all(text, F.lit(NON_SPACE + "+"), 0)


def contains_any(text: Column, phrases: Iterable[str]) -> Column:
    return any_of(text.contains(phrase) for phrase in phrases)


def find_matching_phrases(text: Column, phrases: Iterable[str]) -> Column:
    """Return the phrases found in the text as a sorted, comma-separated string."""
    return F.concat_ws(
        ",", *[F.when(text.contains(phrase), phrase) for phrase in sorted(phrases)]
    )


def contains_any_word(
    text: Column, words: Iterable[str], stems: Iterable[str] = ()
) -> Column:
    """Check whether the text contains any of ``words`` as a whole word, or a word starting with any of ``stems``."""
    alternatives = [f"{re.escape(word)}(?!{LETTER_OR_DIGIT})" for word in words] + [
        re.escape(stem) for stem in stems
    ]
    return text.rlike(f"(?<!{LETTER_OR_DIGIT})(?:{'|'.join(alternatives)})")
