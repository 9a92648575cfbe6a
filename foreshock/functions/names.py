"""Company name normalization for matching."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from foreshock.functions.text import LETTER_OR_DIGIT, SPACE

# Corporate suffixes, which do not help to identify a company. The abbreviations may be followed by a dot.
ABBREVIATED_SUFFIXES = ("inc", "llc", "corp", "ltd", "co", "plc")
FULL_WORD_SUFFIXES = (
    "group",
    "holdings",
    "international",
    "services",
    "technologies",
    "solutions",
    "enterprises",
    "systems",
    "partners",
    "capital",
    "management",
)

_WORD_CHARACTER = f"[{LETTER_OR_DIGIT}_]"
_DOTTED_SUFFIX_PATTERN = rf"(?:{'|'.join(ABBREVIATED_SUFFIXES)})\.(?={_WORD_CHARACTER})"
_STANDALONE_SUFFIX_PATTERN = (
    rf"(?:{'|'.join(ABBREVIATED_SUFFIXES + FULL_WORD_SUFFIXES)})(?!{_WORD_CHARACTER})"
)
_SUFFIX_PATTERN = rf"(?iu)(?<!{_WORD_CHARACTER})(?:{_DOTTED_SUFFIX_PATTERN}|{_STANDALONE_SUFFIX_PATTERN})"


def normal_name(name: Column) -> Column:
    """Lowercase a company name and remove corporate suffixes and the location after the first comma.

    A dot after a suffix is removed only if a word follows immediately: 'Abc Co.Ltd' becomes 'abc', but 'Abc Inc.'
    becomes 'abc .'.
    """
    base_name = F.regexp_replace(F.substring_index(name, ",", 1), _SUFFIX_PATTERN, "")
    return F.lower(F.trim(F.regexp_replace(base_name, SPACE + "+", " ")))


def sort_words(normal: Column) -> Column:
    """Sort the words of a normalized name by code point so that comparisons ignore word order."""
    return F.array_join(F.sort_array(F.split(normal, " ")), " ")
