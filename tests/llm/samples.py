"""Small synthetic corpora, including the edge-case rows that every operator must handle."""

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foreshock.workspace import create_literal_df

Document = tuple[int | None, str | None]

# Names that the operators also use for their own output or intermediate columns.
CONFLICTING_COLUMNS = (
    "_id",
    "_variant",
    "count",
    "document",
    "draw",
    "fingerprint",
    "group",
    "kept",
    "n_words",
    "score",
    "start",
)

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu vé wö".split()
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(
    seed: object, num_words: int, syllables: Iterable[str] = _SYLLABLES
) -> str:
    """Generate deterministic text of synthetic words, with a few sentences per line."""
    rng, syllables, sentences = random.Random(str(seed)), list(syllables), []
    while num_words > 0:
        length = min(rng.randint(5, 14), num_words)
        sentence = " ".join(
            "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(length)
        )
        sentences.append(sentence.capitalize() + "." + rng.choice("  \n"))
        num_words -= length
    return "".join(sentences).strip()


def edge_case_documents(long_text_words: int = 20_000) -> list[Document]:
    """Return documents with null and duplicate IDs and texts, blanks, unusual characters, and one very long text."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c "),
        (
            903,
            "ÉCOLE École école İstanbul \u212a K k\u00a0no\u2003break\x85 \x00 \x1c 😀😀 漢字",
        ),
        (904, "Two words"),
        (905, generate_text("long", long_text_words)),
        (906, generate_text("twice", 40)),
        (906, generate_text("twice", 40)),
        (907, generate_text("one id", 40)),
        (907, generate_text("another text", 40)),
        (None, generate_text("no id", 40)),
        (None, generate_text("no id either", 40)),
        (None, None),
        (-5, "1234 5678 !!! ..."),
        (2**62, "la " * 300),
    ]


def create_documents_df(
    spark: SparkSession, documents: Iterable[Document], num_partitions: int = 3
) -> DataFrame:
    df = create_literal_df(
        spark, documents, StructType.fromDDL("doc_id long, text string")
    )
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS}
    ).repartition(num_partitions)


def in_order(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching ``collect_sorted_rows``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def split_on_whitespace(text: str | None, lower: bool = True) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(_ASCII_LOWERCASE_TABLE if lower else {}),
    )


def split_terms(text: str | None) -> list[str]:
    return re.findall(
        "[0-9a-z\x80-\U0010ffff]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )
