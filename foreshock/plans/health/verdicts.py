"""Health check verdicts. Each check is worth up to five points; skipped checks are excluded from the score."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from foreshock.schemas import INT, LONG, STRING, schema_of

MAX_POINTS = 5
CHECK_SCHEMA = schema_of(check_name=STRING, amount=LONG, status=STRING, points=INT)


class Verdict(NamedTuple):
    status: str
    points: int


PASS = Verdict("PASS", MAX_POINTS)
WARN = Verdict("WARN", 3)
FAIL = Verdict("FAIL", 0)
SKIP = Verdict("SKIP", 0)


def evaluate_rules(
    *rules: tuple[Column | bool, Verdict], otherwise: Verdict = PASS
) -> dict[str, Column]:
    """Return ``status`` and ``points`` columns from the first matching rule, or from ``otherwise`` if none match."""

    def build_column(field: str) -> Column:
        branches = [
            F.when(F.lit(condition), getattr(verdict, field))
            for condition, verdict in rules
        ]
        return F.coalesce(*branches, F.lit(getattr(otherwise, field)))

    return {field: build_column(field) for field in Verdict._fields}
