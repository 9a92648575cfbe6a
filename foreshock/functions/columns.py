"""General-purpose helpers for building column expressions."""

from collections.abc import Callable, Iterable, Mapping
from datetime import date
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even where the optimiser inlines it into a filter."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(lambda acc, condition: acc | condition, conditions, F.lit(False))


def explode_rows(*rows: Mapping[str, object]) -> Column:
    """Explode each input row into the given rows, whose values are columns or literals."""
    return F.inline(
        F.array(
            *[
                F.struct(*[F.lit(value).alias(name) for name, value in row.items()])
                for row in rows
            ]
        )
    )


def date_array(dates: Iterable[date]) -> Column:
    """Build an ``array<date>`` column of all the dates from a single literal."""
    return F.from_json(
        F.lit("[" + ",".join(f'"{day}"' for day in dates) + "]"), "array<string>"
    ).cast("array<date>")
