"""Strict parsers for vendor data. Malformed input returns null instead of raising an error."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from foreshock.functions.columns import bind_once
from foreshock.functions.numeric import finite

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_DECIMAL_PATTERN = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def null_unless_matches(text: Column, pattern: str) -> Column:
    """Return the text if it fully matches the pattern, otherwise null."""
    return F.when(text.rlike(rf"\A(?:{pattern})\z"), text)


def parse_decimal(text: Column) -> Column:
    """Parse a decimal with optional sign and exponent. A plain cast would also accept 'NaN', '1d' and padding."""
    return finite(null_unless_matches(text, _DECIMAL_PATTERN).try_cast("double"))


def parse_iso_date(text: Column) -> Column:
    """Parse a valid calendar date in yyyy-mm-dd format."""
    return null_unless_matches(text, _DATE_PATTERN).try_cast("date")


def parse_us_date(text: Column) -> Column:
    """Parse a valid calendar date in m/d/yyyy format."""
    pattern = r"([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})"
    return F.regexp_replace(
        null_unless_matches(text, pattern), pattern, "$3-$1-$2"
    ).try_cast("date")


def parse_utc_time(text: Column) -> Column:
    """Parse yyyy-mm-ddThh:mm:ssZ into a ``timestamp_ntz`` in UTC, regardless of the session time zone."""
    timestamp_text = null_unless_matches(
        text, _DATE_PATTERN + r"T[0-9]{2}:[0-9]{2}:[0-9]{2}Z"
    )
    return F.replace(timestamp_text, F.lit("Z")).try_cast("timestamp_ntz")


def parse_json(body: Column, schema: str) -> Column:
    """Parse ``body`` with ``schema``. Returns null unless it is one complete, valid JSON value matching the schema.

    On its own, ``from_json`` returns partial results for truncated input and ignores trailing content. The body is
    therefore wrapped in an envelope whose final sentinel field is only parsed if neither occurs. Within the envelope
    the body is placed in an array, where extra object members cause a parse error and extra values change the size.
    """
    envelope = F.concat(F.lit('{"bodies":['), body, F.lit('],"body_is_complete":true}'))
    parsed = F.from_json(
        envelope,
        f"bodies array<{schema}>, body_is_complete boolean",
        _STRICT_JSON_OPTIONS,
    )
    return bind_once(
        parsed,
        lambda x: F.when(
            x["body_is_complete"] & (F.size(x["bodies"]) == 1), x["bodies"][0]
        ),
    )


def parse_json_array(
    body: Column, element_type: str, field: str | None = None
) -> Column:
    """Parse ``field`` of the body, or the body itself, as an array of ``element_type``. Returns null on a mismatch."""
    if field is None:
        return parse_json(body, f"array<{element_type}>")
    return parse_json(body, f"struct<{field}: array<{element_type}>>")[field]


def parse_json_records(
    body: Column, field_names: Iterable[str], field: str | None = None
) -> Column:
    """Use ``parse_json_array`` to parse an array of structs with the given string fields.

    A single non-object element makes the whole array fail to parse. Only in that case is the array parsed again
    element by element.
    """
    record_schema = f"struct<{', '.join(f'{name}: string' for name in field_names)}>"
    fallback = F.transform(
        parse_json_array(body, "string", field),
        lambda text: F.from_json(text, record_schema, _STRICT_JSON_OPTIONS),
    )
    return F.coalesce(parse_json_array(body, record_schema, field), fallback)
