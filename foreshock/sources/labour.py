"""Parsers for monthly labour statistics API responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foreshock.functions.columns import bind_once
from foreshock.functions.parsing import (
    parse_json_records,
    null_unless_matches,
    parse_decimal,
    parse_json,
)

SUCCESS_STATUS = "REQUEST_SUCCEEDED"
_BODY_SCHEMA = "struct<status: string, Results: struct<series: array<string>>>"


def parse_series_responses(responses_df: DataFrame) -> DataFrame:
    """Parse each response into an ``outcome`` ('succeeded', 'failed' or 'unreadable') and, on success, its ``series``."""

    def build_result(body):
        is_success = body["status"] == SUCCESS_STATUS
        outcome = (
            F.when(is_success, "succeeded")
            .when(body.isNotNull(), "failed")
            .otherwise("unreadable")
        )
        return F.struct(
            outcome.alias("outcome"),
            F.when(is_success, body["Results"]["series"]).alias("series"),
        )

    return responses_df.select(
        "response_id",
        F.inline(
            F.array(bind_once(parse_json(F.col("body"), _BODY_SCHEMA), build_result))
        ),
    )


def extract_monthly_observations(parsed_df: DataFrame) -> DataFrame:
    """Return one row per monthly observation, excluding annual averages, quarterly values and placeholders."""
    series_json, point = F.col("text"), F.col("point")
    series_df = parsed_df.select(
        "response_id", F.posexplode_outer("series").alias("series_no", "text")
    ).select(
        "response_id",
        "series_no",
        F.get_json_object(series_json, "$.seriesID").alias("series_id"),
        "text",
    )
    exploded_points = F.posexplode(
        parse_json_records(series_json, ["year", "period", "value"], "data")
    ).alias("point_no", "point")
    year = null_unless_matches(point["year"], "(?!0000)[0-9]{4}").cast("int")
    month = F.replace(
        null_unless_matches(point["period"], "M(0[1-9]|1[0-2])"), F.lit("M")
    ).cast("int")
    observations_df = series_df.select(
        "response_id", "series_no", "series_id", exploded_points
    ).withColumns(
        {
            "month_end": F.last_day(F.make_date(year, month, F.lit(1))),
            "value": parse_decimal(point["value"]),
        }
    )
    return observations_df.drop("point").dropna(subset=["month_end", "value"])
