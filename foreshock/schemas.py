"""Schemas for the landed feeds and the tables derived from them."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIME = TimestampNTZType()

HORIZON_DAYS = 90

MARKET_FEATURES = ("close_price", "vol_7d", "vol_14d", "vol_21d")
RATIO_FEATURES = ("debt_to_equity", "current_ratio", "profit_margin")
SENTIMENT_FEATURES = ("sentiment_score", "sentiment_score_ma7d", "mention_velocity")
MACRO_FEATURES = ("unemployment_rate_total", "layoff_rate_total", "layoff_rate_tech")
FEATURES = MARKET_FEATURES + RATIO_FEATURES + SENTIMENT_FEATURES + MACRO_FEATURES

# Required in every feature matrix; all other features may be missing entirely.
CRITICAL_FEATURES = ("close_price", "vol_7d", "vol_14d")


def schema_of(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _double_columns(*names: str) -> dict[str, DataType]:
    return dict.fromkeys(names, DOUBLE)


MARKET_SCHEMA = schema_of(
    ticker=STRING, trade_date=DATE, **_double_columns(*MARKET_FEATURES)
)
FUNDAMENTALS_SCHEMA = schema_of(
    ticker=STRING, fiscal_date=DATE, **_double_columns(*RATIO_FEATURES), provider=STRING
)
SENTIMENT_SCHEMA = schema_of(
    ticker=STRING, run_date=DATE, **_double_columns(*SENTIMENT_FEATURES)
)
MACRO_SCHEMA = schema_of(
    month_end=DATE,
    **_double_columns(*MACRO_FEATURES, "layoff_rate_finance", "layoff_rate_retail"),
)
NOTICE_OBSERVATIONS_SCHEMA = schema_of(
    notice_id=LONG,
    company=STRING,
    state_code=STRING,
    event_date=DATE,
    employees_affected=INT,
    ingested_at=TIME,
)
NOTICES_SCHEMA = schema_of(
    first_notice_id=LONG,
    company=STRING,
    state_code=STRING,
    event_date=DATE,
    employees_affected=INT,
    sightings=LONG,
)
LABELS_SCHEMA = schema_of(
    first_notice_id=LONG, ticker=STRING, event_date=DATE, employees_affected=DOUBLE
)
MATRIX_SCHEMA = schema_of(
    ticker=STRING, trade_date=DATE, **_double_columns(*FEATURES), label=INT
)
SCORES_SCHEMA = schema_of(
    ticker=STRING,
    prediction_date=DATE,
    target_date=DATE,
    score=DOUBLE,
    model_version=STRING,
)
PREDICTIONS_SCHEMA = StructType(
    [
        StructField("prediction_id", LONG),
        *SCORES_SCHEMA,
        StructField("created_at", TIME),
    ]
)
RUN_METRICS_SCHEMA = schema_of(
    metric_id=LONG,
    run_key=STRING,
    run_name=STRING,
    started_at=TIME,
    is_demo=BOOLEAN,
    registered_version=INT,
    metric_name=STRING,
    metric_value=DOUBLE,
)

LANDING_SCHEMAS = {
    "companies": schema_of(company_id=LONG, ticker=STRING, company_name=STRING),
    "price_bars": schema_of(
        bar_id=LONG,
        ticker=STRING,
        bar_time=TIME,
        **_double_columns("open_price", "high_price", "low_price", "close_price"),
        volume=LONG,
        fetched_at=TIME,
    ),
    "statement_responses": schema_of(
        response_id=LONG,
        ticker=STRING,
        report_kind=STRING,
        fetched_at=TIME,
        body=STRING,
    ),
    "macro_responses": schema_of(response_id=LONG, fetched_at=TIME, body=STRING),
    "news_responses": schema_of(
        response_id=LONG, ticker=STRING, page_no=INT, fetched_at=TIME, body=STRING
    ),
    "feed_entries": schema_of(
        entry_id=LONG,
        feed_name=STRING,
        ticker=STRING,
        title=STRING,
        summary=STRING,
        published_at=TIME,
        fetched_at=TIME,
    ),
    "tone_lexicon": schema_of(word=STRING, valence=DOUBLE),
    "layoff_notices": schema_of(
        notice_id=LONG,
        company=STRING,
        state_code=STRING,
        date_text=STRING,
        employees_affected=INT,
        scraped_at=TIME,
    ),
    "confirmed_layoffs": schema_of(
        ticker=STRING, event_date=DATE, employees_affected=DOUBLE
    ),
    "feature_archive": MATRIX_SCHEMA,
    "prediction_log": PREDICTIONS_SCHEMA,
    "run_metrics": RUN_METRICS_SCHEMA,
}

# The arrival timestamp column of each raw feed.
ARRIVAL_TIME_COLUMNS = {
    "price_bars": "fetched_at",
    "statement_responses": "fetched_at",
    "macro_responses": "fetched_at",
    "news_responses": "fetched_at",
    "feed_entries": "fetched_at",
    "layoff_notices": "scraped_at",
}
