"""Edge-case rows for every landing table. All data, including the malformed JSON, is synthetic.

The rows respect the feed guarantees: IDs and arrival times are never null, and rows sharing an ID are exact duplicates.
"""

import json
import math
import random
from collections.abc import Callable
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from foreshock.schemas import FEATURES, LANDING_SCHEMAS
from foreshock.sources.statements import RATIO_FIELDS, STATEMENT_FIELDS
from tests.support import build_landing_table

NAMES = {
    "ODD": "Öddity & Sons",
    "odd": "ODDITY (EU) Co.Ltd",
    "": " ",
    "\u3000": None,
    "速📉": "速報 a+b",
    "O'D.D": "Inc",
}
TICKERS = [*NAMES, "QZVORA", "UNTRACKED"]
NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -3.5, 1e-9, 7.25, 7.25, 1e6]
AMOUNTS = [
    "12",
    "-4.5",
    "+.5",
    "0",
    "-0",
    "3e2",
    "1,0",
    " 7",
    "NaN",
    "",
    None,
    8,
    2.5,
    True,
    {},
    [],
]
DATE_STRINGS = [
    "2024-12-31",
    "2025-03-31",
    "2025-02-29",
    "2025-3-31",
    "3/31/2025",
    " 03/31/2025 ",
    "\t1/1/2025",
    None,
]
PHRASES = [
    "ÖDDITY's",
    "(eu)",
    "since",
    "a+b",
    "速報",
    "JOB",
    "cuts",
    "job cut",
    "rif",
    "rif2",
    "dismal",
    "\u00a0",
    "&",
]
VALENCES = {"": 1.0, "öddity": 0.1, "速報": -4.0}
MALFORMED_BODIES = [
    None,
    "",
    "null",
    "7",
    '"text"',
    "[]",
    "{}",
    '{"articles": {}}',
    '{"articles": []} x',
    '[{"date": ',
]


def generate_edge_case_rows(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    choice = rng.choice

    def random_timestamp() -> datetime:
        base_time = choice(
            [datetime(2024, 12, 30), datetime(2025, 6, 4), datetime(2025, 6, 28)]
        )
        return base_time + timedelta(
            days=rng.randrange(6),
            hours=choice([0, 1, 23]),
            microseconds=choice([0, 0, 1]),
        )

    def random_text() -> str | None:
        return choice(
            [None, "", *[" ".join(rng.choices(PHRASES, k=size)) for size in (1, 3, 6)]]
        )

    def make_body(payload: object) -> str | None:
        return (
            choice(MALFORMED_BODIES)
            if rng.random() < 0.2
            else json.dumps(payload, indent=choice([None, 1]))
        )

    def random_list(factory: Callable[[], dict]) -> list:
        return [
            choice([factory(), factory(), factory(), factory(), None, 3])
            for _ in range(rng.randrange(4))
        ]

    def make_rows_with_ids(
        id_column: str, count: int, factory: Callable[[], dict]
    ) -> list[dict]:
        """Generate rows with IDs below or far above the existing landing IDs, uncorrelated with the timestamps."""
        return [
            {id_column: choice([-1, 2**40]) * number, **factory()}
            for number in range(1, count + 1)
        ]

    def make_report() -> dict:
        amounts = {
            field: choice(AMOUNTS)
            for field in [*STATEMENT_FIELDS.values(), *RATIO_FIELDS.values()]
        }
        return {
            "fiscalDateEnding": choice(DATE_STRINGS),
            "date": choice(DATE_STRINGS),
            **amounts,
        }

    def make_statement_response() -> dict:
        kind = choice(["balance_sheet", "income_statement", "ratios", "other"])
        reports = random_list(make_report)
        payload = choice([reports, {"quarterlyReports": reports}])
        return {
            "ticker": choice([*TICKERS, None]),
            "report_kind": kind,
            "fetched_at": random_timestamp(),
            "body": make_body(payload),
        }

    def make_data_point() -> dict:
        month = {
            "year": choice(["2018", "2025", "25", 2025]),
            "period": choice(["M01", "M12", "M00"]),
        }
        return {**month, "value": choice(AMOUNTS)}

    def make_macro_response() -> dict:
        series = random_list(
            lambda: {
                "seriesID": choice(["UR_ALL", "LR_ALL", "lr_all"]),
                "data": random_list(make_data_point),
            }
        )
        return {
            "fetched_at": random_timestamp(),
            "body": make_body(
                {"status": "REQUEST_SUCCEEDED", "Results": {"series": series}}
            ),
        }

    def make_news_response() -> dict:
        published_at = choice(
            ["2025-03-09T02:30:00Z", "2025-02-30T00:00:00Z", "soon", None]
        )
        articles = random_list(
            lambda: {
                "title": random_text(),
                "description": random_text(),
                "publishedAt": published_at,
            }
        )
        request = {
            "ticker": choice([*TICKERS, None]),
            "page_no": choice([1, 2]),
            "fetched_at": random_timestamp(),
        }
        return {**request, "body": make_body({"articles": articles})}

    def make_price_bar() -> dict:
        timestamps = {
            "bar_time": choice(
                [random_timestamp(), random_timestamp(), random_timestamp(), None]
            ),
            "fetched_at": random_timestamp(),
        }
        return {
            "ticker": choice([*TICKERS, None]),
            "close_price": choice(NUMBERS),
            **timestamps,
        }

    def make_feed_entry() -> dict:
        fetched_at = random_timestamp()
        age = timedelta(days=choice([-5, 0, 1, 2, 3, 7]), microseconds=choice([0, 1]))
        timestamps = {
            "published_at": choice([None, fetched_at - age]),
            "fetched_at": fetched_at,
        }
        return {
            "feed_name": "",
            "ticker": choice([None, choice(TICKERS)]),
            "title": random_text(),
            "summary": random_text(),
            **timestamps,
        }

    def make_notice() -> dict:
        company = choice(
            [
                *NAMES.values(),
                "Sons & öddity",
                "oddity (eu) INC.",
                "Inc.Co",
                ",",
                "速報 a-b",
            ]
        )
        layoff = {
            "date_text": choice(DATE_STRINGS),
            "employees_affected": choice([None, -1, 2**31 - 1]),
        }
        return {
            "company": company,
            "state_code": choice(["", "unknown", None]),
            "scraped_at": random_timestamp(),
            **layoff,
        }

    def make_prediction() -> dict:
        prediction_date = random_timestamp().date()
        return {
            "ticker": choice(TICKERS),
            "prediction_date": prediction_date,
            "target_date": prediction_date + timedelta(days=choice([-1, 0, 2, 90])),
            "score": choice(
                [*NUMBERS[1:], 0.15, 0.35, 0.5, 0.58, 0.85, 0.85, 1.0, 1.0]
            ),
            "model_version": choice([None, "", "unknown"]),
        }

    def make_metric() -> dict:
        run = {
            "run_key": choice("abcé"),
            "run_name": "prediction_vs_actual",
            "started_at": random_timestamp(),
        }
        return {
            **run,
            "metric_name": choice(["precision", "recall", "Recall"]),
            "metric_value": choice(NUMBERS),
        }

    bars = make_rows_with_ids("bar_id", 400, make_price_bar)
    entries = make_rows_with_ids("entry_id", 600, make_feed_entry)
    archive_dates = [
        date(2023, 12, 20) + timedelta(days=offset) for offset in range(25)
    ]
    return {
        "companies": [
            {"company_id": -index, "ticker": ticker, "company_name": name}
            for index, (ticker, name) in enumerate(NAMES.items())
        ],
        "price_bars": bars + bars[:40],
        "statement_responses": make_rows_with_ids(
            "response_id", 150, make_statement_response
        ),
        "macro_responses": make_rows_with_ids("response_id", 120, make_macro_response),
        "news_responses": make_rows_with_ids("response_id", 300, make_news_response),
        "feed_entries": entries + entries[:60] * 2,
        "tone_lexicon": [
            {"word": word, "valence": valence} for word, valence in VALENCES.items()
        ],
        "layoff_notices": make_rows_with_ids("notice_id", 200, make_notice),
        "confirmed_layoffs": [
            {"ticker": choice(TICKERS), "event_date": random_timestamp().date()}
            for _ in range(60)
        ],
        "feature_archive": [
            {"ticker": ticker, "trade_date": trade_date, "label": choice([-1, 0, 1, 2])}
            | {name: choice(NUMBERS) for name in FEATURES}
            for ticker in NAMES
            for trade_date in archive_dates
        ],
        "prediction_log": make_rows_with_ids("prediction_id", 500, make_prediction),
        "run_metrics": make_rows_with_ids("metric_id", 30, make_metric),
    }


def copy_landing_with_edge_cases(
    source_dir: str, target_dir: Path, seed: int = 0
) -> str:
    """Copy a landing folder, appending edge-case rows to every table."""
    edge_case_rows = generate_edge_case_rows(seed)
    for name in LANDING_SCHEMAS:
        edge_case_table = build_landing_table(name, edge_case_rows[name])
        source_table = pq.read_table(f"{source_dir}/{name}.parquet").cast(
            edge_case_table.schema
        )
        pq.write_table(
            pa.concat_tables([source_table, edge_case_table]),
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)
