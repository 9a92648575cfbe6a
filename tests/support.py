"""Test helpers for comparing results and building small input datasets."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from foreshock.models.ensembles import RANDOM_FOREST, Ensemble
from foreshock.schemas import LANDING_SCHEMAS


def run_sql(sql: str, folder: str | Path) -> pa.Table:
    """Run a SQL query in DuckDB against the landing tables in a folder."""
    with duckdb.connect() as conn:
        for name in LANDING_SCHEMAS:
            if (path := Path(folder) / f"{name}.parquet").exists():
                conn.execute(
                    f"CREATE TABLE {name} AS FROM read_parquet('{path}{'/*.parquet' * path.is_dir()}')"
                )
        return conn.sql(sql).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats are compared with a 1e-9 tolerance."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in fields_floats_last:
        actual_col, expected_col = actual[field.name], expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"{field.name} is null in other rows"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=field.name,
            )
        elif not actual_col.equals(expected_col):
            mismatch_index = next(
                index
                for index, pair in enumerate(zip(actual_col, expected_col, strict=True))
                if pair[0] != pair[1]
            )
            assert (
                actual.slice(mismatch_index, 1).to_pylist()
                == expected.slice(mismatch_index, 1).to_pylist()
            )


def assert_matches_sql(df: DataFrame, sql: str, folder: str | Path) -> None:
    assert_same_table(df.toArrow(), run_sql(sql, folder))


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    assert_same_table(actual.toArrow(), expected.toArrow())


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, with nulls first."""
    rows = [tuple(row) for row in df.select(*columns or ["*"]).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def build_landing_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named landing schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(LANDING_SCHEMAS[name]))


def write_landing(folder: Path, **tables: Iterable[Mapping] | None) -> str:
    """Write a landing folder. Omitted tables are written empty, and tables passed as None are not written."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in LANDING_SCHEMAS:
        if (rows := tables.get(name, [])) is not None:
            pq.write_table(build_landing_table(name, rows), folder / f"{name}.parquet")
    return str(folder)


def corrupt_row_groups(path: Path, count: int) -> None:
    """Corrupt the first `count` row groups but keep the Parquet footer, so only reads that skip them succeed."""
    end_offset = (
        pq.ParquetFile(path).metadata.row_group(count).column(0).data_page_offset
    )
    with path.open("r+b") as file:
        file.seek(4)
        file.write(b"\xff" * (end_offset - 4))


def day(offset: int) -> date:
    """Return the date `offset` days after 2025-01-01."""
    return date(2025, 1, 1) + timedelta(days=offset)


def timestamp_at(days: float) -> datetime:
    return datetime(2025, 1, 1) + timedelta(days=days)


def small(ensemble: Ensemble) -> Ensemble:
    """Return a scaled-down ensemble of the same type, for testing the logic around model fitting."""
    size_params = {"numTrees": 12} if ensemble is RANDOM_FOREST else {"maxIter": 3}
    return ensemble.with_parameters(maxDepth=5, **size_params)
