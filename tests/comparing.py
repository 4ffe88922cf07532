"""Test helpers for reading tables without Spark and comparing results regardless of row order."""

from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema


def parametrize_queries(*query_names: str):
    """Parametrize a test's ``answer`` fixture over the named queries."""
    return pytest.mark.parametrize("name", query_names)


def parametrize_datasets(*datasets: str):
    """Parametrize a test's ``data_dir`` fixture over datasets: ``sample``, ``large``, ``awkward`` or ``empty``."""
    return pytest.mark.parametrize("data_dir", datasets, indirect=True)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def run_sql(data_dir: str, sql: str):
    """Run SQL in DuckDB against the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.sql(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows match, ignoring order and floating-point rounding."""

    def sort_key(row: dict) -> str:
        values = (row[name] for name in sorted(row) if not isinstance(row[name], float))
        return repr(
            [
                value.timestamp() if isinstance(value, datetime) else value
                for value in values
            ]
        )

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert actual_row == {
            k: pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
            for k, v in expected_row.items()
        }
    assert len(actual) == len(expected)


def assert_has_rows(df: DataFrame, expected: list[dict]) -> None:
    """Assert that ``df`` matches the expected rows, comparing only the columns in ``df``."""
    columns = df.columns
    assert_same_rows(
        collect_rows(df), [{name: row[name] for name in columns} for row in expected]
    )


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    expected = run_sql(data_dir, sql)
    assert df.schema.simpleString() == from_arrow_schema(expected.schema).simpleString()
    assert_same_rows(collect_rows(df), expected.to_pylist())
