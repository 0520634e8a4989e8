"""Shared test assertions and configuration helpers."""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from tallygrove.operators import (
    components,
    cooccurrence,
    group_fits,
    joins,
    matrix,
    proximity,
)
from tallygrove.sources.tables import SCHEMAS
from tallygrove.statements import build_statement

NO_AUTOMATIC_BROADCASTS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}
_DUCKDB_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def _sort_key(row: tuple) -> tuple:
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [
        float(f"{value:.6f}") for value in row if isinstance(value, float)
    ]


def _sorted_tuples(rows: DataFrame | Iterable) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = zip(*(column.to_pylist() for column in rows.toArrow().columns))
    return sorted(map(tuple, rows), key=_sort_key)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-8, abs_tol=1e-8)
    return actual == expected


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows match, ignoring order and allowing for floating-point summation error."""
    actual = _sorted_tuples(actual)
    expected = _sorted_tuples(expected)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each Parquet table in `data_dir`."""
    conn = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        conn.sql(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return conn


def to_pandas(table: pa.Table) -> pd.DataFrame:
    """Convert an Arrow table to pandas without casting nullable 64-bit IDs to floats."""
    nullable_int_types = {pa.int64(): pd.Int64Dtype(), pa.int32(): pd.Int64Dtype()}
    return table.to_pandas(types_mapper=nullable_int_types.get, date_as_object=False)


def stated(data_dir: str, name: str) -> pd.DataFrame:
    """Load the named input table or SQL statement result into pandas using DuckDB."""
    query = f"FROM {name}" if name in SCHEMAS else build_statement(name)
    return to_pandas(pa.table(connect_duckdb(data_dir).sql(query)))


def assert_matches_statement(result_df: DataFrame, data_dir: str, name: str) -> None:
    """Assert that the schema and rows match the result of the named SQL statement."""
    assert_matches_sql(result_df, data_dir, build_statement(name))


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    conn = connect_duckdb(data_dir)
    expected = conn.sql(sql)
    spark_types = [
        _DUCKDB_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert result_df.dtypes == list(zip(expected.columns, spark_types))
    assert_rows_equal(result_df, expected.fetchall())


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def lowered_limits(spark: SparkSession) -> Iterator[None]:
    """Lower all size thresholds so small tables exercise the code paths for large, skewed data."""
    with pytest.MonkeyPatch.context() as patch, settings(
        spark, NO_AUTOMATIC_BROADCASTS
    ):
        patch.setattr(joins, "HOT_KEY_ROWS", 5)
        patch.setattr(joins, "KEY_SLOTS", 256)
        patch.setattr(joins, "MAX_BROADCAST_ROWS", 1)
        patch.setattr(joins, "BITMAP_WORDS", 2)
        patch.setattr(matrix, "ENTRIES_PER_TASK", 700)
        patch.setattr(components, "EDGES_PER_TASK", 100)
        patch.setattr(components, "LAST_PASS_EDGES", 100)
        patch.setattr(cooccurrence, "PRODUCTS_PER_TASK", 4_000)
        patch.setattr(cooccurrence, "CELLS_PER_PIECE", 8)
        patch.setattr(cooccurrence, "LONG_ROW_ENTRIES", 25)
        patch.setattr(proximity, "SITES_PER_CUBE", 30)
        patch.setattr(proximity, "TESTS_PER_SHARD", 500)
        patch.setattr(group_fits, "VALUES_PER_TASK", 70)
        yield
