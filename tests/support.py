"""Helpers for writing small test tables and comparing a job's result with its reference SQL."""

import math
import os
from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from heatledger import crosscheck
from heatledger.sources.tables import SCHEMAS, column_types

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}
SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}
NON_NULL_DEFAULTS = {
    "synced_at": datetime(2025, 1, 1),
    "requested_at": datetime(2025, 1, 1),
}


def data_folder(dataset_name: str) -> str:
    """Return the path of a generated dataset, such as ``sf0.01``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / dataset_name)


def arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with an inspection table's schema. Omitted columns are null unless in ``NON_NULL_DEFAULTS``."""
    schema = pa.schema(
        [
            (column, ARROW_TYPES[dtype])
            for column, dtype in column_types(table_name).items()
        ]
    )
    return pa.Table.from_pylist([{**NON_NULL_DEFAULTS, **row} for row in rows], schema)


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all inspection tables as Parquet and return the folder path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def database(source: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in the source folder."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{source}/{name}.parquet").create_view(name)
    return connection


def run_reference_sql(query_name: str, source: str) -> list[dict]:
    """Run one of the package's SQL statements in DuckDB and return the rows as dicts."""
    with database(source) as connection:
        result = connection.sql(crosscheck.build_sql_statement(query_name))
        columns = result.columns
        return [dict(zip(columns, row)) for row in result.fetchall()]


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    spark_schema = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(table, spark_schema)


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, *key_columns: str) -> dict:
    """Collect rows into a dict keyed by one column, or by a tuple of several. The key must be unique."""
    rows = collect_records(df)
    rows_by_key = {
        (
            row[key_columns[0]]
            if len(key_columns) == 1
            else tuple(row[name] for name in key_columns)
        ): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{key_columns} is not unique"
    return rows_by_key


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, allowing for floating-point rounding."""

    def sort_key(row: tuple) -> str:
        return repr([value for value in row if not isinstance(value, float)]) + repr(
            tuple(row)
        )

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    actual = sorted(actual, key=sort_key)
    expected = sorted(expected, key=sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, source: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query result."""
    with database(source) as connection:
        expected = connection.sql(sql)
        assert df.dtypes == list(
            zip(expected.columns, map(_spark_type, map(str, expected.types)))
        )
        assert_same_rows(
            [tuple(row.values()) for row in collect_records(df)], expected.fetchall()
        )


def _spark_type(duckdb_type: str) -> str:
    if duckdb_type.endswith("[]"):
        return f"array<{_spark_type(duckdb_type[:-2])}>"
    return SPARK_TYPES[duckdb_type]
