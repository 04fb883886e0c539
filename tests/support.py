"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import datetime
import math
import os
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pagetide.sources.tables import SCHEMAS, table_path
from pagetide.sql_definitions import sql_definition

Rows = DataFrame | pa.Table | Iterable[tuple]


def get_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def march(day: int) -> datetime.date:
    """Return the date for a day of March 2026. Out-of-range days roll over into earlier or later months."""
    return datetime.date(2026, 3, 1) + datetime.timedelta(days=day - 1)


def at(day: int, hour: float = 0) -> datetime.datetime:
    """Return the UTC timestamp for a day and hour in March 2026."""
    return datetime.datetime(
        2026, 3, 1, tzinfo=datetime.timezone.utc
    ) + datetime.timedelta(days=day - 1, hours=hour)


def dump_path(day: int, hour: int = 0) -> str:
    date = march(day)
    return f"bronze/year={date:%Y}/month={date:%m}/day={date:%d}/pageviews-{date:%Y%m%d}-{hour:02d}0000.gz"


def create_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` is a DDL string or the name of an input table."""
    ddl = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(create_arrow_table(rows, ddl), ddl)


def silver_rows(views_by_title: dict[str, dict[int, int | None]]) -> list[tuple]:
    """Build ``daily_totals`` rows from a ``{title: {day of March: views}}`` mapping."""
    return [
        (title, views, march(day).year, march(day).month, march(day).day)
        for title, views_by_day in views_by_title.items()
        for day, views in views_by_day.items()
    ]


def write_tables(data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema), table_path(data_dir, name)
        )
    return str(data_dir)


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return pa.table(connection.sql(statement))


def run_sql_definition(data_dir: str, name: str) -> pa.Table:
    """Run the named SQL definition in DuckDB and return the result."""
    return run_sql(data_dir, sql_definition(name))


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime.datetime) and value.tzinfo:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return value


def to_sorted_tuples(rows: Rows) -> list[tuple]:
    """Return the rows as sorted tuples, comparing floats last so that rounding errors do not affect the order."""
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    records = (
        zip(*(column.to_pylist() for column in table.columns))
        if isinstance(table, pa.Table)
        else table
    )

    def sort_key(row: tuple) -> tuple:
        return [repr(v) for v in row if not isinstance(v, float)], [
            v for v in row if isinstance(v, float)
        ]

    return sorted((tuple(map(_normalize_value, row)) for row in records), key=sort_key)


def _values_equal(found: object, expected: object) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return found == expected


def assert_rows_equal(found: Rows, expected: Rows) -> None:
    """Assert that the rows match in any order, including duplicate counts, with a float tolerance of 1e-9."""
    found = to_sorted_tuples(found)
    expected = to_sorted_tuples(expected)
    for row, expected_row in zip(found, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"found {row}, expected {expected_row}"
    assert len(found) == len(
        expected
    ), f"found {len(found)} rows, expected {len(expected)}"


def get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {data_type.value_type}"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, format_type(field.type)) for field in table.schema]


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_data_file_mtimes(directory: Path | str) -> dict[str, int]:
    """Return Parquet file modification times by relative path, skipping hidden paths that readers ignore."""
    paths = (path.relative_to(directory) for path in Path(directory).rglob("*.parquet"))
    visible_paths = (
        path
        for path in paths
        if not any(part.startswith(("_", ".")) for part in path.parts)
    )
    return {str(path): (directory / path).stat().st_mtime_ns for path in visible_paths}
