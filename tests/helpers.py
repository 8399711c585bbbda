"""Helpers for building test tables and comparing results with each other and with reference SQL."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from studymart.schemas import RECORD_COLUMNS, SCHEMAS, STAGING

_SQL_TYPES = {"string": "VARCHAR", "int": "INTEGER"}


def arrow_table(name: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build a registry table in Arrow from tuples or dicts. Missing columns are null."""
    schema = to_arrow_schema(SCHEMAS[name])
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def table(spark: SparkSession, name: str, rows: Iterable[Mapping | tuple]) -> DataFrame:
    """Return the result of `arrow_table` as a DataFrame."""
    return spark.createDataFrame(arrow_table(name, rows))


def staging_table(spark: SparkSession, *records: Mapping) -> DataFrame:
    """Build a staging table with `source_row` numbered from 1 in input order."""
    return table(
        spark, STAGING, [{"source_row": n, **row} for n, row in enumerate(records, 1)]
    )


def make_df(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from a DDL schema string and row tuples."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def write_data_folder(
    data_dir: Path, tables: Mapping[str, Iterable[Mapping | tuple]]
) -> str:
    """Write every registry table to `data_dir` as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, preserving order."""
    return [tuple(row) for row in df.collect()]


def row_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Return rows as a multiset, ignoring order but counting duplicates."""
    return Counter(collect_rows(rows) if isinstance(rows, DataFrame) else rows)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the tables in `data_dir` registered as views."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def assert_matches_sql(
    result: DataFrame, sql: str, data_dir: str, generated_ids: Sequence[str] = ()
) -> None:
    """Assert that the column names, column types and rows match the reference SQL result.

    The `generated_ids` columns may be assigned in a different order, but must map one-to-one to
    the expected IDs. The first must also contain the same set of IDs; the others may reference
    only a subset of their table.
    """
    data_cols = [name for name in result.columns if name not in generated_ids]
    with connect_duckdb(data_dir) as connection:
        reference = connection.sql(sql)
        types = [
            (name, _SQL_TYPES.get(dtype, dtype.upper()))
            for name, dtype in result.dtypes
        ]
        assert types == list(zip(reference.columns, map(str, reference.types)))
        expected = _sorted_rows(
            reference.to_arrow_table().select([*data_cols, *generated_ids])
        )
    actual = _sorted_rows(result.toArrow().select([*data_cols, *generated_ids]))
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row[: len(data_cols)] != expected_row[: len(data_cols)]:
            approx_row = [
                pytest.approx(x, rel=1e-9) if isinstance(x, float) else x
                for x in expected_row
            ]
            assert actual_row[: len(data_cols)] == tuple(approx_row[: len(data_cols)])
    for i in range(len(data_cols), len(result.columns)):
        id_pairs = {
            (actual_row[i], expected_row[i])
            for actual_row, expected_row in zip(actual, expected)
        }
        actual_ids, expected_ids = (
            {pair[side] for pair in id_pairs} for side in (0, 1)
        )
        assert len(actual_ids) == len(expected_ids) == len(id_pairs)
        assert actual_ids == expected_ids or i > len(data_cols)


def plan_text(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def _sorted_rows(data: pa.Table) -> list[tuple]:
    def strip_timezone(value):
        return value.replace(tzinfo=None) if isinstance(value, datetime) else value

    rows = zip(*(map(strip_timezone, column.to_pylist()) for column in data.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def csv_record(record: Mapping, quote_all: bool = False) -> str:
    """Serialize a record as CSV without a line terminator. Missing columns are null."""

    def format_field(value: str | None) -> str:
        if value is None:
            return ""
        needs_quotes = quote_all or value == "" or any(char in value for char in '",\n')
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value

    return ",".join(format_field(record.get(column)) for column in RECORD_COLUMNS)


@contextmanager
def started_together(tasks: Mapping[str, Callable]) -> Iterator[dict[str, Future]]:
    """Submit tasks to a thread pool. Small Spark jobs mostly wait, so they can run concurrently."""
    pool = ThreadPoolExecutor(max_workers=6)
    try:
        yield {name: pool.submit(task) for name, task in tasks.items()}
    finally:
        pool.shutdown(cancel_futures=True)
