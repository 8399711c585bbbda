"""Manage tables and views in the Spark catalog for SQL users."""

from collections.abc import Iterable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from studymart.schemas import MODEL_TABLES, SCHEMAS, STAGING
from studymart.sources.scratch import scratch_path


def create_database(spark: SparkSession, database: str, location: str) -> None:
    """Create a database at `location` if it does not already exist."""
    escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{escaped_location}'")


def unique_database_name() -> str:
    """Generate a unique database name."""
    return f"studymart_{uuid4().hex[:12]}"


def create_scratch_database(spark: SparkSession) -> str:
    """Create a uniquely named database in the checkpoint folder and return its name."""
    database = unique_database_name()
    create_database(spark, database, scratch_path(spark, "database"))
    return database


def create_tables(
    spark: SparkSession, database: str, tables: Iterable[str] = (STAGING, *MODEL_TABLES)
) -> None:
    """Create empty Parquet tables with their declared schemas, skipping any that already exist."""
    for table in tables:
        schema_ddl = SCHEMAS[table].toDDL()
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {database}.{table} ({schema_ddl}) USING parquet"
        )


def attach_table(spark: SparkSession, database: str, table: str, path: str) -> None:
    """Register existing Parquet data as an external table without copying it."""
    spark.catalog.createTable(f"{database}.{table}", path, "parquet", SCHEMAS[table])


def append_rows(table: str, df: DataFrame) -> None:
    """Insert rows by column name. Missing columns become null; unknown columns raise an error."""
    df.sparkSession.sql(f"INSERT INTO {table} BY NAME SELECT * FROM {{rows}}", rows=df)


def create_view(spark: SparkSession, view: str, query: str) -> None:
    """Create or replace a view. Its query is re-evaluated on every read."""
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query}")


def scan_table(spark: SparkSession, table: str) -> DataFrame:
    """Refresh and read a table or view, including files added by other sessions."""
    spark.catalog.refreshTable(table)
    return spark.table(table)
