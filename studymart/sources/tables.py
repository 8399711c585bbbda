"""Read registry tables from a data directory."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from studymart.model import Model
from studymart.schemas import SCHEMAS, STAGING
from studymart.sources import catalog
from studymart.sources.warehouse import Warehouse, scratch_warehouse

# Limit the input per micro-batch so that a failure partway through a backlog repeats little work.
BATCH_BYTES = 16 * 2**30


class DataFolder:
    """A snapshot of a warehouse, or a directory with a `<table>.parquet` path for each table."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._release = Warehouse(spark, data_dir).latest()

    def path(self, table: str) -> str:
        """Return the path Spark reads the table from."""
        if table in self._release:
            return self._release.path(table)
        return f"{self._release.warehouse.root}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self._spark.read.schema(SCHEMAS[table]).parquet(self.path(table))


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one registry table."""
    return DataFolder(spark, data_dir).read(table)


def read_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the denormalized staging table, whose columns are all strings."""
    return read_table(spark, data_dir, STAGING)


def read_model(spark: SparkSession, data_dir: str) -> Model:
    """Return a `Model` over the six normalized tables."""
    return Model(DataFolder(spark, data_dir).read)


def stream_table(
    spark: SparkSession, data_dir: str, table: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read a registry table as a file stream."""
    # Use a glob so the path can be a single file; a plain path would have to be a directory.
    parent, name = DataFolder(spark, data_dir).path(table).rsplit("/", 1)
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.parquet(f"{parent}/{{{name}}}")


def attach_tables(spark: SparkSession, data_dir: str, tables: Iterable[str]) -> str:
    """Register tables in a new scratch database without copying data, and return its name."""
    folder = DataFolder(spark, data_dir)
    database = catalog.create_scratch_database(spark)
    for table in tables:
        catalog.attach_table(spark, database, table, folder.path(table))
    return database


def create_working_copy(
    spark: SparkSession,
    data_dir: str,
    *writable_tables: str,
    reading: Iterable[str] = (),
) -> Warehouse:
    """Create a scratch warehouse for a job that must not modify the data directory.

    `writable_tables` are copied. The read-only tables in `reading` are referenced in place.
    """
    folder = DataFolder(spark, data_dir)
    draft = scratch_warehouse(spark).draft()
    draft.replace(**{table: folder.read(table) for table in writable_tables})
    for table in reading:
        draft.refer(table, SCHEMAS[table].toDDL(), folder.path(table))
    return draft.publish().warehouse
