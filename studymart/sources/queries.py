"""Run catalog operations on a data folder's tables in a new scratch database."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from studymart.operators.keys import next_id
from studymart.operators.ordering import assign_ids
from studymart.operators.reshape import union_by_name
from studymart.plans.normalize import organization_values
from studymart.schemas import MODEL_TABLES, STAGING
from studymart.session import run_in_parallel
from studymart.sources import catalog
from studymart.sources.tables import attach_tables, read_staging, read_table

CONDITION_ACTIVITY_QUERY = """
SELECT condition_name, sum(links) AS links
FROM (SELECT condition_id, count(*) AS links FROM {database}.trial_conditions GROUP BY condition_id)
JOIN {database}.conditions USING (condition_id)
GROUP BY condition_name
"""


def create_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load the staging and model catalog tables; return their schemas and row counts."""
    database = catalog.create_scratch_database(spark)
    catalog.create_tables(spark, database)

    def load_table(table: str) -> DataFrame:
        catalog.append_rows(f"{database}.{table}", read_table(spark, data_dir, table))
        table_df = catalog.scan_table(spark, f"{database}.{table}")
        schema_ddl = ", ".join(
            f"{name} {data_type}" for name, data_type in table_df.dtypes
        )
        summary_df = table_df.agg(lit(table), lit(schema_ddl), count("*"))
        return summary_df.toDF("table_name", "table_columns", "row_count")

    return union_by_name(
        run_in_parallel(
            spark, [partial(load_table, table) for table in (STAGING, *MODEL_TABLES)]
        )
    )


def append_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load existing organizations, then append those from staging, even if already present."""
    database = catalog.create_scratch_database(spark)
    catalog.create_tables(spark, database, ["organizations"])
    table = f"{database}.organizations"
    catalog.append_rows(table, read_table(spark, data_dir, "organizations"))

    incoming_df = organization_values(read_staging(spark, data_dir)).distinct()
    start_id = next_id(catalog.scan_table(spark, table), "organization_id")
    catalog.append_rows(
        table, assign_ids(incoming_df, incoming_df.columns, "organization_id", start_id)
    )
    return catalog.scan_table(spark, table)


def create_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and read a view of link counts per condition name."""
    database = attach_tables(spark, data_dir, ["trial_conditions", "conditions"])
    view = f"{database}.condition_activity"
    catalog.create_view(spark, view, CONDITION_ACTIVITY_QUERY.format(database=database))
    return catalog.scan_table(spark, view)


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full trials table through the catalog."""
    database = attach_tables(spark, data_dir, ["trials"])
    return catalog.scan_table(spark, f"{database}.trials")
