"""Queries that run a streaming job to completion over a table in a data directory.

Each publishes to a new warehouse in the checkpoint directory and reads its result from there.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from studymart.operators.keys import next_id, unseen_keys
from studymart.operators.reshape import union_by_name
from studymart.schemas import STAGING
from studymart.sources.tables import stream_table, create_working_copy
from studymart.sources.warehouse import scratch_warehouse
from studymart.streaming import loads, monitors


def stream_organization_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trials per organization name as staging rows arrive."""
    warehouse = scratch_warehouse(spark)
    staging = stream_table(spark, data_dir, STAGING)
    monitors.track_organization_activity(staging, warehouse).awaitTermination()
    return warehouse.read("organization_trials")


def stream_daily_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time and late submissions per day and organization class as they arrive."""
    warehouse = scratch_warehouse(spark)
    monitors.track_daily_submissions(
        _read_feed_stream(spark, data_dir), warehouse
    ).awaitTermination()
    return warehouse.read("daily_submissions")


def stream_current_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count studies by current status as revisions arrive out of order."""
    warehouse = scratch_warehouse(spark)
    monitors.track_current_status(
        _read_feed_stream(spark, data_dir), warehouse
    ).awaitTermination()
    return warehouse.read("status_counts")


def stream_condition_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ids to new condition names in a copy of the dimension and return the new rows."""
    warehouse = create_working_copy(spark, data_dir, "conditions")
    first_new_id = next_id(warehouse.read("conditions"), "condition_id")
    loads.extend_dimension(
        _read_feed_stream(spark, data_dir), warehouse
    ).awaitTermination()
    return warehouse.read("conditions").filter(col("condition_id") >= first_new_id)


def stream_title_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add links from revised records to a copy of the bridge table and return the new rows."""
    warehouse = create_working_copy(
        spark, data_dir, "trial_conditions", reading=["trials", "conditions"]
    )
    existing_links = warehouse.read("trial_conditions")
    loads.link_by_title(
        _read_feed_stream(spark, data_dir), warehouse
    ).awaitTermination()
    return unseen_keys(warehouse.read("trial_conditions"), existing_links)


def stream_trial_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert deduplicated submissions to typed trial rows and look up their organization ids."""
    warehouse = create_working_copy(spark, data_dir, reading=["organizations"])
    loads.look_up_trials(
        _read_feed_stream(spark, data_dir), warehouse
    ).awaitTermination()
    trials = union_by_name(
        [warehouse.read("submitted_trials"), warehouse.read("unmatched_submissions")]
    )
    return trials.select(
        "submission_id",
        "organization_id",
        "brief_title",
        "phase",
        "status",
        "start_date",
    )


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "staging_feed")
