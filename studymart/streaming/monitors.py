"""Streaming jobs that maintain report tables, matching a batch run over the same input."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, unix_micros
from pyspark.sql.streaming import StreamingQuery

from studymart.functions.dates import utc_day
from studymart.operators.ranking import count_by, sum_by
from studymart.operators.reshape import union_by_name
from studymart.plans.normalize import organization_values
from studymart.plans.revisions import latest_versions, version_sort_key
from studymart.schemas import ORGANIZATION_COLUMNS, STUDY_KEY
from studymart.sources.buckets import DEFAULT_BUCKETS, AffectedBuckets
from studymart.sources.scratch import materialize
from studymart.sources.warehouse import Draft, Warehouse
from studymart.streaming.sink import deduplicate_submissions, publish_stream

LATE_AFTER_HOURS = 168
MICROSECONDS_PER_HOUR = 3_600_000_000

_STATUS_GROUP = ("organization_class", "overall_status")


def track_organization_activity(
    staging: DataFrame,
    warehouse: Warehouse,
    buckets: int = DEFAULT_BUCKETS,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain trial counts per name in `organization_trials`, matching a full load joined on name.

    `organization_rows` stores row counts per name and class, so a late-arriving class also fans out
    earlier rows. Each batch reads and rewrites only the affected buckets of both tables.
    """

    def upsert_batch(draft: Draft, batch_df: DataFrame) -> None:
        batch_counts = materialize(
            count_by(batch_df, *ORGANIZATION_COLUMNS, name="rows")
        )
        affected_buckets = AffectedBuckets(
            draft, batch_counts, ["organization_name"], buckets
        )
        existing = affected_buckets.stored("organization_rows")
        combined = (
            batch_counts
            if existing is None
            else union_by_name([batch_counts, existing])
        )
        counts = sum_by(combined, *ORGANIZATION_COLUMNS, name="rows")
        activity = (
            counts.groupBy("organization_name")
            .agg(F.sum("rows").alias("staging_rows"), count("*").alias("classes"))
            .withColumn("trials", col("staging_rows") * col("classes"))
        )
        affected_buckets.replace("organization_rows", counts)
        affected_buckets.replace("organization_trials", activity)

    organizations = organization_values(staging).dropna(subset="organization_name")
    return publish_stream(
        organizations, warehouse, "organization_trials", upsert_batch, every=every
    )


def track_daily_submissions(
    feed: DataFrame,
    warehouse: Warehouse,
    late_after_hours: int = LATE_AFTER_HOURS,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain on-time and late submission counts per UTC day and class in `daily_submissions`.

    No watermark is set, because it would drop the late rows that need to be counted.
    """

    def overwrite_counts(draft: Draft, counts: DataFrame) -> None:
        draft.replace(daily_submissions=counts)

    delay_micros = unix_micros("posted_at") - unix_micros("submitted_at")
    submissions = feed.filter(col("submitted_at").isNotNull()).select(
        "submission_id",
        utc_day("submitted_at").alias("submitted_day"),
        "organization_class",
        (delay_micros > late_after_hours * MICROSECONDS_PER_HOUR).alias("is_late"),
    )
    counts = (
        deduplicate_submissions(submissions)
        .groupBy("submitted_day", "organization_class")
        .agg(
            count_if(~col("is_late")).alias("on_time"),
            count_if("is_late").alias("late"),
        )
    )
    return publish_stream(
        counts, warehouse, "daily_submissions", overwrite_counts, "complete", every
    )


def track_current_status(
    feed: DataFrame,
    warehouse: Warehouse,
    buckets: int = DEFAULT_BUCKETS,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert each study's latest version into `study_versions` and maintain `status_counts`.

    Each batch reads and rewrites only the affected buckets, and adjusts the counts per class and
    status by adding new versions and subtracting superseded ones.
    """

    def upsert_batch(draft: Draft, batch_df: DataFrame) -> None:
        incoming = materialize(latest_versions(batch_df))
        affected_buckets = AffectedBuckets(draft, incoming, STUDY_KEY, buckets)
        existing = affected_buckets.stored("study_versions")
        existing = incoming.limit(0) if existing is None else existing
        changes = _filter_newer_versions(incoming, existing)
        draft.replace(
            status_counts=_apply_count_deltas(draft.stored("status_counts"), changes)
        )
        unchanged = existing.join(changes, list(STUDY_KEY), "left_anti")
        affected_buckets.replace(
            "study_versions",
            union_by_name([changes.select(batch_df.columns), unchanged]),
        )

    return publish_stream(feed, warehouse, "study_versions", upsert_batch, every=every)


def _filter_newer_versions(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return new studies and newer versions, with any previous class and status as `vacated`."""
    previous = existing.select(
        *STUDY_KEY,
        version_sort_key().alias("former_recency"),
        struct(*_STATUS_GROUP).alias("vacated"),
    )
    is_newer = col("former_recency").isNull() | (
        version_sort_key() > col("former_recency")
    )
    return materialize(
        incoming.join(previous, list(STUDY_KEY), "left").filter(is_newer)
    )


def _apply_count_deltas(counts: DataFrame | None, changes: DataFrame) -> DataFrame:
    increments = changes.select(*_STATUS_GROUP, lit(1).alias("studies"))
    decrements = changes.dropna(subset="vacated").select(
        "vacated.*", lit(-1).alias("studies")
    )
    dfs = (
        [increments, decrements] if counts is None else [counts, increments, decrements]
    )
    return sum_by(union_by_name(dfs), *_STATUS_GROUP, name="studies").filter(
        col("studies") > 0
    )
