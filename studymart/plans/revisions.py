"""Apply the revision feed, which can contain late, out-of-order and duplicate records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, struct

from studymart.operators.joins import skew_join
from studymart.operators.keys import next_id
from studymart.operators.ordering import (
    BLOCK,
    assign_ids,
    continue_numbering,
    range_blocks,
    running_sum_in_block,
    with_previous,
)
from studymart.operators.reshape import union_by_name
from studymart.schemas import RECORD_COLUMNS, STAGING, STUDY_KEY
from studymart.sources.scratch import materialize
from studymart.sources.warehouse import Warehouse


def has_study_key() -> Column:
    """Return a predicate that both study key columns, sponsor and title, are non-null."""
    sponsor, title = STUDY_KEY
    return col(sponsor).isNotNull() & col(title).isNotNull()


def version_sort_key() -> Column:
    """Return the sort key for a study's versions: submission time (nulls first), then id."""
    return struct("submitted_at", "submission_id")


def latest_versions(feed: DataFrame) -> DataFrame:
    """Return the latest row per study, using partial aggregation to reduce shuffle size."""
    version = struct(*(column for column in feed.columns if column not in STUDY_KEY))
    return (
        feed.filter(has_study_key())
        .groupBy(*STUDY_KEY)
        .agg(max_by(version, version_sort_key()).alias("version"))
        .select(*STUDY_KEY, "version.*")
        .select(feed.columns)
    )


def apply_feed(warehouse: Warehouse, feed: DataFrame) -> DataFrame:
    """Upsert each study's latest feed version into staging, updating every matching row.

    New studies are inserted with the next available `source_row` numbers, and feed rows with an
    incomplete study key go to `quarantined_submissions`. Returns every row of the resulting table
    with its previous `source_row` as `stored_row`, the `submission_id` applied to it, and a
    `change_kind` of kept, unchanged, updated or inserted.
    """
    draft = warehouse.draft()
    staging = draft.read(STAGING)
    merged = materialize(_merge_versions(staging, materialize(latest_versions(feed))))

    is_new = col("change_kind") == "inserted"
    next_source_row = next_id(staging, "source_row")
    new_rows = merged.filter(is_new).drop("source_row")
    inserted = assign_ids(new_rows, ["submission_id"], "source_row", next_source_row)
    rows = union_by_name(
        [merged.filter(~is_new).withColumn("stored_row", col("source_row")), inserted]
    )
    draft.replace(
        **{STAGING: rows.select(staging.columns)},
        quarantined_submissions=feed.filter(~has_study_key()),
    )
    draft.publish()
    return rows.select(
        "source_row", "stored_row", "submission_id", "change_kind", *RECORD_COLUMNS
    )


def _merge_versions(staging: DataFrame, latest: DataFrame) -> DataFrame:
    revisions = latest.select(
        *STUDY_KEY, "submission_id", struct(*RECORD_COLUMNS).alias("new")
    )
    is_unchanged = " AND ".join(
        f"{column} <=> new.{column}" for column in RECORD_COLUMNS
    )
    existing = skew_join(staging, revisions, STUDY_KEY, "left").selectExpr(
        *(column for column in staging.columns if column not in RECORD_COLUMNS),
        *(
            f"if(new IS NULL, {column}, new.{column}) AS {column}"
            for column in RECORD_COLUMNS
        ),
        f"if(new IS NULL, 'kept', if({is_unchanged}, 'unchanged', 'updated')) AS change_kind",
        "submission_id",
    )
    new_studies = latest.join(
        staging.select(*STUDY_KEY).distinct(), list(STUDY_KEY), "left_anti"
    )
    inserted = new_studies.select("submission_id", *RECORD_COLUMNS)
    return union_by_name(
        [existing, inserted.withColumn("change_kind", lit("inserted"))]
    )


def status_periods(feed: DataFrame) -> DataFrame:
    """Build each study's SCD Type 2 status history, ordered by submission time, not arrival time.

    Returns the study key, period_no, status, valid_from, valid_to (null for the current period) and
    the submission count. A study with many versions is processed across multiple range blocks.
    """
    study_key = list(STUDY_KEY)
    versions = (
        feed.filter(has_study_key() & col("submitted_at").isNotNull())
        .select(
            *study_key,
            "submitted_at",
            "submission_id",
            col("overall_status").alias("status"),
        )
        .distinct()
    )
    blocks = range_blocks(versions, [*study_key, "submitted_at", "submission_id"])
    status_runs = materialize(
        with_previous(blocks, study_key, "status")
        .withColumn(
            "changed", (~col("previous").eqNullSafe(struct("status"))).cast("int")
        )
        .withColumn("local_no", running_sum_in_block("changed", study_key))
        .groupBy(*study_key, BLOCK, "local_no", "status")
        .agg(F.min("submitted_at").alias("valid_from"), count("*").alias("submissions"))
    )

    status_runs = continue_numbering(status_runs, study_key, "local_no", "period_no")
    period_ends = status_runs.filter(col("period_no") > 1).select(
        *study_key,
        (col("period_no") - 1).alias("period_no"),
        col("valid_from").alias("valid_to"),
    )
    return (
        union_by_name([status_runs, period_ends])
        .groupBy(*study_key, col("period_no").cast("int").alias("period_no"))
        .agg(
            F.max("status").alias("status"),
            F.min("valid_from").alias("valid_from"),
            F.min("valid_to").alias("valid_to"),
            F.sum("submissions").alias("submissions"),
        )
    )
