"""Streaming jobs that load incoming files and submissions into warehouse tables.

Each job applies the same rules as the corresponding batch load, so both produce the same rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from studymart.plans import ingest, inserts, load, normalize
from studymart.plans.ingest import DEFAULT_INGEST_RULES, IngestRules
from studymart.schemas import CONDITIONS, ListColumnSpec
from studymart.sources import exports
from studymart.sources.scratch import materialize
from studymart.sources.tables import BATCH_BYTES
from studymart.sources.warehouse import Draft, Warehouse
from studymart.streaming.sink import deduplicate_submissions, publish_stream


def ingest_exports(
    folder: str,
    warehouse: Warehouse,
    rules: IngestRules = DEFAULT_INGEST_RULES,
    batch_bytes: int = BATCH_BYTES,
    every: str | None = None,
) -> StreamingQuery:
    """Append each new CSV file in `folder` to the staging table exactly once.

    Files must arrive complete, with all their parts; until then, prefix their name with `_` or `.`.
    A malformed file is reported in `export_files` and does not fail the stream.
    """

    def stage_batch(draft: Draft, new_files: DataFrame) -> None:
        if (processed_files := draft.stored("export_files")) is not None:
            new_files = new_files.join(processed_files, "file_name", "left_anti")
        if paths := [path for (path,) in new_files.select("path").distinct().collect()]:
            ingest.stage_chunks(
                draft, exports.read_chunks(draft.spark, folder, paths), rules
            )

    file_stream = exports.stream_new_files(warehouse.spark, folder, batch_bytes)
    return publish_stream(file_stream, warehouse, "exports", stage_batch, every=every)


def insert_rows(
    stream_df: DataFrame,
    warehouse: Warehouse,
    table: str,
    strict: bool = False,
    every: str | None = None,
) -> StreamingQuery:
    """Insert incoming rows into a model table, enforcing the same key constraints as `inserts`."""

    def insert_batch(draft: Draft, batch_df: DataFrame) -> None:
        inserts.insert_into_draft(draft, {table: batch_df}, strict)

    return publish_stream(
        stream_df, warehouse, f"inserts_into_{table}", insert_batch, every=every
    )


def extend_dimension(
    feed: DataFrame,
    warehouse: Warehouse,
    listing: ListColumnSpec = CONDITIONS,
    every: str | None = None,
) -> StreamingQuery:
    """Add new names to a dimension with the next available ids. Existing ids never change."""

    def load_dimension_batch(draft: Draft, batch_df: DataFrame) -> None:
        load.load_batch(draft, batch_df, listing.dimension)

    lists_df = feed.select(listing.dimension, *listing.details.values())
    return publish_stream(
        lists_df, warehouse, listing.dimension, load_dimension_batch, every=every
    )


def link_by_title(
    feed: DataFrame,
    warehouse: Warehouse,
    listing: ListColumnSpec = CONDITIONS,
    every: str | None = None,
) -> StreamingQuery:
    """Match revised records to trials by title and link the existing dimension names they list.

    Links already in the bridge table are skipped, and links are never deleted.
    """

    def load_bridge_batch(draft: Draft, batch_df: DataFrame) -> None:
        load.load_batch(draft, materialize(batch_df), listing.bridge)

    lists_df = feed.select("brief_title", listing.dimension, *listing.details.values())
    return publish_stream(
        lists_df, warehouse, listing.bridge, load_bridge_batch, every=every
    )


def look_up_trials(
    feed: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Convert deduplicated submissions to typed trial rows and look up their organization ids.

    Rows are appended to `submitted_trials`, or to `unmatched_submissions` if no name matches.
    """

    def enrich_batch(draft: Draft, batch_df: DataFrame) -> None:
        organizations = draft.read("organizations")
        trials = normalize.with_organization_id(
            materialize(batch_df), organizations, how="left"
        )
        is_matched = col("organization_id").isNotNull()
        draft.append(
            submitted_trials=trials.filter(is_matched),
            unmatched_submissions=trials.filter(~is_matched),
        )

    submissions = deduplicate_submissions(
        normalize.typed_records(feed, "submission_id")
    )
    return publish_stream(
        submissions, warehouse, "submitted_trials", enrich_batch, every=every
    )
