"""Check that streaming output matches the reference SQL across micro-batches and restarts."""

import os
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from studymart.operators.keys import unseen_keys
from studymart.plans.sql import LATEST_VERSIONS
from studymart.schemas import STAGING
from studymart.sources.tables import read_table, stream_table
from studymart.sources.warehouse import Draft, Warehouse
from studymart.streaming import loads, monitors, sql
from tests.helpers import (
    arrow_table,
    assert_matches_sql,
    row_multiset,
    csv_record,
    collect_rows,
)


def run_until_crash(start_stream, after_publishing):
    """Run a stream and inject a failure just before or after it publishes its next micro-batch."""
    original_publish = Draft.publish

    def failing_publish(draft, last_batches):
        if after_publishing:
            original_publish(draft, last_batches)
        raise OSError("made-up outage")

    expected_failure = pytest.raises(StreamingQueryException, match="outage")
    with pytest.MonkeyPatch.context() as patch, expected_failure:
        patch.setattr(Draft, "publish", failing_publish)
        start_stream().awaitTermination()


def run_with_crashes(write_batch, start_stream):
    """Stream three input batches, injecting one failure before publishing and one after."""
    write_batch(0)
    run_until_crash(start_stream, after_publishing=False)
    run_until_crash(start_stream, after_publishing=True)
    write_batch(1)
    write_batch(2)
    start_stream().awaitTermination()


@pytest.fixture
def replay(spark, awkward_dir, warehouse, tmp_path):
    """Return a runner that publishes `seed_tables` and streams edge-case data in three batches."""

    def run(job, source, *seed_tables):
        source_rows = pq.read_table(f"{awkward_dir}/{source}.parquet")
        input_dir = tmp_path / f"{source}.parquet"
        input_dir.mkdir()

        def write_batch(batch_id):
            batch_rows = source_rows.take(list(range(batch_id, len(source_rows), 3)))
            pq.write_table(batch_rows, input_dir / f"{batch_id}.parquet")

        before = warehouse.publish(
            **{name: read_table(spark, awkward_dir, name) for name in seed_tables}
        )
        stream_df = stream_table(spark, str(tmp_path), source, batch_bytes=1)
        run_with_crashes(write_batch, partial(job, stream_df, warehouse))
        assert warehouse.latest().number == before.number + 3
        return before

    return run


def test_organization_activity(replay, warehouse, awkward_dir):
    replay(monitors.track_organization_activity, STAGING)
    actual_df = warehouse.read("organization_trials")
    assert_matches_sql(actual_df, sql.STREAM_ORGANIZATION_ACTIVITY, awkward_dir)


def test_daily_submissions(replay, warehouse, awkward_dir):
    replay(monitors.track_daily_submissions, "staging_feed")
    actual_df = warehouse.read("daily_submissions")
    assert_matches_sql(actual_df, sql.STREAM_DAILY_SUBMISSIONS, awkward_dir)


def test_current_status(replay, warehouse, awkward_dir):
    replay(monitors.track_current_status, "staging_feed")
    assert_matches_sql(
        warehouse.read("status_counts"), sql.STREAM_CURRENT_STATUS, awkward_dir
    )

    latest_df = warehouse.read("study_versions").select("submission_id", "conditions")
    expected_sql = f"SELECT submission_id, conditions FROM ({LATEST_VERSIONS})"
    assert_matches_sql(latest_df, expected_sql, awkward_dir)


@pytest.mark.parametrize(
    ("track", "kept"),
    [
        (monitors.track_current_status, "study_versions"),
        (monitors.track_organization_activity, "organization_trials"),
    ],
)
def test_small_batch_upsert_rewrites_only_affected_bucket(spark, tmp_path, track, kept):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), database=f"with_{kept}")
    (tmp_path / "staging_feed.parquet").mkdir()
    files = []
    for batch_id, sponsor_ids in enumerate([range(100), [7]]):
        submissions = [
            {
                "submission_id": batch_id,
                "organization_full_name": f"Lab {n}",
                "brief_title": "Alpha",
            }
            for n in sponsor_ids
        ]
        path = tmp_path / "staging_feed.parquet" / f"{batch_id}.parquet"
        pq.write_table(arrow_table("staging_feed", submissions), path)
        track(
            stream_table(spark, str(tmp_path), "staging_feed"), warehouse
        ).awaitTermination()
        assert (
            spark.table(f"with_{kept}.{kept}").columns == warehouse.read(kept).columns
        )
        assert spark.table(f"with_{kept}.{kept}").count() == 100
        files.append(set(warehouse.read(kept).inputFiles()))
    assert (
        len(files[0]) > 10 and len(files[0] - files[1]) == len(files[1] - files[0]) == 1
    )


def test_condition_dimension(replay, warehouse, awkward_dir):
    initial_df = replay(loads.extend_dimension, "staging_feed", "conditions").read(
        "conditions"
    )
    assert row_multiset(initial_df) < row_multiset(warehouse.read("conditions"))

    inserted_df = warehouse.read("conditions").exceptAll(initial_df)
    expected_sql = f"SELECT condition_name FROM ({sql.STREAM_CONDITION_DIMENSION})"
    assert_matches_sql(inserted_df.select("condition_name"), expected_sql, awkward_dir)
    new_ids = [row.condition_id for row in inserted_df.collect()]
    assert (
        len(set(new_ids)) == len(new_ids)
        and min(new_ids) > max(collect_rows(initial_df))[0]
    )


def test_title_links(replay, warehouse, awkward_dir):
    before = replay(
        loads.link_by_title, "staging_feed", "trials", "conditions", "trial_conditions"
    )
    inserted_df = unseen_keys(
        warehouse.read("trial_conditions"), before.read("trial_conditions")
    )
    assert_matches_sql(inserted_df, sql.STREAM_TITLE_LINKS, awkward_dir)


def test_trial_lookup(replay, warehouse, awkward_dir):
    replay(loads.look_up_trials, "staging_feed", "organizations")
    for name, null_check in [
        ("submitted_trials", "NOT NULL"),
        ("unmatched_submissions", "NULL"),
    ]:
        expected_sql = f"""
        SELECT submission_id, organization_id, start_date FROM ({sql.STREAM_TRIAL_LOOKUP})
        WHERE organization_id IS {null_check}
        """
        actual_df = warehouse.read(name).select(
            "submission_id", "organization_id", "start_date"
        )
        assert_matches_sql(actual_df, expected_sql, awkward_dir)


def test_ingest_loads_files_exactly_once_and_continues_after_malformed_file(
    warehouse, tmp_path
):
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    valid_record = csv_record({"full_title": "two\nlines"})
    # The second file is intentionally malformed.
    batches = [[valid_record, valid_record], [valid_record, "too,few"], [valid_record]]

    def write_batch(batch_id):
        path = export_dir / f"{batch_id}.csv"
        path.write_text("\n".join(["header", *batches[batch_id]]))
        os.utime(path, (batch_id, batch_id))

    run_with_crashes(
        write_batch,
        partial(loads.ingest_exports, str(export_dir), warehouse, batch_bytes=1),
    )
    staging_df = warehouse.read(STAGING).select(
        "source_row", "file_name", "record_no", "full_title"
    )
    expected = [(1, "0.csv", 1), (2, "0.csv", 2), (3, "2.csv", 1)]
    assert row_multiset(staging_df) == row_multiset(
        (*row, "two\nlines") for row in expected
    )
    rejected_df = warehouse.read("export_files").filter("rejected")
    assert collect_rows(rejected_df.select("file_name")) == [("1.csv",)]


def test_batch_size_limit_does_not_split_multipart_file(warehouse, tmp_path):
    parts_dir = tmp_path / "exports" / "file_name=[large].csv"
    parts_dir.mkdir(parents=True)
    record = csv_record({"full_title": "two\nlines"})
    for part_index, line in enumerate(["header", *record.split("\n")]):
        (parts_dir / f"{part_index}.csv").write_text(line + "\n")
    loads.ingest_exports(
        str(parts_dir.parent), warehouse, batch_bytes=1
    ).awaitTermination()
    staging_df = warehouse.read(STAGING).select("file_name", "full_title")
    assert collect_rows(staging_df) == [("[large].csv", "two\nlines")]
