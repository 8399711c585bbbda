"""Tests for warehouse publishing, the catalog and the checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql.functions import assert_true, col

from studymart.plans.refresh import attach_warehouse, publish_activity_view
from studymart.schemas import MODEL_TABLES, SCHEMAS, STAGING
from studymart.sources import catalog, scratch
from studymart.sources.tables import read_table, create_working_copy
from studymart.sources.warehouse import ConflictError, Warehouse
from tests.helpers import row_multiset, collect_rows, table


def sorted_ids(df):
    return sorted(row.id for row in df.collect())


def test_draft_is_not_visible_until_published(spark, warehouse):
    draft = warehouse.draft()
    draft.append(numbers=spark.range(3))
    with pytest.raises(KeyError, match="numbers has not been published"):
        warehouse.read("numbers")
    draft.publish()
    assert sorted_ids(warehouse.read("numbers")) == [0, 1, 2]


def test_overwrite_preserves_other_tables_and_earlier_releases(spark, warehouse):
    first = warehouse.publish(numbers=spark.range(3), others=spark.range(1))
    second = warehouse.publish(numbers=spark.range(5, 6))
    assert sorted_ids(second.read("numbers")) == [5]
    assert sorted_ids(second.read("others")) == [0]
    assert sorted_ids(first.read("numbers")) == [0, 1, 2]


def test_resumed_draft_discards_failed_write(spark, warehouse):
    failing_df = spark.range(100, numPartitions=4).filter(
        assert_true(col("id") < 99).isNull()
    )
    with pytest.raises(PySparkException):
        warehouse.draft("load").append(whole=spark.range(2), numbers=failing_df)

    resumed_draft = warehouse.draft("load")
    assert resumed_draft.has_written("whole") and not resumed_draft.has_written(
        "numbers"
    )
    resumed_draft.append(whole=spark.range(9), numbers=spark.range(1))
    release = resumed_draft.publish()
    assert sorted_ids(release.read("numbers")) == [0]
    assert sorted_ids(release.read("whole")) == [0, 1]


def test_draft_rejects_second_write_to_same_table(spark, warehouse):
    draft = warehouse.draft()
    draft.append(numbers=spark.range(1))
    with pytest.raises(ValueError, match="already written numbers"):
        draft.append(numbers=spark.range(2))


def test_draft_based_on_stale_release_is_not_resumed(spark, warehouse):
    warehouse.draft("load").append(numbers=spark.range(2))
    warehouse.publish(numbers=spark.range(1))
    assert not warehouse.draft("load").has_written("numbers")


def test_concurrent_drafts_conflict_only_on_same_table(spark, warehouse):
    first_draft, conflicting_draft, independent_draft = (
        warehouse.draft() for _ in range(3)
    )
    first_draft.append(numbers=spark.range(1))
    conflicting_draft.append(numbers=spark.range(2))
    independent_draft.append(others=spark.range(3))

    first_draft.publish()
    with pytest.raises(ConflictError):
        conflicting_draft.publish()
    assert sorted_ids(independent_draft.publish().read("numbers")) == [0]


def test_read_table_accepts_warehouse_root_as_data_dir(spark, warehouse):
    for row in [(1, "Flu"), (2, "Gout")]:
        draft = warehouse.draft()
        draft.append(conditions=table(spark, "conditions", [row]))
        draft.publish()
    assert row_multiset(
        read_table(spark, warehouse.root, "conditions")
    ) == row_multiset([(1, "Flu"), (2, "Gout")])


def test_activity_view_reflects_later_releases(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "with space"), database="followed")
    warehouse.publish(
        organizations=table(spark, "organizations", [(1, "Acme", None)]),
        trials=table(spark, "trials", [{"trial_id": 1, "organization_id": 1}]),
    )
    view = publish_activity_view(spark, "followed")
    assert collect_rows(spark.table(view)) == [("Acme", 1)]

    draft = warehouse.draft()
    draft.append(trials=table(spark, "trials", [{"trial_id": 2, "organization_id": 1}]))
    draft.publish()
    assert collect_rows(spark.table(view)) == [("Acme", 2)]


def test_attach_warehouse_registers_model_in_new_database_without_publishing(
    spark, warehouse
):
    trial = {"trial_id": 1, "organization_id": 1}
    warehouse.publish(trials=table(spark, "trials", [trial]))
    with pytest.raises(ValueError, match="lacks organizations, conditions"):
        attach_warehouse(spark, warehouse.root, "attached")
    rows = {"organizations": [(1, "Acme", None)], "trials": [trial]}
    release = warehouse.publish(
        **{name: table(spark, name, rows.get(name, [])) for name in MODEL_TABLES}
    )

    new_session = spark.newSession()
    for _ in range(2):
        attached_warehouse = attach_warehouse(new_session, warehouse.root, "attached")
        assert collect_rows(new_session.table("attached.organization_activity")) == [
            ("Acme", 1)
        ]
    assert all(
        new_session.table(f"attached.{name}").schema == SCHEMAS[name]
        for name in MODEL_TABLES
    )
    assert warehouse.latest() == release

    draft = attached_warehouse.draft()
    draft.append(trials=table(new_session, "trials", [{**trial, "trial_id": 2}]))
    draft.publish()
    assert collect_rows(new_session.table("attached.organization_activity")) == [
        ("Acme", 2)
    ]


def test_working_copy_does_not_copy_read_only_tables(spark, awkward_dir):
    working_copy = create_working_copy(
        spark, awkward_dir, "trials", reading=["conditions"]
    )
    for name, shares_files in [("trials", False), ("conditions", True)]:
        source_df = read_table(spark, awkward_dir, name)
        assert (
            working_copy.read(name).inputFiles() == source_df.inputFiles()
        ) == shares_files
        assert row_multiset(working_copy.read(name)) == row_multiset(source_df)


def test_catalog_tables_start_empty_and_view_reflects_appended_rows(spark):
    database = catalog.create_scratch_database(spark)
    catalog.create_tables(spark, database)
    for name in (STAGING, *MODEL_TABLES):
        assert catalog.scan_table(spark, f"{database}.{name}").schema == SCHEMAS[name]
    view = publish_activity_view(spark, database)
    assert collect_rows(catalog.scan_table(spark, view)) == []

    organizations_df = table(spark, "organizations", [(7, "Acme", "")])
    catalog.append_rows(f"{database}.organizations", organizations_df)
    partial_schema_df = spark.range(3).selectExpr(
        "7 AS organization_id", "id AS trial_id"
    )
    catalog.append_rows(f"{database}.trials", partial_schema_df)
    catalog.create_tables(spark, database)
    assert collect_rows(catalog.scan_table(spark, view)) == [("Acme", 3)]

    with pytest.raises(AnalysisException):
        catalog.append_rows(f"{database}.trials", spark.range(1))


def test_scratch_scope_removes_only_its_own_directory(spark):
    unscoped_df = scratch.materialize(spark.range(2))
    with scratch.scratch_scope(spark):
        (scoped_file,) = scratch.materialize(
            spark.range(3, numPartitions=1)
        ).inputFiles()
        scoped_file = Path(scoped_file.removeprefix("file://"))
        assert scoped_file.exists()
        assert scoped_file.is_relative_to(
            scratch.scratch_root(spark).removeprefix("file:")
        )
    assert not scoped_file.exists()
    assert sorted_ids(unscoped_df) == [0, 1]


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_root(SimpleNamespace(conf={}, sparkContext=spark_context))
