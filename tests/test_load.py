"""Test normalization and model maintenance using eleven synthetic records, each covering one rule."""

from datetime import date

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, spark_partition_id, when

from studymart.audits.integrity import IntegrityError
from studymart.plans import load, normalize, queries, refresh
from studymart.plans.normalize import ImpossibleDateError, LoadRules, Matching
from studymart.reports import dashboard, standard
from studymart.reports.staging import top_pairs
from studymart.schemas import DIMENSIONS, INTERVENTIONS, MODEL_TABLES, SCHEMAS
from studymart.session import shuffle_partitions
from studymart.sources.scratch import materialize_all
from studymart.sources.warehouse import Warehouse
from tests.helpers import row_multiset, collect_rows, staging_table, table

COLUMNS = (
    "organization_full_name",
    "organization_class",
    "brief_title",
    "start_date",
    "conditions",
    "interventions",
    "intervention_description",
)
RECORDS = [
    ("Acme", "INDUSTRY", "Alpha", "2020-03", "Asthma; COPD", "DrugA;Placebo", "d1"),
    ("Acme", "INDUSTRY", "Beta", "2020-02-29", "Asthma;Asthma ", "Placebo", "d2"),
    ("Uni", "OTHER", "Gamma", "Unknown", "Flu;", "Vaccine", None),
    ("Uni", "NIH", "Delta", "2019-02-30", "", None, "d3"),
    (None, "OTHER", "Orphan", "2018-01-05", "Gout", "DrugZ", "d4"),
    ("Clinic", None, "Alpha", None, "Diabetes, Type 2", "Diet", "d5"),
    ("Clinic", None, None, "2021-7-4", "Migraine", "DrugM", "d6"),
    ("Lab", "INDUSTRY", "Twin", " 2020-03", "asthma;\tCOPD", " ", "d7"),
    ("Lab", "INDUSTRY", "Twin", " 2020-03", "asthma;\tCOPD", " ", "d7"),
    (None, "OTHER", "Beta", "2017-06", "Eczema", "", "d8"),
    ("", "OTHER", "Blank", "2020-03\n", None, "DrugA", "d1"),
]


def links_to_multiset(ids_by_trial):
    return row_multiset(
        (trial_id, dim_id)
        for trial_id, dim_ids in ids_by_trial.items()
        for dim_id in dim_ids
    )


def rank_dimension_ids(release, dimension):
    """Map each dimension ID to its 1-based rank when sorted by value, nulls first."""
    dim_df = release.read(dimension)
    return {
        row[0]: rank
        for rank, row in enumerate(dim_df.orderBy(dim_df.columns[1:]).collect(), 1)
    }


def ranked_links(release, dimension):
    rank_by_id = rank_dimension_ids(release, dimension)
    bridge_df = release.read(f"trial_{dimension}")
    return row_multiset(
        (trial_id, rank_by_id[dim_id]) for trial_id, dim_id in collect_rows(bridge_df)
    )


def collect_model_tables(release):
    return {name: row_multiset(release.read(name)) for name in MODEL_TABLES}


@pytest.fixture(scope="module")
def staging(spark):
    return staging_table(spark, *(dict(zip(COLUMNS, record)) for record in RECORDS))


@pytest.fixture(scope="module")
def built(spark, staging, tmp_path_factory):
    return load.rebuild_model(
        Warehouse(spark, str(tmp_path_factory.mktemp("built"))), staging
    )


def test_tables_match_declared_schemas(built):
    for name in MODEL_TABLES:
        assert built.read(name).schema == SCHEMAS[name]


def test_dimensions_are_deduplicated_with_contiguous_ids(built):
    def collect_dimension_values(name):
        rows = collect_rows(built.read(name).orderBy(SCHEMAS[name].names[1:]))
        assert sorted(row[0] for row in rows) == list(range(1, len(rows) + 1))
        return ["/".join(map(str, row[1:])) for row in rows]

    assert collect_dimension_values("organizations") == [
        *("None/OTHER", "/OTHER", "Acme/INDUSTRY", "Clinic/None"),
        *("Lab/INDUSTRY", "Uni/NIH", "Uni/OTHER"),
    ]
    assert collect_dimension_values("conditions") == [
        *("", "\tCOPD", "Asthma", "COPD", "Diabetes, Type 2"),
        *("Eczema", "Flu", "Gout", "Migraine", "asthma"),
    ]
    assert collect_dimension_values("interventions") == [
        *("/d7", "Diet/d5", "DrugA/d1", "DrugM/d6"),
        *("DrugZ/d4", "Placebo/d1", "Placebo/d2", "Vaccine/None"),
    ]


def test_organization_join_fans_out_on_duplicate_names_and_drops_null_names(built):
    trials_df = (
        built.read("trials")
        .join(built.read("trial_sources"), "trial_id")
        .orderBy("trial_id")
    )
    rows = trials_df.collect()
    rank_by_id = rank_dimension_ids(built, "organizations")
    sponsors = sorted((row.source_row, rank_by_id[row.organization_id]) for row in rows)
    assert [row.source_row for row in rows] == [1, 2, 3, 3, 4, 4, 6, 7, 8, 9, 11]
    assert [sponsor for _, sponsor in sponsors] == [3, 3, 6, 7, 6, 7, 4, 4, 5, 5, 2]
    assert [row.start_date for row in rows] == [date(2020, 3, 1), date(2020, 2, 29)] + [
        None
    ] * 9


def test_trials_with_same_title_share_conditions_and_interventions(built):
    assert ranked_links(built, "conditions") == links_to_multiset(
        {
            1: [3, 4, 5],
            2: [3, 6],
            3: [1, 7],
            4: [1, 7],
            7: [3, 4, 5],
            9: [2, 10],
            10: [2, 10],
        }
    )
    assert ranked_links(built, "interventions") == links_to_multiset(
        {
            1: [2, 3, 6, 7],
            2: [6, 7],
            3: [8],
            4: [8],
            7: [2, 3, 6, 7],
            9: [1],
            10: [1],
            11: [3],
        }
    )


def test_audit_tables_are_published_with_model(built):
    assert sorted(
        row.source_row for row in built.read("rows_without_trial").collect()
    ) == [5, 10]
    assert collect_rows(built.read("impossible_dates")) == [
        (4, "Uni", "Delta", "2019-02-30")
    ]
    assert (
        collect_rows(built.read("key_checks").select("passed", "scope"))
        == [(True, "all rows")] * 11
    )
    assert ("trial_conditions", 0, 16, 16) in collect_rows(built.read("load_audit"))


def test_refresh_overwrites_stored_reports(built, warehouse):
    reports = refresh.stored_reports(refresh.refresh_reports(built.model(), warehouse))
    assert dict(collect_rows(reports["by_class"])) == {
        "INDUSTRY": 4,
        "OTHER": 3,
        None: 2,
        "NIH": 2,
    }
    assert collect_rows(reports["top_interventions"])[:3] == [
        ("Placebo", 6),
        ("DrugA", 3),
        ("", 2),
    ]

    filtered_model = dashboard.select_trials(
        built.model(), col("brief_title") == "Beta"
    )
    reports = refresh.stored_reports(refresh.refresh_reports(filtered_model, warehouse))
    assert collect_rows(reports["total_conditions"]) == [(2,)]
    assert collect_rows(reports["top_pairs"]) == [
        ("Asthma", "Placebo", 2),
        ("Eczema", "Placebo", 2),
    ]


def test_top_pairs_match_between_staging_and_model(built, staging):
    model_pairs = collect_rows(standard.top_pairs(built.model()))
    assert model_pairs[0] == ("Asthma", "Placebo", 6)
    assert collect_rows(top_pairs(staging)) == model_pairs


def test_resumed_rebuild_reuses_completed_tables(built, staging, warehouse):
    interrupted = load.begin_rebuild(warehouse, "march")
    load.load_tables(interrupted, staging, ["organizations", "trials"])
    assert "trials" not in warehouse.latest()

    resumed = load.rebuild_model(warehouse, staging, load_id="march")
    assert set(resumed.read("trials").inputFiles()) == set(
        interrupted.read("trials").inputFiles()
    )
    assert collect_model_tables(resumed) == collect_model_tables(built)


def test_rebuild_is_deterministic_under_task_retries(built, staging):
    def fail_first_attempt(batches):
        yield from batches
        task_context = TaskContext.get()
        if task_context.partitionId() == 0 and task_context.attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    flaky_df = staging.repartition(2).mapInArrow(fail_first_attempt, staging.schema)
    rerun = load.rebuild_model(built.warehouse, flaky_df)
    assert rerun.number > built.number
    assert collect_model_tables(rerun) == collect_model_tables(built)


def test_dimension_and_bridge_loads_are_idempotent(built, staging):
    tables = [name for name in MODEL_TABLES if name != "trials"]
    reloaded = load.extend_model(built.warehouse, staging, "same rows", tables)
    assert [row.rows_added for row in reloaded.read("load_audit").collect()] == [0] * 5


def test_exact_match_load_continues_id_sequence_and_is_idempotent(
    spark, built, warehouse
):
    warehouse.publish(**{name: built.read(name) for name in MODEL_TABLES})
    record = dict(
        zip(COLUMNS, ("Uni", "NIH", "Alpha", None, "Flu|Acne", "Placebo", "d2"))
    )
    export_df = staging_table(spark, record)
    rules = LoadRules(Matching.EXACT, separator="|")

    extended = load.extend_model(warehouse, export_df, "april", rules=rules)
    before = collect_model_tables(built)
    after = collect_model_tables(extended)
    assert all(before[name] <= after[name] for name in MODEL_TABLES)
    id_by_natural_key = {row[1:]: row[0] for name in DIMENSIONS for row in before[name]}
    assert {name: sorted(after[name] - before[name]) for name in MODEL_TABLES} == {
        "organizations": [],
        "trials": [(12, "Alpha", *[None] * 8, id_by_natural_key["Uni", "NIH"])],
        "conditions": [(11, "Acne")],
        "interventions": [],
        "trial_conditions": [(12, id_by_natural_key["Flu",]), (12, 11)],
        "trial_interventions": [(12, id_by_natural_key["Placebo", "d2"])],
    }
    assert (
        load.extend_model(warehouse, export_df, "april", rules=rules).number
        == extended.number
    )


def test_load_rejects_new_key_violations_but_tolerates_existing_ones(spark, warehouse):
    warehouse.publish(
        trials=table(spark, "trials", [(1,)]),
        conditions=table(spark, "conditions", [(1, "Flu"), (2, "Gout")]),
        trial_conditions=table(spark, "trial_conditions", [(1, 1), (1, 1), (1, 404)]),
    )

    def append_and_verify(*new_rows):
        draft = warehouse.draft()
        draft.append(trial_conditions=table(spark, "trial_conditions", new_rows))
        load.verify_load(draft, ["trial_conditions"])

    append_and_verify((1, 2))
    with pytest.raises(
        IntegrityError, match=r"primary key .*; foreign key .*\(trial_id\)$"
    ):
        append_and_verify((1, 1), (9, 2))


def test_strict_load_fails_on_invalid_date(staging, warehouse):
    with pytest.raises(ImpossibleDateError, match="row 4 starts on 2019-02-30"):
        load.rebuild_model(warehouse, staging, LoadRules(strict_dates=True))
    assert warehouse.latest().number == 0


def test_date_parsing_quarantines_invalid_dates_even_in_strict_mode(
    spark, awkward_dir, warehouse, monkeypatch
):
    monkeypatch.setattr(queries, "scratch_warehouse", lambda _: warehouse)
    with pytest.raises(ImpossibleDateError):
        queries.parse_partial_date(spark, awkward_dir, strict=True)
    quarantined_dates = {
        row.start_date for row in warehouse.read("impossible_dates").collect()
    }
    assert quarantined_dates == {
        "2021-02-29",
        "2020-13",
        "2020-00",
        "2020-01-00",
        "0000-01-01",
    }


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
@pytest.mark.parametrize("hot", ["interventions", "brief_title"])
def test_bridge_rows_for_hot_key_are_balanced_across_partitions(
    spark, hot, broadcast_limit
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    unique_value = col("id").cast("string")
    text_cols = dict.fromkeys(
        ["brief_title", "interventions", "intervention_description"], unique_value
    )
    text_cols[hot] = when(col("id") % 20 == 0, "Placebo").otherwise(unique_value)
    records_df = session.range(60_000, numPartitions=8).withColumns(text_cols)
    title_names_df, trials_df, dim_df = materialize_all(
        normalize.title_names(records_df, INTERVENTIONS),
        records_df.selectExpr("id AS trial_id", "brief_title"),
        records_df.selectExpr(
            "id AS intervention_id", "interventions AS intervention_name"
        ),
    )
    names_df = normalize.names_by_title(trials_df, title_names_df)
    bridge_df = normalize.links_by_name(names_df, dim_df, INTERVENTIONS)
    partition_sizes = [
        count for _, count in bridge_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 3_000 * 3_000 + 57_000
    assert max(partition_sizes) < 3 * sum(partition_sizes) / shuffle_partitions(session)
