"""Test the CLI end to end, from synthetic CSV files to the published view."""

import pytest

from studymart.cli import main
from studymart.queries import QUERIES
from studymart.schemas import STAGING
from tests.helpers import csv_record, collect_rows, write_data_folder

RECORD = {
    "organization_full_name": "Acme",
    "brief_title": "Alpha",
    "conditions": "Flu; Gout",
    "interventions": "Rest",
}


@pytest.fixture
def exports(tmp_path):
    path = tmp_path / "export.csv"
    path.write_text("\n".join(["header", csv_record(RECORD), csv_record(RECORD)]))
    return str(path)


def test_full_pipeline_can_be_rerun_and_queried(spark, exports, warehouse, tmp_path):
    for release in (1, 2):
        main(["process-export", exports, warehouse.root, "--database", "command_line"])
        assert warehouse.latest().number == release
        assert warehouse.read(STAGING).count() == 2
        assert collect_rows(spark.table("command_line.organization_activity")) == [
            ("Acme", 2)
        ]
        pairs_df = spark.table("command_line.report_top_pairs")
        assert collect_rows(pairs_df) == [("Flu", "Rest", 2), ("Gout", "Rest", 2)]

    output_path = str(tmp_path / "result")
    main(["query", "top_conditions", warehouse.root, "--output", output_path])
    assert collect_rows(spark.read.parquet(output_path)) == [("Flu", 2), ("Gout", 2)]


def test_pipeline_steps_can_be_run_individually(exports, warehouse, tmp_path):
    main(["stage", exports, warehouse.root])
    main(["rebuild", warehouse.root, "--sample", "1", "--matching", "exact"])
    main(["extend", warehouse.root, "--load-id", "all rows"])
    main(["reports", warehouse.root, warehouse.root])
    assert collect_rows(warehouse.read("report_total_trials")) == [(3,)]

    revised = {"staging_feed": [{"submission_id": 1, **RECORD, "conditions": "Flu"}]}
    main(["revise", write_data_folder(tmp_path, revised), warehouse.root])
    main(["reconcile", warehouse.root])
    differences = collect_rows(warehouse.read("study_differences"))
    assert differences == [("Acme", "Alpha", "conditions", "Gout", "export")]


def test_list_prints_every_query_with_one_line_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(QUERIES)
    assert all(line.endswith(".") for line in lines)
