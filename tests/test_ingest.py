"""Test that CSV files are staged unchanged and malformed ones are reported. All data is synthetic."""

import gzip
import re
from random import Random

import pytest

from studymart.plans.cleaning import clean_records
from studymart.plans.ingest import IngestRules, OnBadRecord, load_export_folder
from studymart.queries import QUERIES
from studymart.schemas import RECORD_COLUMNS, SCHEMAS, STAGING
from studymart.sources import exports, records
from studymart.sources.scratch import materialize
from studymart.sources.warehouse import Warehouse
from tests.awkward import make_edge_case_record
from tests.helpers import (
    row_multiset,
    csv_record,
    plan_text,
    collect_rows,
    staging_table,
)

EMPTY_RECORD = "," * 15
HEADER = '\ufeffany "wording'


def csv_file(*lines: str, line_end: str = "\n") -> bytes:
    return "".join(line + line_end for line in (HEADER, *lines)).encode()


class TestFilesReadInManySplits:
    RECORDS = [make_edge_case_record(Random(seed)) for seed in range(60)]
    LONG_RECORD = {
        **RECORDS[0],
        "intervention_description": 'a "long",\r\n text\n' * 300,
    }
    GOOD_FILES = {
        "a 100%+.csv": RECORDS[:40] + [LONG_RECORD, RECORDS[0]],
        "later/a 100%+.csv": RECORDS[40:50],
        "packed.csv.gz": RECORDS[50:],
    }
    # Intentionally malformed input.
    SWALLOWED = "\n".join(['"never closed', *[EMPTY_RECORD] * 300])
    BAD_FILES = {
        "short.csv": [EMPTY_RECORD, "a,b", EMPTY_RECORD],
        "misquoted.csv": [f'"a"b{EMPTY_RECORD}'],
        "broken off.csv": [EMPTY_RECORD, SWALLOWED],
    }

    @pytest.fixture(scope="class")
    @classmethod
    def folder(cls, tmp_path_factory):
        folder = tmp_path_factory.mktemp("exports")
        (folder / "later").mkdir()
        lines_by_file = {
            name: map(csv_record, rows) for name, rows in cls.GOOD_FILES.items()
        }
        for name, lines in {
            **lines_by_file,
            **cls.BAD_FILES,
            "header only.csv": [],
        }.items():
            content = csv_file(*lines)
            (folder / name).write_bytes(
                gzip.compress(content) if name.endswith(".gz") else content
            )
        return str(folder)

    @pytest.fixture(scope="class")
    @staticmethod
    def release(stressed_spark, folder, tmp_path_factory):
        stressed_spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
        warehouse = Warehouse(stressed_spark, str(tmp_path_factory.mktemp("warehouse")))
        return load_export_folder(warehouse, folder)

    def test_single_file_is_read_by_multiple_tasks(self, release, folder):
        chunks_df = exports.read_chunks(release.warehouse.spark, folder)
        assert (
            chunks_df.filter("file_name = 'a 100%+.csv'")
            .select("block")
            .distinct()
            .count()
            > 3
        )

    def test_preserves_values_and_order(self, release):
        ordered_records = [
            (*record.values(), name, record_no)
            for name, file_records in self.GOOD_FILES.items()
            for record_no, record in enumerate(file_records, 1)
        ]
        expected = [
            (source_row, *record)
            for source_row, record in enumerate(ordered_records, 1)
        ]
        assert collect_rows(release.read(STAGING).orderBy("source_row")) == expected

    def test_rejects_files_with_malformed_records(self, release):
        report_df = (
            release.read("export_files")
            .filter("good_records < 10")
            .drop("multiline_records")
        )
        assert row_multiset(report_df) == row_multiset(
            [
                ("short.csv", 2, 1, 3, True, "bad record at line 3"),
                ("misquoted.csv", 0, 1, 2, True, "bad record at line 2"),
                ("broken off.csv", 1, 1, 3, True, "bad record at line 3"),
                ("header only.csv", 0, 0, None, False, None),
            ]
        )

    def test_quarantines_record_with_unclosed_quote_in_bounded_chunks(self, release):
        chunks = (
            release.read("quarantined_records")
            .filter("file_name = 'broken off.csv'")
            .collect()
        )
        texts = [
            chunk.raw_text
            for chunk in sorted(chunks, key=lambda chunk: chunk.text_line)
        ]
        assert "\n".join(texts) == self.SWALLOWED
        assert max(map(len, texts)) < len(self.SWALLOWED) / 2


def test_skips_malformed_records_and_handles_crlf(warehouse, tmp_path):
    record = csv_record(
        {"full_title": "two\r\nlines", "medical_subject_headings": "a,b"}
    )
    path = tmp_path / "windows.csv"
    path.write_bytes(csv_file("too,few", record, EMPTY_RECORD, line_end="\r\n"))
    rules = IngestRules(OnBadRecord.SKIP_RECORD)
    release = load_export_folder(warehouse, str(path), rules)

    staged_df = release.read(STAGING).select(
        "record_no", "full_title", "medical_subject_headings"
    )
    assert row_multiset(staged_df) == row_multiset(
        [(2, "two\r\nlines", "a,b"), (3, None, None)]
    )
    assert collect_rows(release.read("quarantined_records")) == [
        ("windows.csv", 1, 2, 2, "too,few")
    ]


def test_preserves_leading_bom_at_split_boundaries(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(exports, "CHUNK_BYTES", 50)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "200")
    names = [f"\ufeffname {n}" if n % 7 else f"name\n{n}" for n in range(60)]
    lines = [HEADER, *(csv_record({"organization_full_name": name}) for name in names)]
    parts_dir = tmp_path / "exports" / "file_name=large.csv"
    parts_dir.mkdir(parents=True)
    for part_no, start in enumerate(range(0, len(lines), 5)):
        line_end = "\n" if part_no % 2 else ""
        (parts_dir / f"{part_no}.csv").write_text(
            "\n".join(lines[start : start + 5]) + line_end, "utf-8"
        )

    release = load_export_folder(
        Warehouse(session, str(tmp_path / "warehouse")), str(parts_dir.parent)
    )
    staged_rows = release.read(STAGING).orderBy("source_row").collect()
    assert [row.organization_full_name for row in staged_rows] == names


def test_reports_unreadable_files(warehouse, tmp_path):
    folder = tmp_path / "exports"
    (folder / "later").mkdir(parents=True)
    for name in ("a.csv", "_b.csv", "later/.c.csv", "_SUCCESS"):
        (folder / name).write_bytes(csv_file(EMPTY_RECORD))
    (folder / "old mac.csv").write_bytes(csv_file(EMPTY_RECORD, line_end="\r"))

    files = load_export_folder(warehouse, str(folder)).read("export_files").collect()
    assert {file.file_name: (file.rejected, bool(file.problem)) for file in files} == {
        "a.csv": (False, False),
        **dict.fromkeys(["_b.csv", "later/.c.csv", "old mac.csv"], (True, True)),
    }


def test_lines_are_materialized_once_and_never_shuffled(spark, tmp_path, monkeypatch):
    materialized_dfs = []
    for module in (exports, records):
        monkeypatch.setattr(
            module,
            "materialize",
            lambda df: materialized_dfs.append(df) or materialize(df),
        )
    (tmp_path / "a.csv").write_bytes(csv_file(*[EMPTY_RECORD] * 100))
    valid_df = records.assemble_records(exports.read_chunks(spark, str(tmp_path))).good

    chunks_df, *summary_dfs = materialized_dfs
    assert valid_df.count() == 100 and all(
        summary_df.count() <= 2 for summary_df in summary_dfs
    )
    assert not re.search(r"\bExchange ", plan_text(chunks_df) + plan_text(valid_df))


def test_cleaning_normalizes_values_and_spellings_and_deduplicates(spark):
    clean_record = {
        "organization_full_name": "Hôpital; Nord",
        "start_date": "2020-03-04",
        "standard_age": "ADULT, OLDER_ADULT",
        "conditions": "Dengué Fever;Gout, Acute",
        "intervention_description": "two\nlines",
        "study_type": "INTERVENTIONAL",
        "phases": "PHASE1, PHASE2",
    }
    dirty_record = {
        "organization_full_name": " HÔPITAL;  NORD",
        "brief_title": "[Title withheld]",
        "start_date": "4/3/2020",
        "standard_age": "Adult,Older Adult",
        "conditions": " dengué fever; Gout,\tAcute;;Dengué Fever;",
        "interventions": " ; ",
        "intervention_description": " two\nlines\n",
        "study_type": "Interventional",
        "phases": "Phase 1/Phase 2",
        "outcome_measure": "\\N",
    }
    other_record = {
        "conditions": "Dengue Fever",
        "phases": "n/a",
        "outcome_measure": "NA",
    }
    cleaned = clean_records(
        staging_table(spark, clean_record, dirty_record, clean_record, other_record)
    ).collect()

    non_null_fields = [
        {k: v for k, v in row.asDict().items() if v is not None}
        for row in sorted(cleaned)
    ]
    assert non_null_fields == [
        {"source_row": 1, **clean_record, "copies": 3, "changed_columns": ""},
        {
            "source_row": 4,
            "conditions": "Dengue Fever",
            "phases": "NA",
            "copies": 1,
            "changed_columns": "phases,outcome_measure",
        },
    ]


def test_cleaning_reconciles_with_valid_record_count_and_is_idempotent(
    spark, awkward_dir
):
    cleaned_df = QUERIES["clean_raw_export"](spark, awkward_dir)
    files = QUERIES["validate_csv_export"](spark, awkward_dir).collect()
    assert sum(row.copies for row in cleaned_df.collect()) == sum(
        file.good_records for file in files
    )

    recleaned_df = materialize(clean_records(cleaned_df.select(SCHEMAS[STAGING].names)))
    assert row_multiset(recleaned_df.select(*RECORD_COLUMNS)) == row_multiset(
        cleaned_df.select(*RECORD_COLUMNS)
    )
