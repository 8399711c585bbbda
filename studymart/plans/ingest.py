"""Load CSV exports into the all-string staging table. Values are unchanged unless cleaning is on.

A load writes three tables:

- `staging_trials`: a `source_row` in file and record order, the 16 fields, and lineage columns
- `export_files`: each file's valid and malformed record counts, rejection flag and error message
- `quarantined_records`: the raw text and start position of every malformed record
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from enum import StrEnum
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, format_string, lit, when

from studymart.functions.csv import parse_record
from studymart.operators.joins import skew_join
from studymart.operators.keys import next_id
from studymart.operators.ordering import reserve_ids
from studymart.operators.reshape import union_by_name
from studymart.plans.cleaning import clean_records
from studymart.schemas import RECORD, STAGING
from studymart.session import run_in_parallel
from studymart.sources import exports
from studymart.sources.files import Folder
from studymart.sources.records import assemble_records
from studymart.sources.scratch import scratch_scope
from studymart.sources.warehouse import Draft, Release, Warehouse

log = logging.getLogger(__name__)

INGESTED_TABLES = (STAGING, "export_files", "quarantined_records")
MAX_LOGGED_FILES = 20


class OnBadRecord(StrEnum):
    """How to handle a malformed record: reject the whole file or skip only that record."""

    REJECT_FILE = "reject-file"
    SKIP_RECORD = "skip-record"


@dataclass(frozen=True)
class IngestRules:
    """Ingestion options.

    With `crlf`, Windows line endings are also accepted; otherwise a carriage return is always data.
    With `clean`, values are cleaned and duplicate records are merged.
    """

    on_bad_record: OnBadRecord = OnBadRecord.REJECT_FILE
    crlf: bool = True
    clean: bool = False


DEFAULT_INGEST_RULES = IngestRules()


def load_export_folder(
    warehouse: Warehouse, folder: str, rules: IngestRules = DEFAULT_INGEST_RULES
) -> Release:
    """Overwrite staging with the records from the CSV files under a folder."""
    draft = warehouse.draft(replacing=INGESTED_TABLES)
    stage_folder(draft, folder, rules)
    return draft.publish()


def stage_folder(
    draft: Draft, folder: str, rules: IngestRules = DEFAULT_INGEST_RULES
) -> None:
    """Read the CSV files under a folder and stage them with `stage_chunks`."""
    hidden_files = Folder(draft.spark, folder).hidden_entries()
    with scratch_scope(draft.spark):
        stage_chunks(
            draft, exports.read_chunks(draft.spark, folder), rules, hidden_files
        )


def stage_chunks(
    draft: Draft,
    chunks: DataFrame,
    rules: IngestRules = DEFAULT_INGEST_RULES,
    hidden_files: Sequence[str] = (),
) -> None:
    """Append the records in export chunks to a draft's staging table and report malformed ones.

    Spark does not read `hidden_files`, so they are reported as rejected.
    """
    records = assemble_records(chunks, rules.crlf)
    report = _build_file_report(records.files, hidden_files, rules.on_bad_record)
    draft.append(export_files=report, quarantined_records=records.bad)
    files = draft.added("export_files")

    def write_staging_rows() -> None:
        start_id = next_id(draft.stored(STAGING), "source_row")
        rows = _parse_staging_rows(records.good, files.filter("NOT rejected"), start_id)
        draft.append(**{STAGING: clean_records(rows) if rules.clean else rows})

    run_in_parallel(draft.spark, [write_staging_rows, partial(_log_file_errors, files)])


def _build_file_report(
    files: DataFrame, hidden_files: Sequence[str], on_bad_record: OnBadRecord
) -> DataFrame:
    """Build a report with one row per file, including header-only files."""
    has_bad_records = col("bad_records") > 0
    is_rejected = col("one_line") | (
        has_bad_records & lit(on_bad_record == OnBadRecord.REJECT_FILE)
    )
    error_message = when(col("one_line"), "its lines end without a line feed").when(
        has_bad_records, format_string("bad record at line %d", "first_bad_line_id")
    )
    report = files.withColumns(
        {"rejected": is_rejected, "problem": error_message}
    ).drop("one_line")
    if not hidden_files:
        return report
    hidden_file_rows = [
        (name, True, "a name that starts with _ or . is not read")
        for name in hidden_files
    ]
    schema = "file_name string, rejected boolean, problem string"
    return union_by_name(
        [report, files.sparkSession.createDataFrame(hidden_file_rows, schema)]
    )


def _log_file_errors(files: DataFrame) -> None:
    files_with_errors = (
        files.dropna(subset="problem").orderBy("file_name").take(MAX_LOGGED_FILES + 1)
    )
    for file in files_with_errors[:MAX_LOGGED_FILES]:
        outcome = "rejected" if file.rejected else "loaded in part"
        log.warning("%s %s: %s", file.file_name, outcome, file.problem)
    if len(files_with_errors) > MAX_LOGGED_FILES:
        log.warning("more files have problems; export_files lists them all")


def _parse_staging_rows(
    records: DataFrame, files: DataFrame, start_id: int
) -> DataFrame:
    """Parse the given files' records, reserving an id range per file to avoid sorting them."""
    record_counts = files.selectExpr(
        "file_name", "good_records + bad_records AS records"
    )
    id_ranges = reserve_ids(
        record_counts, ["file_name"], "records", "first_row", start_id
    )
    return (
        skew_join(records, id_ranges, "file_name")
        .withColumn("fields", parse_record(col("text"), RECORD))
        .selectExpr(
            "first_row + record_no - 1 AS source_row",
            "fields.*",
            "file_name",
            "record_no",
        )
    )
