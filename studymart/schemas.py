"""Explicit schemas and keys for every registry table. Schema inference is never used."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import (
    DataType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ID = LongType()
TEXT = StringType()
DATE = DateType()
TIME = TimestampType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Export record columns, in file order.
RECORD_COLUMNS = (
    "organization_full_name",
    "organization_class",
    "responsible_party",
    "brief_title",
    "full_title",
    "overall_status",
    "start_date",
    "standard_age",
    "conditions",
    "primary_purpose",
    "interventions",
    "intervention_description",
    "study_type",
    "phases",
    "outcome_measure",
    "medical_subject_headings",
)
_RECORD_FIELDS = dict.fromkeys(RECORD_COLUMNS, TEXT)
RECORD = _build_schema(**_RECORD_FIELDS)

# The registry provides no study ID, so sponsor and title serve as the natural key.
STUDY_KEY = ("organization_full_name", "brief_title")

# Natural key of the organizations table.
ORGANIZATION_COLUMNS = ("organization_name", "organization_class")

STAGING = "staging_trials"

SCHEMAS = {
    "export_lines": _build_schema(line_id=ID, file_name=TEXT, line_text=TEXT),
    STAGING: _build_schema(source_row=ID, **_RECORD_FIELDS),
    "staging_feed": _build_schema(
        submission_id=ID, submitted_at=TIME, posted_at=TIME, **_RECORD_FIELDS
    ),
    "organizations": _build_schema(
        organization_id=ID, organization_name=TEXT, organization_class=TEXT
    ),
    "trials": _build_schema(
        trial_id=ID,
        brief_title=TEXT,
        full_title=TEXT,
        responsible_party=TEXT,
        study_type=TEXT,
        primary_purpose=TEXT,
        phase=TEXT,
        status=TEXT,
        start_date=DATE,
        standard_age=TEXT,
        organization_id=ID,
    ),
    "conditions": _build_schema(condition_id=ID, condition_name=TEXT),
    "interventions": _build_schema(
        intervention_id=ID, intervention_name=TEXT, description=TEXT
    ),
    "trial_conditions": _build_schema(trial_id=ID, condition_id=ID),
    "trial_interventions": _build_schema(trial_id=ID, intervention_id=ID),
    "pending_links": _build_schema(trial_id=ID, condition_id=ID),
}

PRIMARY_KEYS = {
    "organizations": ("organization_id",),
    "trials": ("trial_id",),
    "conditions": ("condition_id",),
    "interventions": ("intervention_id",),
    "trial_conditions": ("trial_id", "condition_id"),
    "trial_interventions": ("trial_id", "intervention_id"),
}
MODEL_TABLES = tuple(PRIMARY_KEYS)
DIMENSIONS = ("organizations", "conditions", "interventions")


class ForeignKey(NamedTuple):
    """A column whose non-null values must exist in the parent table's column of the same name."""

    table: str
    column: str
    parent: str


FOREIGN_KEYS = (
    ForeignKey("trials", "organization_id", "organizations"),
    ForeignKey("trial_conditions", "trial_id", "trials"),
    ForeignKey("trial_conditions", "condition_id", "conditions"),
    ForeignKey("trial_interventions", "trial_id", "trials"),
    ForeignKey("trial_interventions", "intervention_id", "interventions"),
)


class ListColumnSpec(NamedTuple):
    """A staging list column and the dimension and bridge tables it is normalized into.

    `dimension` is the name of both the staging column and the dimension table. `details` maps
    additional dimension columns to their source columns in staging.
    """

    dimension: str
    bridge: str
    id_column: str
    name_column: str
    details: Mapping[str, str]


CONDITIONS = ListColumnSpec(
    "conditions", "trial_conditions", "condition_id", "condition_name", {}
)
INTERVENTIONS = ListColumnSpec(
    "interventions",
    "trial_interventions",
    "intervention_id",
    "intervention_name",
    {"description": "intervention_description"},
)
LIST_COLUMN_SPECS = (CONDITIONS, INTERVENTIONS)

# Registry status and phase codes used by reports and models.
COMPLETED = "COMPLETED"
STOPPED_EARLY = ("TERMINATED", "WITHDRAWN")
NUMBERED_PHASES = ("PHASE1", "PHASE2", "PHASE3", "PHASE4")


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select only the schema's columns, in schema order, and cast them to the declared types."""
    return df.select(*(col(field.name).cast(field.dataType) for field in schema))
