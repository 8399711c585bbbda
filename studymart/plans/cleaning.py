"""Clean a raw export so that inconsistent formatting does not split counts across variants.

The model compares text exactly and accepts two date formats. This optional cleaning step:

- normalizes whitespace and replaces missing-value placeholders with null
- standardizes codes such as phases
- converts dates that include a month to an accepted format; a bare year is kept and loads as null
- drops empty and duplicate list elements
- maps names that differ only in case or Unicode form to their most frequent spelling
- deduplicates the cleaned records, keeping the first occurrence
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collate,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    map_from_entries,
    min_by,
    nullif,
    regexp_replace,
    replace,
    split,
    struct,
    transform,
    translate,
    try_element_at,
    upper,
    when,
    xxhash64,
)

from studymart.functions.dates import repair_date_text
from studymart.functions.text import (
    WHITESPACE_CHARS,
    LIST_SEPARATOR,
    NULL_MARKERS,
    fingerprint,
    split_list,
    normalize_whitespace,
)
from studymart.operators.joins import skew_join
from studymart.operators.ranking import count_by, top_label
from studymart.operators.reshape import union_by_name
from studymart.schemas import RECORD_COLUMNS
from studymart.sources.scratch import materialize

# Treated as null; otherwise a load that joins on title would merge the lists of unrelated studies.
WITHHELD_TITLE = "[Title withheld]"

_PLACEHOLDER_PATTERN = (
    rf"(?i)\A(?:{'|'.join(map(re.escape, (*NULL_MARKERS, WITHHELD_TITLE)))})\z"
)
_FREE_TEXT_COLUMNS = ("intervention_description", "outcome_measure")
_LIST_COLUMNS = ("conditions", "interventions", "medical_subject_headings")
_NAME_COLUMNS = ("organization_full_name", *_LIST_COLUMNS)


def clean_records(raw: DataFrame) -> DataFrame:
    """Clean and deduplicate a raw staging table.

    Each row keeps the `source_row` and other extra columns of its first occurrence. Adds `copies`
    (the occurrence count) and `changed_columns` (the fields that cleaning changed in that row).
    """
    raw_hashes = struct(*(xxhash64(column).alias(column) for column in RECORD_COLUMNS))
    cleaned = materialize(
        raw.withColumn("raw_hashes", raw_hashes)
        .withColumns(
            {column: _normalize_whitespace(column) for column in RECORD_COLUMNS}
        )
        .withColumns(
            {column: _COLUMN_CLEANERS[column](col(column)) for column in RECORD_COLUMNS}
        )
    )
    first_occurrence = min_by(struct(*cleaned.columns), "source_row")
    changed_columns = (
        when(xxhash64(column) != col(f"raw_hashes.{column}"), column)
        for column in RECORD_COLUMNS
    )
    return (
        _standardize_spellings(cleaned)
        .groupBy(fingerprint(*RECORD_COLUMNS))
        .agg(first_occurrence.alias("first_copy"), count("*").alias("copies"))
        .select("copies", "first_copy.*")
        .select(
            *raw.columns,
            "copies",
            concat_ws(",", *changed_columns).alias("changed_columns"),
        )
    )


def _normalize_whitespace(column: str) -> Column:
    """Trim free text, preserving inner line breaks; collapse other fields to a single line."""
    return (
        btrim(column, lit(WHITESPACE_CHARS))
        if column in _FREE_TEXT_COLUMNS
        else normalize_whitespace(column)
    )


def _clean_text(text: Column) -> Column:
    return when(~text.rlike(_PLACEHOLDER_PATTERN), text)


def _clean_codes(text: Column) -> Column:
    """Normalize codes to UPPER_SNAKE_CASE, separating multiple codes with a comma and a space."""
    comma_separated = regexp_replace(upper(_clean_text(text)), " ?[,/|] ?", ",")
    return replace(translate(comma_separated, " -", "__"), lit(","), lit(", "))


def _clean_phases(text: Column) -> Column:
    # "Not applicable" is a valid phase, not a missing value.
    not_applicable = upper(text).isin("NA", "N/A")
    return when(not_applicable, "NA").otherwise(
        regexp_replace(_clean_codes(text), "PHASE_([0-9])", "PHASE$1")
    )


def _clean_list(text: Column) -> Column:
    elements = array_except(
        split(text, f" ?{LIST_SEPARATOR} ?"), lit(list(NULL_MARKERS))
    )
    return nullif(array_join(elements, LIST_SEPARATOR), lit(""))


_COLUMN_CLEANERS = {
    "organization_full_name": _clean_text,
    "organization_class": _clean_codes,
    "responsible_party": _clean_codes,
    "brief_title": _clean_text,
    "full_title": _clean_text,
    "overall_status": _clean_codes,
    "start_date": repair_date_text,
    "standard_age": _clean_codes,
    "conditions": _clean_list,
    "primary_purpose": _clean_codes,
    "interventions": _clean_list,
    "intervention_description": _clean_text,
    "study_type": _clean_codes,
    "phases": _clean_phases,
    "outcome_measure": _clean_text,
    "medical_subject_headings": _clean_list,
}


def _extract_names(column: str) -> Column:
    return split_list(column) if column in _LIST_COLUMNS else array(column)


def _standardize_spellings(df: DataFrame) -> DataFrame:
    """Replace each name with its most frequent spelling in the same column."""
    occurrences = union_by_name(
        df.select(
            "source_row",
            lit(column).alias("field"),
            explode(_extract_names(column)).alias("name"),
        )
        for column in _NAME_COLUMNS
    )
    # This collation ignores case and Unicode form, but not accents.
    spellings = materialize(
        count_by(occurrences.dropna(), "field", "name", name="uses")
    ).withColumn("same_name", collate("name", "UNICODE_CI"))
    canonical_names = spellings.groupBy("field", "same_name").agg(
        top_label("name", "uses").alias("common")
    )
    corrections = skew_join(spellings, canonical_names, ["field", "same_name"]).filter(
        "name <> common"
    )
    map_entries = collect_list(struct(struct("field", "name"), "common"))
    corrections_by_row = (
        skew_join(
            occurrences,
            corrections.select("field", "name", "common"),
            ["field", "name"],
        )
        .groupBy("source_row")
        .agg(map_from_entries(map_entries).alias("fixes"))
    )

    def standardize_column(column: str) -> Column:
        def standardize_name(name: Column) -> Column:
            key = struct(lit(column).alias("field"), name.alias("name"))
            return coalesce(try_element_at("fixes", key), name)

        names = array_distinct(transform(_extract_names(column), standardize_name))
        keep_original = expr(f"fixes IS NULL OR {column} IS NULL")
        return when(keep_original, col(column)).otherwise(
            array_join(names, LIST_SEPARATOR)
        )

    with_corrections = df.join(corrections_by_row, "source_row", "left")
    return with_corrections.withColumns(
        {column: standardize_column(column) for column in _NAME_COLUMNS}
    ).drop("fixes")
