"""Transform flat staging rows into rows of the six model tables. This module writes no tables.

There are two strategies for matching a staging row to the rows derived from it:

- By name (the default, which the registry's established figures depend on): a row produces one
  trial per organization with a matching name, trials with the same title share their list values,
  and a listed intervention is linked to every description recorded for its name.
- Exact: a row produces one trial, linked only to that row's own values.
"""

from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from studymart.functions.dates import is_invalid_calendar_date, parse_partial_date
from studymart.functions.text import LIST_SEPARATOR
from studymart.operators.joins import fan_out_join, skew_join
from studymart.operators.ranking import count_by, sum_by
from studymart.operators.reshape import explode_list
from studymart.schemas import ORGANIZATION_COLUMNS, ListColumnSpec


class Matching(StrEnum):
    """How staging rows are matched to their organization, trial and interventions."""

    NAME = "name"
    EXACT = "exact"


@dataclass(frozen=True)
class LoadRules:
    """Load options. An invalid calendar date becomes null, or fails the load if `strict_dates`."""

    matching: Matching = Matching.NAME
    strict_dates: bool = False
    separator: str = LIST_SEPARATOR


DEFAULT_RULES = LoadRules()


class ImpossibleDateError(ValueError):
    """Raised when a strict load finds a start date that is not a valid calendar date."""


def organization_values(staging: DataFrame) -> DataFrame:
    """Select the organization name and class of each staging row, including null names."""
    return staging.select(
        col("organization_full_name").alias("organization_name"), "organization_class"
    )


def listed_values(
    staging: DataFrame,
    spec: ListColumnSpec,
    *keep_columns: str,
    rules: LoadRules = DEFAULT_RULES,
) -> DataFrame:
    """Explode a list column into rows of `keep_columns`, then the dimension's non-id columns."""
    detail_columns = [
        col(source).alias(column) for column, source in spec.details.items()
    ]
    exploded = explode_list(
        staging,
        spec.dimension,
        spec.name_column,
        *keep_columns,
        *detail_columns,
        separator=rules.separator,
    )
    return exploded.select(*keep_columns, spec.name_column, *spec.details)


def typed_records(records: DataFrame, id_column: str = "source_row") -> DataFrame:
    """Select each record's id, trial attributes and organization with the model's names and types."""
    return records.select(
        id_column,
        "brief_title",
        "full_title",
        "responsible_party",
        "study_type",
        "primary_purpose",
        col("phases").alias("phase"),
        col("overall_status").alias("status"),
        parse_partial_date("start_date").alias("start_date"),
        "standard_age",
        col("organization_full_name").alias("organization_name"),
        "organization_class",
    )


def with_organization_id(
    typed_rows: DataFrame,
    organizations: DataFrame,
    rules: LoadRules = DEFAULT_RULES,
    how: str = "inner",
) -> DataFrame:
    """Replace the organization columns from `typed_records` with the id, one row per match.

    Records with a null or unknown organization are dropped unless `how` is "left".
    """
    is_exact = rules.matching == Matching.EXACT
    join_keys = ORGANIZATION_COLUMNS if is_exact else ["organization_name"]
    lookup = organizations.filter(col("organization_name").isNotNull())
    joined = skew_join(
        typed_rows,
        lookup.select("organization_id", *join_keys),
        join_keys,
        how,
        match_nulls=is_exact,
    )
    return joined.drop(*ORGANIZATION_COLUMNS)


def rows_without_trial(
    staging: DataFrame, organizations: DataFrame | None = None
) -> DataFrame:
    """Return staging rows whose organization name is null or not in `organizations` (if given)."""
    if organizations is None:
        return staging.filter(col("organization_full_name").isNull())
    known_names = organizations.select(
        col("organization_name").alias("organization_full_name")
    )
    unmatched = skew_join(
        staging, known_names.distinct(), "organization_full_name", "left_anti"
    )
    return unmatched.select(staging.columns)


def impossible_dates(staging: DataFrame) -> DataFrame:
    """Return staging rows whose start date is well-formed but not a valid calendar date."""
    invalid_rows = staging.filter(is_invalid_calendar_date("start_date"))
    return invalid_rows.select(
        "source_row", "organization_full_name", "brief_title", "start_date"
    )


def require_possible_dates(staging: DataFrame) -> None:
    """Raise `ImpossibleDateError` with an example row if a start date is an invalid calendar date."""
    invalid_row = impossible_dates(staging).first()
    if invalid_row is not None:
        raise ImpossibleDateError(
            f"row {invalid_row.source_row} starts on {invalid_row.start_date}"
        )


def trials_per_title(staging: DataFrame) -> DataFrame:
    """Count the `trials` that name matching produces per `brief_title`, including the null title."""
    class_counts = count_by(
        organization_values(staging).distinct(), "organization_name", name="trials"
    )
    records = typed_records(staging).select(
        "source_row", "brief_title", "organization_name"
    )
    return sum_by(
        skew_join(records, class_counts, "organization_name"),
        "brief_title",
        name="trials",
    )


def title_names(
    records: DataFrame, spec: ListColumnSpec, rules: LoadRules = DEFAULT_RULES
) -> DataFrame:
    """Return the distinct non-null (`brief_title`, name) pairs from the exploded list column."""
    exploded = listed_values(records, spec, "brief_title", rules=rules)
    return exploded.select("brief_title", spec.name_column).dropna().distinct()


def links_per_trial(staging: DataFrame, spec: ListColumnSpec) -> DataFrame:
    """Return the `title_names` pairs with the number of `links` each produces per trial."""
    pairs = title_names(staging, spec)
    name_column = spec.name_column
    if not spec.details:
        return pairs.withColumn("links", lit(1))
    exploded = listed_values(staging, spec)
    link_counts = count_by(exploded.distinct(), name_column, name="links")
    return skew_join(pairs, link_counts, name_column, probe=exploded).select(
        *pairs.columns, "links"
    )


def names_by_title(trials: DataFrame, title_name_pairs: DataFrame) -> DataFrame:
    """Join trials to the `title_names` pairs on title, returning one row per (trial_id, name).

    The pairs are distinct, so m records and m trials with one title never fan out to m * m rows.
    """
    trial_titles = trials.select("trial_id", "brief_title")
    return fan_out_join(trial_titles, title_name_pairs, "brief_title").drop(
        "brief_title"
    )


def links_by_name(
    trial_name_pairs: DataFrame, dimension: DataFrame, spec: ListColumnSpec
) -> DataFrame:
    """Link distinct (trial_id, name) pairs to every dimension row with that name.

    Each id has one name, so the join output is already unique and needs no deduplication shuffle.
    """
    id_lookup = dimension.select(spec.id_column, spec.name_column)
    return fan_out_join(trial_name_pairs, id_lookup, spec.name_column).select(
        "trial_id", spec.id_column
    )


def links_by_row(
    staging: DataFrame,
    trial_sources: DataFrame,
    dimension: DataFrame,
    spec: ListColumnSpec,
    rules: LoadRules = DEFAULT_RULES,
) -> DataFrame:
    """Link each trial once to the dimension rows matching its staging row on the full natural key."""
    exploded = listed_values(staging, spec, "source_row", rules=rules)
    natural_key = [spec.name_column, *spec.details]
    matched = skew_join(exploded, dimension, natural_key, match_nulls=True)
    row_links = matched.select("source_row", spec.id_column).distinct()
    return skew_join(row_links, trial_sources, "source_row", probe=exploded).select(
        "trial_id", spec.id_column
    )
