"""The six normalized tables and the common joins used by most reports."""

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from studymart.operators.joins import skew_join
from studymart.schemas import ListColumnSpec

ReadTable = Callable[[str], DataFrame]


class Model:
    """Trials with their organizations, conditions and interventions.

    `read` opens a table by name. It is called on first use, so a report lists only the files
    that it needs.
    """

    def __init__(self, read: ReadTable):
        self.read = cache(read)

    def __getitem__(self, table: str) -> DataFrame:
        return self.read(table)

    def sponsored_trials(self, *columns: str, how: str = "inner") -> DataFrame:
        """Return `trial_id`, the given trial columns, and the organization's id, name and class."""
        trials = self["trials"].select("trial_id", "organization_id", *columns)
        return skew_join(trials, self["organizations"], "organization_id", how)

    def linked_trials(self, spec: ListColumnSpec, trials: DataFrame) -> DataFrame:
        """Join the bridge table to the given trials."""
        return skew_join(self[spec.bridge], trials, "trial_id")

    def named_links(self, spec: ListColumnSpec) -> DataFrame:
        """Join the bridge table to its dimension, dropping rows with unmatched ids."""
        return skew_join(self[spec.bridge], self[spec.dimension], spec.id_column)

    def trial_names(self, spec: ListColumnSpec) -> DataFrame:
        """Return distinct (`trial_id`, name) pairs, excluding null and empty names."""
        named = self.named_links(spec).filter(col(spec.name_column) != "")
        return named.select("trial_id", spec.name_column).distinct()

    def named_trials(self, spec: ListColumnSpec, trials: DataFrame) -> DataFrame:
        """Join `trial_names` to the given trials."""
        return skew_join(
            self.trial_names(spec), trials, "trial_id", probe=self[spec.bridge]
        )
