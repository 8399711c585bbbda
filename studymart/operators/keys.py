"""Surrogate keys and conflict-free inserts, which Parquet tables don't support natively."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from studymart.operators.ordering import number_distinct


def next_id(existing: DataFrame | None, id_column: str) -> int:
    """Return the next id in a table's sequence, or 1 if the table is missing or empty."""
    max_id = None if existing is None else existing.agg(F.max(id_column)).first()[0]
    return 1 if max_id is None else max_id + 1


def unseen_keys(incoming: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Return incoming rows not in `existing`. Rows must be unique, non-null keys on both sides.

    Rows whose first id exceeds the existing maximum, such as the bridge rows of new trials, are
    known to be new, so they skip the anti-join and its shuffle.
    """
    if existing is None:
        return incoming
    id_column = incoming.columns[0]
    max_id = existing.agg(F.max(id_column)).first()[0]
    is_above_max = col(id_column) > lit(max_id)
    possible_duplicates = incoming.filter(~is_above_max.eqNullSafe(True))
    return incoming.filter(is_above_max).union(
        possible_duplicates.join(existing, incoming.columns, "left_anti")
    )


def new_dimension_rows(
    values: DataFrame, existing: DataFrame | None, id_column: str
) -> DataFrame:
    """Assign the next ids to distinct values missing from a dimension, using null-safe equality."""
    missing = values.distinct()
    if existing is not None:
        missing = missing.subtract(existing.select(values.columns).distinct())
    return number_distinct(missing, id_column, next_id(existing, id_column))
