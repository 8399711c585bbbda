"""Shared model utilities: time-based train/test splits and holdout metric reporting."""

import logging
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, rint

log = logging.getLogger(__name__)

DEFAULT_CUTOFF = date(2020, 1, 1)
VOTE_SCALE = 1_000_000_000


class Predictions(NamedTuple):
    """A model's predictions and its evaluation metrics on labelled rows."""

    rows: DataFrame
    quality: dict[str, float | None]


def log_and_wrap_predictions(
    name: str, df: DataFrame, **metrics: float | None
) -> Predictions:
    """Log a model's evaluation metrics and return them with the predictions."""
    log.info(
        "%s: %s",
        name,
        ", ".join(f"{metric} = {value}" for metric, value in metrics.items()),
    )
    return Predictions(df, metrics)


def to_fixed_point(value: Column) -> Column:
    """Convert a value to integer units of 1 / `VOTE_SCALE`, so sums don't depend on row order."""
    return rint(VOTE_SCALE * value).cast("long")


def started_before(cutoff: date) -> Column:
    """Check whether a trial started before the cutoff, returning false for a null start date."""
    return coalesce(col("start_date") < cutoff, lit(False))
