"""Queries that run each text and date transformation in isolation on a data folder's staging table.

They show how a single load step transforms each raw value, which helps debug unexpected results.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    explode,
    lit,
    trim,
    try_element_at,
    when,
)

from studymart.functions import dates, text
from studymart.sources.tables import read_staging


def regex_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each start date string matches YYYY-MM or YYYY-MM-DD, preserving nulls."""
    start = col("start_text")
    flags = {
        "is_month": start.rlike(dates.MONTH_PATTERN),
        "is_day": start.rlike(dates.DAY_PATTERN),
    }
    return _start_texts(spark, data_dir).withColumns(flags)


def concat_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append -01 to start date strings in YYYY-MM format, preserving nulls."""
    day_suffix = when(col("start_text").rlike(dates.MONTH_PATTERN), "-01").otherwise("")
    return _start_texts(spark, data_dir).withColumn(
        "day_text", concat("start_text", day_suffix)
    )


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse start dates in YYYY-MM-DD format, returning null for all others."""
    has_day_precision = col("start_text").rlike(dates.DAY_PATTERN)
    start_day = when(has_day_precision, dates.parse_partial_date("start_text"))
    return _start_texts(spark, data_dir).withColumn("start_day", start_day)


def case_when(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify start dates by the first matching rule: missing, other, impossible, month or day."""
    return _start_texts(spark, data_dir).withColumn(
        "shape", dates.classify_date_format("start_text")
    )


def split_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each condition list's item count and its first and last items, before trimming."""
    items = text.split_list("conditions")
    return read_staging(spark, data_dir).select(
        "source_row",
        array_size(items).alias("pieces"),
        try_element_at(items, lit(1)).alias("first_piece"),
        try_element_at(items, lit(-1)).alias("last_piece"),
    )


def trim_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw item in the condition lists with its trimmed condition name."""
    item = explode(text.split_list("conditions")).alias("piece")
    distinct_items = read_staging(spark, data_dir).select(item).distinct()
    return distinct_items.withColumn("condition_name", trim("piece"))


def _start_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_staging(spark, data_dir).selectExpr(
        "source_row", "start_date AS start_text"
    )
