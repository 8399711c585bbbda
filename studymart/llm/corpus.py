"""Readers for a corpus directory with one `<table>.parquet` file or subdirectory per table."""

from pyspark.sql import Column, DataFrame, SparkSession

from studymart.llm.training import in_fold

# Maps each label to (number of folds, fold held out from training).
HOLDOUT_FOLDS = {"quality": (4, 2), "toxic": (3, 1)}


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a corpus table: `documents`, `labels`, `benchmark` or `embeddings`."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items as (item_id, text)."""
    return read_corpus(spark, data_dir, "benchmark").select("item_id", "text")


def is_held_out(label: str) -> Column:
    """Return whether a document is in the holdout fold for `label`."""
    return in_fold("doc_id", *HOLDOUT_FOLDS[label])


def training_labels(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    """Read the (doc_id, label) training rows, excluding the holdout fold."""
    labels = read_corpus(spark, data_dir, "labels")
    return labels.filter(~is_held_out(label)).select("doc_id", label)
