"""Holdout splits and bounded sampling for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, crc32, struct, xxhash64

from studymart.sources.scratch import materialize


def in_fold(key: Column | str, num_folds: int, fold: int) -> Column:
    """Return whether the key string's CRC-32 modulo `num_folds` equals `fold`; false for null."""
    key = col(key) if isinstance(key, str) else key
    return (crc32(key.cast("string").cast("binary")) % num_folds).eqNullSafe(fold)


def sample_ids(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most `max_rows` rows by a hash of their unique `id`, so they can be broadcast.

    A hash prefilter sends only about twice the required rows to the single top-k task.
    """
    df, id_hash = materialize(df), xxhash64("id")
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    candidates = df.filter(id_hash / 2.0**64 + 0.5 <= fraction)
    return materialize(candidates.orderBy(id_hash, "id").limit(max_rows))


def sample_labels(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample the `id` and `label` of at most `max_rows` documents from (id, 0 or 1) rows.

    Null labels, values other than 0 or 1, and ids with conflicting labels are ignored.
    """
    raw_labels = labels.select(
        labels[0].alias("id"), labels[1].cast("double").alias("label")
    )
    mean_labels = (
        raw_labels.filter("label IN (0, 1)")
        .groupBy("id")
        .agg(avg("label").alias("label"))
    )
    valid_labels = mean_labels.filter("label IN (0, 1)").withColumn(
        "label", col("label").cast("int")
    )
    return sample_ids(valid_labels.join(docs.select("id").distinct(), "id"), max_rows)


def sampled_documents(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """Join documents to a bounded sample, keeping the sample's columns, and deduplicate by `id`."""
    matched = docs.join(broadcast(sample), "id")
    return matched.groupBy("id").agg(F.max(struct("*")).alias("row")).select("row.*")
