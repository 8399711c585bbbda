"""Convert raw documents to token ids: filter, deduplicate, decontaminate, redact and tokenize.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage.
`sf_dir` is the corpus directory, which also contains the labels and the benchmark. Every stage
except the last preserves its input columns, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, size

from studymart.llm import byte_bpe
from studymart.llm.batches import temp_column_name
from studymart.llm.corpus import read_benchmark, read_corpus, training_labels
from studymart.llm.decontamination import drop_contaminated
from studymart.llm.near_duplicates import drop_near_duplicates
from studymart.llm.quality import FeatureSpace, QualityClassifier
from studymart.llm.secret_scan import redact_secrets
from studymart.session import build_session
from studymart.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled corpus in `sf_dir`.

    Duplicate rows get the same prediction, and null text is treated as an empty string.
    """
    train_df = read_corpus(spark, sf_dir)
    labels = training_labels(spark, sf_dir, "quality")
    return QualityClassifier.fit(train_df, labels, FeatureSpace(["n_chars"])).keep_good(
        docs
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the lowest id, per cluster of near-duplicates (similarity >= 0.8).

    Documents with no words or a null id are not clustered and are always kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in benchmark passages. Null text is kept."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secret values and update `n_chars`. Rows without secrets are unchanged."""
    return redact_secrets(docs, length_column="n_chars")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `token_ids`, `n_tokens` and `round_trips` (whether the ids decode back to the text).

    Null text is encoded as an empty string. Existing columns with these names are overwritten.
    """
    temp_name = temp_column_name()
    encoded_col = col(temp_name)
    token_columns = {
        "token_ids": encoded_col["token_ids"],
        "n_tokens": size(encoded_col["token_ids"]).cast("long"),
        "round_trips": encoded_col["decoded"]
        == coalesce("text", lit("")).cast("binary"),
    }
    encoded_df = docs.withColumn(
        temp_name, byte_bpe.round_trip("text", byte_bpe.load_ranks())
    )
    return encoded_df.withColumns(token_columns).drop(temp_name)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secrets", redact),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus in `sf_dir`, writing each result to the checkpoint directory."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("corpus", help="the folder of documents, labels and benchmark")
    parser.add_argument("output", help="a new folder for the result")
    options = parser.parse_args()
    run(build_session(), options.corpus).write.parquet(options.output)
