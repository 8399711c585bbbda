"""Corpus operators with production settings, exposed as functions of (spark, data_dir).

Large values are returned as digests so that two runs can be compared row by row.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    posexplode,
    sha2,
    size,
    sort_array,
    transform,
    when,
)

from studymart.llm import byte_bpe, sharding
from studymart.llm.batches import with_struct_fields
from studymart.llm.corpus import (
    is_held_out,
    read_benchmark,
    read_corpus,
    training_labels,
)
from studymart.llm.decontamination import find_contamination
from studymart.llm.license_scan import scan_licenses
from studymart.llm.license_templates import COPYLEFT, PERMISSIVE, RESTRICTED
from studymart.llm.near_duplicates import duplicate_classes
from studymart.llm.quality import FeatureSpace, QualityClassifier
from studymart.llm.secret_scan import PLAIN_DETECTORS, scan_secrets
from studymart.llm.similarity import Similarity
from studymart.llm.token_counts import BoundaryRule, count_tokens, sections_ending_at
from studymart.llm.top_k_search import top_k_neighbours
from studymart.llm.toxicity import ToxicityClassifier

NUM_SHARDS = 16
QUERY_STRIDE = 100


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard (of 16) and slot, and its shard after a 17th adds a region."""
    text = coalesce("text", lit("")).cast("binary")
    digests = read_corpus(spark, data_dir).select(
        "doc_id",
        (length(text).cast("long") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
    )
    rebalanced_shard = sharding.placement(
        "doc_id", sharding.build_uniform_tree(NUM_SHARDS + 1)
    )["shard"]
    return sharding.assign_shards(
        digests, sharding.build_uniform_tree(NUM_SHARDS)
    ).select(
        *digests.columns,
        lit("key").alias("law"),
        "shard",
        "slot",
        rebalanced_shard.alias("grown_shard"),
        "region",
        "rack",
    )


def paragraph_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each paragraph, tokenizing each document as a whole."""
    token_counts = count_tokens(
        _read_texts(spark, data_dir),
        sections_ending_at(r"\n\s*", "paragraph"),
        byte_bpe.load_ranks(),
        BoundaryRule.MAJORITY,
    )
    return token_counts.select(
        "*", posexplode("sections").alias("paragraph", "section")
    ).select(
        "doc_id",
        "paragraph",
        "section.start",
        "section.end",
        col("section.tokens").cast("long").alias("n_tokens"),
        col("section.crossing").alias("n_crossing"),
        col("n_tokens").alias("document_tokens"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate secret assignments, access keys, hex keys and checksummed keys in each document."""

    def format_spans(secrets: Column) -> Column:
        spans = transform(secrets, lambda x: concat_ws(":", x.kind, x.start, x.end))
        return array_join(spans, ",")

    def count_secrets(kind: str) -> Column:
        matches = F.filter("secrets", lambda x: x.kind == kind)
        return size(matches).cast("long").alias(f"n_{kind}")

    return scan_secrets(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(count_secrets(detector.kind) for detector in PLAIN_DETECTORS),
        sha2(format_spans(F.filter("secrets", lambda x: ~x.checksummed)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster at 0.85 similarity and whether it is kept."""
    return duplicate_classes(_read_texts(spark, data_dir), Similarity(percent=85)).drop(
        "text_hash"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a quarter of the labels from training."""
    docs = read_corpus(spark, data_dir)
    labels = training_labels(spark, data_dir, "quality")
    scored = QualityClassifier.fit(docs, labels, FeatureSpace(["n_chars"])).classify(
        docs
    )
    return scored.select(
        "doc_id", is_held_out("quality").alias("held_out"), "score", "predicted"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of the token ids and decoded bytes."""
    round_trip = byte_bpe.round_trip("text", byte_bpe.load_ranks())
    return with_struct_fields(_read_texts(spark, data_dir), round_trip).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2("packed", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 100th embedding, return the 10 others with the highest inner product."""
    vectors = read_corpus(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return top_k_neighbours(vectors.filter(col("vec_id") % QUERY_STRIDE == 0), vectors)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training."""
    docs = _read_texts(spark, data_dir)
    labels = training_labels(spark, data_dir, "toxic")
    scored = ToxicityClassifier.fit(docs, labels).classify(docs)
    return scored.select(
        "doc_id", is_held_out("toxic").alias("held_out"), "score", "predicted"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and the items they match."""
    return find_contamination(
        _read_texts(spark, data_dir), read_benchmark(spark, data_dir)
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses, their strictest terms, and the highest template coverage."""
    strictest_terms = coalesce(
        *(
            when(array_contains("notices.terms", terms), terms)
            for terms in (RESTRICTED, COPYLEFT, PERMISSIVE)
        )
    )
    spans = transform("notices", lambda x: concat_ws(":", x.license, x.start, x.end))
    return scan_licenses(_read_texts(spark, data_dir)).select(
        "doc_id",
        size("notices").cast("long").alias("n_notices"),
        array_join(sort_array(array_distinct("notices.license")), ",").alias(
            "licenses"
        ),
        strictest_terms.alias("terms"),
        array_max("notices.coverage").alias("coverage"),
        array_join(spans, ",").alias("spans"),
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus(spark, data_dir).select("doc_id", "text")
