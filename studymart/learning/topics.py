"""Topic modeling for free-text outcome measures.

The texts are too short for per-document topic mixtures to be reliable. Topics are instead found
by community detection on word co-occurrence, which also determines the number of topics.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    sort_array,
    struct,
    trim,
    xxhash64,
)

from studymart.functions.text import NULL_MARKERS, words
from studymart.operators.communities import (
    basket_communities,
    inverse_document_frequency,
)
from studymart.operators.joins import skew_join
from studymart.operators.ordering import assign_ids
from studymart.operators.ranking import count_by, top_label, sum_by, top_k_per_group
from studymart.sources.scratch import materialize

LABEL_WORDS = 5
# Scale weights to integers so their sums don't depend on row order.
WEIGHT_SCALE = 1_000


def outcome_topics(staging: DataFrame) -> DataFrame:
    """Assign each staging row the topic with the highest total weight across its outcome words.

    Words are weighted by squared IDF, so phrasing common to all topics has little effect.
    Returns source_row, topic_id (1 is the largest topic), topic_words (its top words) and
    topic_share (its share of the row's weight). The last three are null for a row without words.
    """
    texts = staging.filter(~trim("outcome_measure").isin(*NULL_MARKERS))
    word = explode(array_distinct(words("outcome_measure"))).alias("word")
    occurrences = materialize(texts.select("source_row", word))
    weight = ceil(
        WEIGHT_SCALE
        * F.pow(inverse_document_frequency(col("records"), texts.count()), 2)
    )
    vocabulary = count_by(occurrences, "word", name="records").withColumns(
        {"item": xxhash64("word"), "weight": weight, "mass": weight * col("records")}
    )
    communities = basket_communities(occurrences.select("source_row", xxhash64("word")))
    joined = vocabulary.join(communities, "item", "left")
    word_communities = materialize(
        joined.withColumn("community", coalesce("community", "item"))
    )
    topics = materialize(_summarize_topics(word_communities))

    word_topics = skew_join(word_communities, topics, "community").select(
        "word", "topic_id", "weight"
    )
    votes = skew_join(occurrences, word_topics, "word")
    assignments = (
        sum_by(votes, "source_row", "topic_id", name="weight")
        .groupBy("source_row")
        .agg(
            top_label("topic_id", "weight").alias("topic_id"),
            (F.max("weight") / F.sum("weight")).alias("topic_share"),
        )
    )
    labeled = skew_join(materialize(assignments), topics, "topic_id")
    return (
        staging.select("source_row")
        .join(labeled, "source_row", "left")
        .select("source_row", "topic_id", "topic_words", "topic_share")
    )


def _summarize_topics(word_communities: DataFrame) -> DataFrame:
    """Label each word community with its top words and assign topic ids by descending weight."""
    ranked_words = sort_array(collect_list(struct("place", "word")))["word"]
    labels = (
        top_k_per_group(word_communities, ["community"], "mass", "word", LABEL_WORDS)
        .groupBy("community")
        .agg(array_join(ranked_words, ", ").alias("topic_words"))
    )
    sizes = word_communities.groupBy("community").agg(
        (-F.sum("mass")).alias("smallness")
    )
    return assign_ids(
        labels.join(sizes, "community"), ["smallness", "topic_words"], "topic_id"
    )
