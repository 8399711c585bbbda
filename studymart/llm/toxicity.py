"""A toxicity classifier trained by weak supervision.

1. Labeling functions (voters) based on lexicons and patterns vote on every document. Hand labels,
   if available, are used to learn additional lexicons that cover languages and slang missing from
   the built-in word lists.
2. A label model estimates voter accuracies and correlations from the votes on the whole corpus,
   and converts each document's votes into a posterior label.
3. A linear classifier is fitted to the posterior labels. Unlike the voters, it uses counts rather
   than thresholds, and the full vocabulary rather than a few listed words.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from studymart.llm.batches import apply_text_kernel, with_struct_fields
from studymart.llm.factorization import (
    FEATURE_FIELDS,
    FactorizationMachine,
    SparseFeatures,
)
from studymart.llm.label_model import UNKNOWN, LabelModel
from studymart.llm.toxic_voters import (
    LEXICONS,
    PATTERNS,
    VOTERS,
    LearnedLexicon,
    ToxicitySignals,
    learn_lexicon,
)
from studymart.llm.training import sample_ids, sample_labels, sampled_documents

THRESHOLD = 0.7
MAX_HAND_LABELS = 20_000
MAX_TRAINING_ROWS = 10_000

# A single lexicon match triggers four voters, so this minimum requires additional evidence.
MIN_VOTES = 6
WORD_BUCKETS = 2**13
NUM_SIGNAL_FEATURES = 3 * len(LEXICONS) + len(PATTERNS)
SIGN_PENALTY, WORD_PENALTY = 1e-4, 3e-3


@dataclass(frozen=True)
class ToxicityClassifier:
    """Scores documents from 0 to 1 (toxic), using only their full text.

    Each row is scored independently, including duplicates. Null and empty texts get the same low
    score as a text with no toxicity signals. Empty input produces empty output.
    """

    lexicon: LearnedLexicon
    label_model: LabelModel
    linear: FactorizationMachine

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_hand_labels: int = MAX_HAND_LABELS,
        max_rows: int = MAX_TRAINING_ROWS,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> Self:
        """Train on a corpus and on `labels`, given as (id, 0 or 1) rows, which may be empty.

        The lexicon is fitted on at most `max_hand_labels` documents, and the classifier on at most
        `max_rows` with posterior labels. The label model uses the vote counts of all documents.
        """
        inputs = docs.select(
            docs[id_column].alias("id"), docs[text_column].alias("text")
        )
        hand_labels = sample_labels(inputs, labels, max_hand_labels)
        lexicon = learn_lexicon(sampled_documents(inputs, hand_labels))
        corpus = inputs.join(broadcast(hand_labels), "id", "left").fillna(
            {"label": UNKNOWN}
        )

        vote_counts = _with_votes(corpus, lexicon).groupBy("votes", "label").count()
        patterns = vote_counts.toArrow().sort_by(
            [("votes", "ascending"), ("label", "ascending")]
        )
        counts = patterns["count"].to_numpy()
        pattern_labels = patterns["label"].to_numpy()
        label_model = LabelModel.fit(
            _unpack_votes(patterns["votes"]), counts, pattern_labels, MIN_VOTES
        )

        training_ids = sample_ids(inputs.select("id").distinct(), max_rows)
        examples = _collect_examples(sampled_documents(corpus, training_ids), lexicon)
        observed = examples["label"]
        inferred = label_model.posterior(_unpack_votes(examples["votes"]))
        posterior = np.where(observed.to_numpy() == UNKNOWN, inferred, observed)
        penalties = np.repeat(
            [SIGN_PENALTY, WORD_PENALTY], [NUM_SIGNAL_FEATURES, WORD_BUCKETS]
        )
        linear = FactorizationMachine.fit(
            examples.append_column("target", [posterior]), penalties, rank=0, steps=800
        )
        return cls(lexicon, label_model, linear)

    def classify(
        self, docs: DataFrame, threshold: float = THRESHOLD, text_column: str = "text"
    ) -> DataFrame:
        """Add or overwrite the `score` and `predicted` (1 if score >= `threshold`) columns."""
        lexicon, linear = self.lexicon, self.linear

        def kernel(texts: pa.Array) -> list[np.ndarray]:
            signals = ToxicitySignals.of(texts, lexicon, np.full(len(texts), UNKNOWN))
            return [linear.probabilities(_build_features(signals))]

        scored = with_struct_fields(
            docs, apply_text_kernel(lambda: kernel, "score double", text_column)
        )
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))

    def voter_accuracies(self) -> dict[str, float]:
        """Return, for each voter, the estimated probability that a text it flags is toxic."""
        return dict(zip(VOTERS, self.label_model.accuracies.tolist()))


def _with_votes(corpus: DataFrame, lexicon: LearnedLexicon) -> DataFrame:
    def kernel(texts: pa.Array, labels: pa.Array) -> list[np.ndarray]:
        return [_pack_votes(ToxicitySignals.of(texts, lexicon, labels.to_numpy()))]

    return with_struct_fields(
        corpus, apply_text_kernel(lambda: kernel, "votes long", "text", col("label"))
    )


def _collect_examples(sample: DataFrame, lexicon: LearnedLexicon) -> pa.Table:
    """Collect a bounded sample's labels, votes and features in a repeatable pseudorandom order."""

    def kernel(texts: pa.Array, labels: pa.Array) -> tuple:
        signals = ToxicitySignals.of(texts, lexicon, labels.to_numpy())
        return _pack_votes(signals), *_build_features(signals).to_arrow()

    extracted = apply_text_kernel(
        lambda: kernel, f"votes long, {FEATURE_FIELDS}", "text", col("label")
    )
    examples = sample.select(
        xxhash64("id").alias("lot"), "label", extracted.alias("read")
    )
    return examples.select("lot", "label", "read.*").toArrow().sort_by("lot")


def _build_features(signals: ToxicitySignals) -> SparseFeatures:
    """Build lexicon (1+ hits, 2+ hits, hits per 100 words), pattern and hashed word features."""
    density = np.tanh(100 * signals.hits / (signals.words.counts[:, None] + 1))
    dense = np.hstack([signals.hits > 0, signals.hits > 1, density, signals.patterns])
    word_features = SparseFeatures.hashed_words(signals.words, WORD_BUCKETS)
    return SparseFeatures.dense(dense).beside(word_features, NUM_SIGNAL_FEATURES)


def _pack_votes(signals: ToxicitySignals) -> np.ndarray:
    """Pack votes into a bitmask, one bit per voter, so any corpus has at most 2^voters patterns."""
    return signals.votes() @ (1 << np.arange(len(VOTERS)))


def _unpack_votes(votes: pa.ChunkedArray) -> np.ndarray:
    return (votes.to_numpy()[:, None] >> np.arange(len(VOTERS))) & 1 == 1
