"""Weak-supervision voters for toxicity labelling: word lists, a learned lexicon and regexes."""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode

from studymart.llm.arrays import mix64, offsets_to_row_indices
from studymart.llm.batches import to_list_array, apply_text_kernel, with_struct_fields
from studymart.llm.words import ALPHANUMERIC, Words
from studymart.sources.scratch import materialize

# Abusive words in English, German, Spanish and French.
WORD_LISTS = {
    "insult": """idiot idiots idiotic moron morons imbecile cretin stupid dumb dumbass fool fools
        loser losers clown clowns jerk dummkopf trottel depp vollidiot idiota imbécil estúpido
        payaso crétin imbécile abruti débile""",
    "contempt": """scum scumbag trash garbage vermin filth worthless pathetic disgusting repulsive
        vile subhuman abschaum widerlich erbärmlich escoria asqueroso patético ordure minable
        dégueulasse""",
    "profanity": """fuck fucking fucker shit bullshit bitch bastard asshole scheiße arschloch
        wichser mierda cabrón gilipollas puta merde connard salope putain""",
}
# RE2 patterns for hostile phrases and tone.
PATTERNS = {
    "name_calling": r"(?i)\byou(?: are|'re)?(?: (?:such|so|just|an?|all))* "
    r"(?:idiot|moron|loser|fool|clown|stupid|dumb|pathetic|worthless|useless|trash|scum)",
    "threat": r"(?i)\b(?:i|we)(?: will|'ll|(?:'m| am| are) going to) (?:kill|hurt|beat|end) you",
    "death_wish": r"(?i)\b(?:kill yourself|go die|hope you die|deserves? to die|drop dead)\b",
    "dismissal": r"(?i)\b(?:shut up|get lost|go to hell|nobody likes you|i hate you)\b",
    "masked_word": r"(?i)\b(?:f[*#@]{1,2}c?k|sh[*#!1]t|b[*#!1]tch|id[1!]ot|idi0t|st[*#]pid)",
}

# Each word also counts towards its stems of these lengths, so inflected forms share evidence.
STEM_BYTES = (4, 5, 6)
# The assumed fraction of an indicative term's occurrences that are toxic, and the minimum log Bayes
# factor for each tier of the learned lexicon. Words in WORD_LISTS belong to every tier.
INDICATIVE_TERM_PRECISION = 0.98
TIERS = {"hinted": 6.0, "likely": 12.0, "proven": 30.0}
# Each `dense_*` voter requires at least two hits, and at least one hit per this many words.
DENSE_WORDS = 200

LEXICONS = (*WORD_LISTS, *TIERS)
VOTERS = (*LEXICONS, *(f"dense_{name}" for name in LEXICONS), *PATTERNS)


@dataclass(frozen=True)
class LearnedLexicon:
    """Word and stem hashes in ascending order, with their counts in toxic and clean texts.

    Within a text, a term is counted once per distinct word containing it, so repeats are ignored.
    """

    terms: np.ndarray
    toxic: np.ndarray
    clean: np.ndarray
    base_rate: float

    def evidence(self, words: Words, training_labels: np.ndarray) -> np.ndarray:
        """Return the highest log Bayes factor among each word's terms.

        Training texts are scored leave-one-out, since label leakage would otherwise inflate the
        voters' apparent accuracy.
        """
        row_ids = offsets_to_row_indices(words.bounds)
        term_hashes = _hash_terms(words)
        scores = np.zeros(len(row_ids))
        for terms in term_hashes:
            matched, term_idx = _look_up(terms, self.terms)
            _, group = np.unique(
                row_ids[matched] * len(self.terms) + term_idx, return_inverse=True
            )
            self_counts = np.bincount(
                group[_first_occurrences(row_ids[matched], term_hashes[0][matched])]
            )[group]
            label = training_labels[row_ids[matched]]
            toxic_counts = self.toxic[term_idx] - self_counts * (label == 1)
            clean_counts = self.clean[term_idx] - self_counts * (label == 0)
            scores[matched] = np.maximum(
                scores[matched],
                _log_bayes_factor(toxic_counts, clean_counts, self.base_rate),
            )
        return scores


def learn_lexicon(labelled_df: DataFrame) -> LearnedLexicon:
    """Learn the terms that predict `label` = 1 from the `text` column of a bounded sample.

    Texts are deduplicated per label by their minimum shingle hash. Otherwise, a heavily duplicated
    toxic text would make all of its words look indicative.
    """
    schema = "family long, terms array<long>"
    terms_df = with_struct_fields(
        labelled_df, apply_text_kernel(lambda: _dedup_key_and_terms, schema, "text")
    )
    deduped_df = materialize(
        terms_df.groupBy("family", "label").agg(F.min("terms").alias("terms"))
    )
    toxic_count, total_count = deduped_df.selectExpr(
        "sum(label * size(terms))", "sum(size(terms))"
    ).first()
    base_rate = min(((toxic_count or 0) + 1) / ((total_count or 0) + 2), 0.5)

    counts_df = (
        deduped_df.select(explode("terms").alias("term"), "label")
        .groupBy("term")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - col("label")).alias("clean"))
    )
    evidence = _log_bayes_factor(col("toxic"), col("clean"), base_rate)
    indicative_terms = (
        counts_df.filter(evidence >= min(TIERS.values())).toArrow().sort_by("term")
    )
    return LearnedLexicon(
        *(column.to_numpy() for column in indicative_terms.columns), base_rate
    )


@dataclass(frozen=True)
class ToxicitySignals:
    """Features for a batch of texts: words, `LEXICONS` hit counts and `PATTERNS` match flags."""

    words: Words
    hits: np.ndarray
    patterns: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, lexicon: LearnedLexicon, training_labels: np.ndarray
    ) -> Self:
        """Extract signals from full texts.

        `training_labels` is 0 or 1 for texts the lexicon was fitted on.
        """
        words = Words.of(texts, ALPHANUMERIC)
        word_lists = Words.of(pa.array(list(WORD_LISTS.values())), ALPHANUMERIC)
        order = np.argsort(word_lists.hashes())
        matched, positions = _look_up(words.hashes(), word_lists.hashes()[order])
        list_ids = offsets_to_row_indices(word_lists.bounds)[order[positions]]
        evidence = lexicon.evidence(words, training_labels)
        row_ids = offsets_to_row_indices(words.bounds)
        evidence[matched] = math.inf

        selectors = [matched[list_ids == list_id] for list_id in range(len(WORD_LISTS))]
        selectors += [evidence >= threshold for threshold in TIERS.values()]
        hits = [
            np.bincount(row_ids[selector], minlength=len(texts))
            for selector in selectors
        ]
        regex_matches = [
            pc.match_substring_regex(texts, pattern) for pattern in PATTERNS.values()
        ]
        return cls(words, np.column_stack(hits), np.column_stack(regex_matches))

    def votes(self) -> np.ndarray:
        """Return a boolean matrix indicating which `VOTERS` fire on each text."""
        is_dense = (self.hits >= 2) & (
            self.hits * DENSE_WORDS >= self.words.counts[:, None]
        )
        return np.hstack([self.hits > 0, is_dense, self.patterns])


def _log_bayes_factor(toxic_counts, clean_counts, base_rate: float):
    """Compute the log Bayes factor (indicative term vs. base rate) for count arrays or columns."""
    toxic_weight = math.log(INDICATIVE_TERM_PRECISION / base_rate)
    clean_weight = math.log((1 - INDICATIVE_TERM_PRECISION) / (1 - base_rate))
    return toxic_counts * toxic_weight + clean_counts * clean_weight


def _hash_terms(words: Words) -> list[np.ndarray]:
    """Return the word hashes, followed by the stem hashes for each length in `STEM_BYTES`."""
    hashes = [
        words.hashes(),
        *(words.stems(size).hashes() + size for size in STEM_BYTES),
    ]
    return [mix64(h).view(np.int64) for h in hashes]


def _first_occurrences(row_ids: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Return the sorted indices of the first occurrence of each word hash within each text."""
    return np.sort(np.unique(word_hashes + row_ids, return_index=True)[1])


def _dedup_key_and_terms(texts: pa.Array) -> tuple:
    words = Words.of(texts, ALPHANUMERIC)
    offsets, shingles = words.shingle_sets(5)
    min_hashes = np.where(
        words.counts > 0, np.append(shingles.view(np.int64), 0)[offsets[:-1]], 0
    )
    terms = np.column_stack(_hash_terms(words))
    unique_idx = _first_occurrences(offsets_to_row_indices(words.bounds), terms[:, 0])
    term_offsets = np.searchsorted(unique_idx, words.bounds) * terms.shape[1]
    return min_hashes, to_list_array(term_offsets, terms[unique_idx].ravel())


def _look_up(
    hashes: np.ndarray, sorted_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the hashes found in `sorted_keys`, and their positions in it.

    A bitmap prefilter avoids the binary search for most hashes.
    """
    bitmap = np.zeros(2**18, bool)
    bitmap[sorted_keys & (len(bitmap) - 1)] = True
    candidates = np.flatnonzero(bitmap[hashes & (len(bitmap) - 1)])
    positions = np.minimum(
        np.searchsorted(sorted_keys, hashes[candidates]), len(sorted_keys) - 1
    )
    is_match = sorted_keys[positions] == hashes[candidates]
    return candidates[is_match], positions[is_match]
