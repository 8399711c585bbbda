"""Tests that operators pass unused columns through unchanged, regardless of name or type."""

import pytest
from pyspark.sql.functions import expr

from studymart.llm.byte_bpe import encode, load_ranks
from studymart.llm.decontamination import drop_contaminated, find_contamination
from studymart.llm.license_scan import scan_licenses
from studymart.llm.near_duplicates import drop_near_duplicates
from studymart.llm.quality import FeatureSpace, QualityClassifier
from studymart.llm.secret_scan import redact_secrets, scan_secrets
from studymart.llm.sharding import assign_shards, build_uniform_tree
from studymart.llm.token_counts import count_field_tokens
from studymart.llm.toxicity import ToxicityClassifier
from studymart.sources.scratch import materialize
from tests.helpers import make_df
from tests.llm.texts import make_documents, make_prose

INTERNAL_COLUMN_NAMES = (
    """row id doc key at tie number first block position label metadata new text_hash
size columns values votes lot found""".split()
)
EXTRA_COLUMNS = {
    **{name: f"'my {name}'" for name in INTERNAL_COLUMN_NAMES},
    "crawl.date": "DATE '2020-01-01'",
    "a `quoted` name": "named_struct('text', 1, 'doc_id', 2)",
    "headers": "map('server', NULL, 'type', 'text')",
    "raw": "X'FF00'",
}


def empty_labels(docs):
    return make_df(docs.sparkSession, "doc_id long, label int", [])


def items(docs):
    return make_df(
        docs.sparkSession, "item_id long, text string", [(1, "nowhere to be found")]
    )


OPERATORS = {
    "shards": lambda docs: assign_shards(docs, build_uniform_tree(3)),
    "token counts": lambda docs: count_field_tokens(
        docs, ["key", "text"], load_ranks()
    ),
    "secrets": scan_secrets,
    "redaction": redact_secrets,
    "near duplicates": drop_near_duplicates,
    "quality": lambda docs: QualityClassifier.fit(
        docs, empty_labels(docs), FeatureSpace(["size"])
    ).keep_good(docs),
    "encoding": lambda docs: encode(docs, load_ranks()),
    "toxicity": lambda docs: ToxicityClassifier.fit(docs, empty_labels(docs)).classify(
        docs
    ),
    "contamination": lambda docs: find_contamination(docs, items(docs)),
    "decontamination": lambda docs: drop_contaminated(docs, items(docs)),
    "licenses": scan_licenses,
}


@pytest.fixture(scope="module")
def docs(spark):
    extra_cols = {name: expr(value) for name, value in EXTRA_COLUMNS.items()}
    return materialize(
        make_documents(
            spark, [make_prose(0, 40), make_prose(1, 40), "", None]
        ).withColumns(extra_cols)
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_extra_columns(docs, name):
    expected, result = (
        df.toArrow().sort_by("doc_id") for df in (docs, OPERATORS[name](docs))
    )
    assert result.select(docs.columns).to_pylist() == expected.to_pylist()
