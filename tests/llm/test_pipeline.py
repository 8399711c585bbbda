"""Tests that each pipeline stage is applied and clean documents are kept. The secret is fake."""

import pytest

import corpus_pipeline
from tests.helpers import row_multiset, make_df
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    replace_words,
    make_low_quality_text,
    make_prose,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = make_prose(500, 30)
ORIGINAL = make_prose(501, 200)
INJECTED_DOCUMENTS = {
    200: ORIGINAL,
    201: ORIGINAL,
    202: " ".join(replace_words(ORIGINAL.split(" "), 0, 2)),
    203: f"{make_prose(502, 100)} {BENCHMARK_ITEM}",
    204: f"{make_prose(503, 2000)} {BENCHMARK_ITEM}",
    205: f"{make_prose(504, 90)} password: made-up-value",
    206: make_prose(505, 60_000),
}


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    texts = {
        n: make_low_quality_text(n, 30 + n) if n % 5 == 0 else make_prose(n, 20 + n)
        for n in range(120)
    } | INJECTED_DOCUMENTS
    tables = {
        "documents": (
            DOCUMENTS_SCHEMA,
            [(n, text, "en", None, len(text)) for n, text in texts.items()],
        ),
        "labels": (
            "doc_id long, quality int",
            [(n, int(n % 5 > 0)) for n in range(100)],
        ),
        "benchmark": ("item_id long, text string", [(0, BENCHMARK_ITEM)]),
    }
    data_dir = tmp_path_factory.mktemp("corpus")
    for name, (ddl, rows) in tables.items():
        make_df(spark, ddl, rows).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_pipeline_end_to_end(spark, corpus_dir, library_encoder):
    rows = {row.doc_id: row for row in corpus_pipeline.run(spark, corpus_dir).collect()}
    assert set(rows) == {n for n in range(120) if n % 5} | {200, 204, 205, 206}
    assert rows[205].text == INJECTED_DOCUMENTS[205].replace(
        "made-up-value", "[REDACTED]"
    )
    for row in rows.values():
        assert (
            row.token_ids == library_encoder.encode_ordinary(row.text)
            and row.round_trips
        )
        assert (row.n_chars, row.n_tokens) == (len(row.text), len(row.token_ids))


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_column_collisions_and_empty_input(
    spark, corpus_dir, name, stage
):
    clean_row = (50, make_prose(506, 80), None, None, None)
    rows = [(n, text, None, "web", 0) for n, text in enumerate(EDGE_CASE_TEXTS)] * 2
    extra_cols = [
        f"'mine' AS `{column}`"
        for column in ("score", "row", "doc", "items", "kept", "a.b")
    ]
    docs = make_df(spark, DOCUMENTS_SCHEMA, [*rows, (None,) * 5, clean_row]).selectExpr(
        "*", *extra_cols
    )

    result = stage(spark, docs, corpus_dir)
    added_cols = ["token_ids", "n_tokens", "round_trips"] if name == "byte_bpe" else []
    assert result.drop(*added_cols).dtypes == docs.dtypes
    assert (
        row_multiset([(*clean_row, *["mine"] * len(extra_cols))])
        <= row_multiset(result.drop(*added_cols))
        <= row_multiset(docs)
    )
    assert stage(spark, docs.limit(0), corpus_dir).isEmpty()
