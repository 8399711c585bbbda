"""Synthetic text generators, edge-case documents and shared helpers for the LLM tests."""

import random
import zlib
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.helpers import make_df

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()
_FUNCTION_WORDS = "the of and to in is that for".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "word",
    "\x00",
    "Straße İ 東京 👩‍🔬 end",
    "x" * 70_000,
]


def words(seed: int, n_words: int) -> list[str]:
    """Generate random words, about a quarter of which are function words."""
    rng = random.Random(seed)
    return [
        (
            rng.choice(_FUNCTION_WORDS)
            if rng.random() < 0.25
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 5)))
        )
        for _ in range(n_words)
    ]


def make_prose(seed: int, n_words: int) -> str:
    """Generate random prose with nine words per sentence and three sentences per line."""
    tokens = words(seed, n_words)
    sentences = [
        " ".join(tokens[i : i + 9]).capitalize() + "." for i in range(0, n_words, 9)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def make_low_quality_text(seed: int, n_words: int) -> str:
    """Generate all-caps, menu-like, symbol-heavy or repetitive text, depending on the seed."""
    tokens = words(seed, n_words)
    repetitive_text = " ".join(word for word in tokens[::10] for _ in range(10))
    return [
        "!! ".join(tokens).upper(),
        " | ".join(tokens),
        "$$# ".join(tokens),
        repetitive_text,
    ][seed % 4]


def replace_words(original: list[str], seed: int, n_edits: int) -> list[str]:
    """Return a copy with `n_edits` randomly chosen words replaced by unique tokens."""
    edited = list(original)
    for i, position in enumerate(
        random.Random(seed).sample(range(len(edited)), n_edits)
    ):
        edited[position] = f"edit{seed}x{i}"
    return edited


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a three-partition documents DataFrame with sequential IDs starting at 0."""
    return make_df(spark, "doc_id long, text string", enumerate(texts)).repartition(3)


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    """Collect a column's values, ordered by `doc_id`."""
    return df.select("doc_id", column).toArrow().sort_by("doc_id")[column].to_pylist()


def stored(data_dir: str, table: str, column: str) -> dict:
    """Read a column of a corpus table into a dict keyed by the table's first column."""
    arrow_table = pq.read_table(Path(data_dir, f"{table}.parquet"))
    return dict(zip(arrow_table.column(0).to_pylist(), arrow_table[column].to_pylist()))


def run_reference_sql(sql: str, data_dir: str) -> tuple[list[str], Counter]:
    """Run SQL on the corpus tables in DuckDB and return the column names and row multiset."""
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "embeddings"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        result = connection.sql(sql)
        return result.columns, Counter(result.fetchall())


def held_out_accuracy(
    scores_df: DataFrame, data_dir: str, label_column: str, folds: int, fold: int
) -> list[float]:
    """Return the per-class accuracy (recall) for labels 0 and 1 on the held-out documents."""
    labels = stored(data_dir, "labels", label_column)
    confusion = Counter()
    for row in scores_df.collect():
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % folds == fold)
        assert row.predicted == (row.score >= 0.7)
        confusion[labels.get(row.doc_id), row.predicted] += row.held_out
    return [
        confusion[label, label] / (confusion[label, 0] + confusion[label, 1])
        for label in (0, 1)
    ]
