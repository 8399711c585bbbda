"""Tests that the CLI writes a job's full result and never overwrites existing output."""

import pytest
from pyspark.errors import AnalysisException

from studymart.llm.cli import main
from tests.llm.texts import collect_by_doc_id, make_documents


def test_job_does_not_overwrite_existing_output(spark, tmp_path):
    make_documents(spark, ["two words", None]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    output = str(tmp_path / "encoded")
    main(["bpe_round_trip", str(tmp_path), output])
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(["secret_findings", str(tmp_path), output])
    assert collect_by_doc_id(spark.read.parquet(output), "n_tokens") == [2, 0]
