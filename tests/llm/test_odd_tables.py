"""Tests for behaviour shared by all operators that add a column, and for the report CLI."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shopmart.cli import main
from shopmart.llm.fingerprints import with_fingerprint
from shopmart.llm.near_duplicates import group_near_duplicates
from shopmart.llm.personal_data import find_personal_data
from shopmart.llm.piece_encoding import encode
from shopmart.llm.quality import fit_quality_model, with_quality_score
from shopmart.llm.queries import REPORTS
from shopmart.llm.secret_scan import find_secrets
from shopmart.llm.token_counts import count_tokens
from tests.llm.corpora import as_arrow, make_corpus, write_corpus


def scored(docs):
    return with_quality_score(
        docs, fit_quality_model(docs, docs.withColumn("quality", F.lit(0)))
    )


OUTPUTS = {
    "fingerprint": with_fingerprint,
    "n_shingles": group_near_duplicates,
    "n_tokens": count_tokens,
    "personal_data": find_personal_data,
    "piece_ids": encode,
    "score": scored,
    "secrets": find_secrets,
}


@pytest.mark.parametrize("name", OUTPUTS)
def test_overwrites_existing_output_column_for_null_and_empty_text(
    spark, settings, name
):
    settings({"spark.sql.ansi.enabled": "true"})
    result_df = OUTPUTS[name](
        make_corpus(spark, [(1, None), (2, "")]).withColumn(name, F.lit("stale"))
    )
    assert result_df.columns.count(name) == 1
    assert [row[name] != "stale" for row in result_df.collect()] == [True, True]


def test_report_runs_from_cli(spark, tmp_path):
    data_dir = write_corpus(tmp_path, documents=as_arrow([(7, "a")]))
    output_path = str(tmp_path / "out")
    main(["unigram_token_counts", data_dir, "--output", output_path], spark, REPORTS)
    assert pq.read_table(output_path).to_pylist() == [{"doc_id": 7, "n_tokens": 1}]
