"""End-to-end pipeline tests on the sample corpus with injected documents and edge cases."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shopmart.cli import main
from shopmart.llm.piece_encoding import decode
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    as_arrow,
    generate_prose,
    write_corpus,
)


@pytest.fixture
def tables(sample_shop):
    names = ("documents", "labels", "benchmark")
    return {name: pq.read_table(f"{sample_shop}/{name}.parquet") for name in names}


def test_pipeline_applies_every_stage(spark, tmp_path, tables):
    clean_text = generate_prose(1, 300)
    benchmark_text = tables["benchmark"]["text"][0].as_py()
    # The junk text and password are fake test data.
    injected_docs = {
        1001: clean_text,
        1002: clean_text,
        1003: f"{clean_text} one more line",
        1004: " ".join(f"{word}!!" for word in generate_prose(2, 200).upper().split()),
        1005: f"{generate_prose(3, 200)} {benchmark_text}",
        1006: f"{generate_prose(4, 200)} password=madeup123 end",
    }
    extra_docs = as_arrow([*injected_docs.items(), *EDGE_CASE_DOCUMENTS])
    documents = pa.concat_tables(
        [tables["documents"], extra_docs], promote_options="default"
    )
    for name in CONFLICTING_COLUMNS:
        documents = documents.append_column(name, pa.repeat(name, len(documents)))

    result_df = corpus_pipeline.run(
        spark, write_corpus(tmp_path, **tables | {"documents": documents})
    )
    assert result_df.columns == [
        *documents.column_names,
        "piece_ids",
        "n_pieces",
        "lossless",
    ]
    rows = decode(result_df, name="decoded").collect()
    retained_docs = {
        row.doc_id: row.text for row in rows if row.doc_id in injected_docs
    }
    assert retained_docs == {
        1001: clean_text,
        1006: f"{generate_prose(4, 200)} [REDACTED] end",
    }
    assert [row.doc_id for row in rows].count(9005) == 2
    for row in rows:
        assert row.decoded == row.text and all(
            row[name] == name for name in CONFLICTING_COLUMNS
        )
        assert row.lossless and row.n_pieces == len(row.piece_ids or [])
        assert row.n_chars == (None if row.text is None else len(row.text))


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    data_dir = write_corpus(tmp_path, documents=as_arrow([(1, "a")]))
    work_dir = tmp_path / "work"

    def make_append_stage(suffix):
        return lambda spark, docs_df, sf_dir: docs_df.withColumn(
            "text", F.concat("text", suffix)
        )

    def run_pipeline(first_suffix, second_suffix):
        stages = [
            ("first", make_append_stage(first_suffix)),
            ("second", make_append_stage(second_suffix)),
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        main(["run", data_dir, "--work", str(work_dir)], spark, [corpus_pipeline.run])

    with pytest.raises(Exception, match="stopped on purpose"):
        run_pipeline(F.lit("b"), F.raise_error("stopped on purpose"))
    assert not (work_dir / "second").exists()
    run_pipeline(F.raise_error("a finished stage ran again"), F.lit("c"))
    assert pq.read_table(work_dir / "second").to_pylist() == [
        {"doc_id": 1, "text": "abc"}
    ]


def test_pipeline_handles_empty_corpus(spark, tmp_path, tables):
    data_dir = write_corpus(
        tmp_path, **{name: table[:0] for name, table in tables.items()}
    )
    assert corpus_pipeline.run(spark, data_dir).collect() == []
