"""Tests for chaining the cleaning steps through the CLI."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shopmart.cli import main
from shopmart.llm.commands import STEPS
from shopmart.llm.quality import QualityModel
from tests.llm.corpora import as_arrow, generate_prose, write_corpus


def generate_junk_text(seed):
    # Synthetic, deliberately corrupted text.
    return " ".join(f"{word}!!" for word in generate_prose(seed, 100).upper().split())


def test_chained_steps_apply_saved_classifier_to_new_corpus(spark, tmp_path):
    # The password and email address are fake test data.
    sensitive_text = (
        f"{generate_prose(5, 100)} password=madeup123 or nobody@example.org"
    )
    texts = [
        generate_prose(1, 100),
        generate_prose(1, 100),
        generate_junk_text(2),
        f"{generate_prose(3, 100)} {generate_prose(4, 12)}",
        sensitive_text,
    ]
    write_corpus(
        tmp_path,
        examples=as_arrow(
            [
                (n, generate_prose(n, 100) if n % 2 else generate_junk_text(n))
                for n in range(100, 160)
            ]
        ),
        labels=pa.table({"doc_id": range(100, 160), "quality": [0, 1] * 30}),
        benchmark=as_arrow([(1, generate_prose(4, 12))], "item_id"),
        raw=as_arrow(list(enumerate(texts))),
    )

    def get_path(name):
        return str(tmp_path / f"{name}.parquet")

    def run_step(step, *inputs):
        main([step, *map(get_path, inputs), "--output", get_path(step)], spark, STEPS)
        return step

    dataset_name = run_step(
        "keep_good", "raw", run_step("fit_quality", "examples", "labels")
    )
    dataset_name = run_step(
        "remove_benchmark", run_step("deduplicate", dataset_name), "benchmark"
    )
    dataset_name = run_step(
        "mask_personal_data", run_step("mask_secrets", dataset_name)
    )
    dataset_name = run_step(
        "fingerprint",
        run_step("decode_pieces", run_step("encode_pieces", dataset_name)),
    )

    result = pq.read_table(get_path(dataset_name)).sort_by("doc_id").to_pydict()
    assert list(result) == ["doc_id", "text", "fingerprint"]
    assert result["doc_id"] == [0, 4]
    assert result["text"] == [
        texts[0],
        f"{generate_prose(5, 100)} [REDACTED] or [PERSONAL]",
    ]


@pytest.mark.parametrize("row_count", [0, 1, 2])
def test_from_frame_rejects_invalid_quality_model(spark, row_count):
    array_exprs = (
        "X'00000000' AS ratios",
        "X'00000000' AS weights",
        "array(0D, 1D, 0D) AS constants",
    )
    with pytest.raises(ValueError, match="quality model"):
        QualityModel.from_frame(spark.range(row_count).selectExpr(*array_exprs))
