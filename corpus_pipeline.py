"""Pipeline that turns raw documents into training-ready token ids.

Every stage takes the session, the previous stage's output, and the corpus directory, which contains
`documents.parquet`, `labels.parquet` and `benchmark.parquet`. All stages but the last preserve
their input columns. Null texts, null ids, duplicate rows and extra columns are handled as
documented by each operator, and an empty corpus produces an empty result.

Usage: `python corpus_pipeline.py run <corpus directory> --work <directory>`.
"""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmart.cli import main
from shopmart.llm.decontamination import decontaminate
from shopmart.llm.near_duplicates import drop_near_duplicates
from shopmart.llm.piece_encoding import encode_verified
from shopmart.llm.quality import fit_quality_model, keep_good_documents
from shopmart.llm.queries import read_corpus_table, training_labels
from shopmart.llm.secret_scan import redact_secrets
from shopmart.runtime import filesystem
from shopmart.runtime.scratch import releasing_shuffles, new_scratch_path, scratch_scope


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a classifier fitted on the labels. Keeps all rows if there are none."""
    return keep_good_documents(
        docs, fit_quality_model(docs, training_labels(spark, sf_dir))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Rows with no words or no id are kept."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute `n_chars` (null for a null text)."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize with the model in $TOKENIZER_DIR, adding `piece_ids`, `n_pieces` and `lossless`.

    A null text has null ids and 0 pieces.
    """
    return encode_verified(docs)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("near_dedup", deduplicate),
    ("decontamination", drop_contaminated),
    ("secret_scan", mask_secrets),
    ("sentencepiece_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, work: str | None = None) -> DataFrame:
    """Run all stages on the corpus, checkpointing each output to `<work>/<stage name>`.

    An output is moved to that path only once complete, and stages with an existing output are
    skipped. Rerunning therefore resumes an interrupted run, and changed input needs a new `work`
    directory. Without `work`, outputs stay in shared scratch space until the application ends.
    """
    docs = read_corpus_table(spark, sf_dir)
    work = work or new_scratch_path(spark, "pipeline")
    for stage_name, apply_stage in STAGES:
        output_path = f"{work}/{stage_name}"
        if not filesystem.exists(spark, output_path):
            temp_path = f"{output_path}-unfinished-{uuid4().hex}"
            with releasing_shuffles(spark), scratch_scope(spark):
                apply_stage(spark, docs, sf_dir).write.parquet(temp_path)
            filesystem.move(spark, temp_path, output_path)
        docs = spark.read.parquet(output_path)
    return docs


if __name__ == "__main__":
    main(offered=[run])
