"""Tests for fingerprints against reference byte-triplet counts, and for similarity after edits."""

import math
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from shopmart.llm.fingerprints import fingerprint_similarity, with_fingerprint
from shopmart.llm.support.arrays import mix64
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_extras_untouched,
    make_corpus,
    mutate_text,
    sort_rows,
    generate_prose,
    collect_sorted,
)


def reference_fingerprint(text):
    data = (text or "").encode()
    padded = bytes(4) + data + bytes(4)
    counts = [0] * 256
    for pair, multiplier in zip(
        combinations(range(4), 2), mix64(np.arange(6)).tolist(), strict=True
    ):
        for start in range(len(data) + 4):
            triplet = sum(padded[start + offset] << 8 * offset for offset in (*pair, 4))
            counts[triplet * (multiplier | 1) % 2**64 >> 56] += 1
    q1, q2, q3 = (sorted(counts)[rank] for rank in (63, 127, 191))
    codes = "".join(str((count > q1) + (count > q2) + (count > q3)) for count in counts)
    header = [
        int(math.log(len(data) + 1, 1.25)),
        *(16 * q // max(q3, 1) for q in (q1, q2)),
    ]
    return f"{bytes(header).hex()}{int(codes, 4):0128x}"


def test_fingerprint_depends_only_on_full_text(spark):
    documents = [
        (1, generate_prose(1, 10_000)),
        (2, "a"),
        (3, "a" * 500),
        (4, generate_prose(4, 90)),
        *EDGE_CASE_DOCUMENTS,
    ]
    fingerprints_df = with_fingerprint(make_corpus(spark, documents))
    expected = sort_rows(
        (doc_id, reference_fingerprint(text)) for doc_id, text in documents
    )
    assert collect_sorted(fingerprints_df, "doc_id", "fingerprint") == expected
    assert_extras_untouched(fingerprints_df)


def test_similarity_decreases_with_more_edits(spark):
    text = generate_prose(0, 400)
    versions = [
        (num_edits, mutate_text(text, 1, num_edits)) for num_edits in (0, 4, 40, 300)
    ]
    fingerprints_df = with_fingerprint(make_corpus(spark, versions))
    similarity_df = fingerprints_df.select(
        "doc_id",
        fingerprint_similarity("fingerprint", F.lit(reference_fingerprint(text))),
    )
    identical, lightly_edited, heavily_edited, rewritten = (
        score for _, score in sorted(similarity_df.collect())
    )
    assert identical == 1 > lightly_edited > 0.85 > heavily_edited > rewritten >= 0


def test_similarity_is_bounded_and_null_for_invalid_fingerprints(spark):
    pairs = [("00" * 67, "ff" * 67), (None, "00" * 67), ("00" * 67, "nonsense")]
    pairs_df = spark.createDataFrame(pairs, "one string, other string")
    assert [
        row[0]
        for row in pairs_df.select(fingerprint_similarity("one", "other")).collect()
    ] == [0, None, None]


def test_empty_corpus_has_no_fingerprints(spark):
    assert with_fingerprint(make_corpus(spark, [])).collect() == []
