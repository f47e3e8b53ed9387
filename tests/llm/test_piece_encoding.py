"""Tests for BPE encoding: SentencePiece parity without dropout, lossless round trips with it."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shopmart.llm import piece_encoding
from shopmart.llm.piece_encoding import decode, encode, encode_verified
from shopmart.llm.queries import piece_round_trip
from shopmart.llm.support.pieces import SPACE_MARK, load_model
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_extras_untouched,
    make_corpus,
    sort_rows,
    generate_prose,
    collect_sorted,
)
from tests.llm.piece_models import MERGES, write_model

DOCUMENTS = [
    *((i, generate_prose(i, 60)) for i in range(20)),
    *enumerate(
        ["  two  spaces ", " " * 300, "=" * 999, "the" * 400, "<s> <0x41> </s>\r\n"], 20
    ),
    (30, generate_prose(30, 100_000)),
    *EDGE_CASE_DOCUMENTS,
]


def test_ids_match_sentencepiece_without_dropout(spark):
    model = load_model(None)
    documents = [row for row in DOCUMENTS if SPACE_MARK not in (row[1] or "")]
    expected = [
        (i, None if text is None else model.encode(text)) for i, text in documents
    ]
    encoded_df = encode(make_corpus(spark, documents), dropout=0)
    assert collect_sorted(encoded_df, "doc_id", "piece_ids") == sort_rows(expected)
    assert_extras_untouched(encoded_df)


def test_tied_merges_are_applied_leftmost_first(spark, tmp_path):
    rng = random.Random(0)
    pieces = ["".join(rng.choices("ab▁", k=rng.randint(2, 4))) for _ in range(50)]
    scores = {piece: -rng.randint(1, 3) for piece in [*"ab▁", *pieces]}
    model_path, tokenizer = write_model(tmp_path, scores, MERGES, spells_bytes=True)
    documents = [
        (i, "".join(rng.choices("ab é", [20, 20, 8, 1], k=i))) for i in range(200)
    ]
    encoded_df = encode(make_corpus(spark, documents), model_path, dropout=0)
    expected = sort_rows((doc_id, tokenizer.encode(text)) for doc_id, text in documents)
    assert collect_sorted(encoded_df, "doc_id", "piece_ids") == expected


@pytest.mark.parametrize("dropout", [0.1, 1])
def test_round_trip_is_lossless_with_dropout(spark, dropout):
    encoded_df = encode(make_corpus(spark, DOCUMENTS), dropout=dropout).drop("text")
    assert collect_sorted(decode(encoded_df), "doc_id", "text") == sort_rows(DOCUMENTS)


def test_encode_verified_matches_encode_and_flags_only_invalid_utf8(spark):
    # Deliberately corrupt one document with an invalid UTF-8 byte.
    corrupted_text = F.when(
        F.col("doc_id") == 3, F.lit(b"a\xff").cast("string")
    ).otherwise(F.col("text"))
    docs_df = make_corpus(spark, [*DOCUMENTS[:9], *EDGE_CASE_DOCUMENTS]).withColumn(
        "text", corrupted_text
    )
    verified_df = encode_verified(docs_df)
    assert collect_sorted(verified_df, "doc_id", "piece_ids") == collect_sorted(
        encode(docs_df), "doc_id", "piece_ids"
    )
    assert collect_sorted(verified_df.where("NOT lossless"), "doc_id") == [(3,)]


def test_segmentation_depends_on_seed_and_id_but_not_partitioning(spark):
    docs_df = make_corpus(spark, [(i, generate_prose(0, 80)) for i in range(6)])
    baseline, coalesced, reseeded = (
        collect_sorted(encode(df, seed=seed), "piece_ids")
        for df, seed in ((docs_df, 1), (docs_df.coalesce(1), 1), (docs_df, 2))
    )
    assert baseline == coalesced
    assert len({str(ids) for ids in baseline + reseeded}) == 12
    assert sum(len(ids) for (ids,) in baseline) > 6 * len(
        load_model(None).encode(generate_prose(0, 80))
    )


def test_merges_are_skipped_at_dropout_rate(spark, tmp_path):
    model_path, tokenizer = write_model(
        tmp_path, {"▁": -1, "a": -1, "b": -1, "ab": 0}, MERGES, True
    )
    ids = (
        encode(make_corpus(spark, [(1, "ab " * 10_000)]), model_path, dropout=0.3)
        .first()
        .piece_ids
    )
    assert ids.count(tokenizer["a"]) == pytest.approx(3000, abs=150)


def test_heap_and_vectorized_paths_skip_same_merges(monkeypatch):
    encoder = piece_encoding._Encoder(load_model(None), 0.3)
    texts = pa.array([generate_prose(1, 300), "-" * 60])
    keys = pa.array([5, -7])
    vectorized_result = encoder(texts, keys)
    monkeypatch.setattr(piece_encoding, "_WIDTHS", (1,))
    assert encoder(texts, keys) == vectorized_result


def test_decode_handles_special_invalid_and_null_ids(spark):
    model = load_model(None)
    id_lists = [
        [model.bos_id(), model["▁the"], None, -1, 10**6],
        [model["<0xC3>"]],
        [],
        None,
    ]
    encoded_df = spark.createDataFrame(
        [(ids,) for ids in id_lists], "piece_ids array<int>"
    )
    assert [row.text for row in decode(encoded_df).collect()] == ["the", "�", "", None]


def test_rejects_lossy_model(spark, tmp_path):
    model_path, _ = write_model(
        tmp_path, {"▁": -1, "a": -1}, MERGES, True, keeps_spaces=False
    )
    with pytest.raises(ValueError, match="lossless"):
        encode(make_corpus(spark, []), model_path)


@pytest.mark.parametrize("documents", [[], [(1, None)], [(1, "")]])
def test_corpus_without_text_round_trips(spark, documents):
    assert (
        collect_sorted(decode(encode(make_corpus(spark, documents))), "doc_id", "text")
        == documents
    )


def test_report_marks_all_documents_lossless(spark, sample_shop):
    rows = piece_round_trip(spark, sample_shop).collect()
    assert rows and all(
        row.lossless and row.n_pieces == len(row.piece_ids) for row in rows
    )
