"""Compare token counts with the SentencePiece and Hugging Face unigram tokenizers."""

import random

import pyarrow.parquet as pq
import pytest
from tokenizers.models import Unigram

from shopmart.llm.queries import unigram_token_counts
from shopmart.llm.support.pieces import load_model
from shopmart.llm.token_counts import count_tokens
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_extras_untouched,
    make_corpus,
    sort_rows,
    collect_sorted,
)
from tests.llm.piece_models import UNIGRAM, write_model


@pytest.mark.parametrize(
    ("spells_bytes", "keeps_spaces"), [(True, True), (False, False)]
)
def test_counts_match_reference_tokenizer_with_tied_scores(
    spark, tmp_path, spells_bytes, keeps_spaces
):
    rng = random.Random(1)
    pieces = ["".join(rng.choices("ab▁", k=rng.randint(2, 5))) for _ in range(40)]
    scores = {piece: -len(piece) - rng.randint(0, 1) for piece in [*"ab▁", *pieces]}
    path, tokenizer = write_model(tmp_path, scores, UNIGRAM, spells_bytes, keeps_spaces)
    documents = [
        *((i, "".join(rng.choices("aaaabbbb  é😀x", k=i % 70))) for i in range(400)),
        (400, "".join(rng.choices("ab", k=140_000))),
        *EDGE_CASE_DOCUMENTS,
    ]
    counts_df = count_tokens(make_corpus(spark, documents), path)
    expected = sort_rows(
        (doc_id, len(tokenizer.encode(text or ""))) for doc_id, text in documents
    )
    assert collect_sorted(counts_df, "doc_id", "n_tokens") == expected
    assert_extras_untouched(counts_df)


def test_tie_break_prefers_longer_last_piece_over_fewer_pieces(spark, tmp_path):
    scores = {"▁": -1, "a": -1, "b": -1, "c": -9, "d": -1, "abc": -2, "cd": -1}
    path, tokenizer = write_model(tmp_path, scores, UNIGRAM, spells_bytes=False)
    assert tokenizer.encode("abcd", out_type=str) == ["▁", "a", "b", "cd"]
    assert count_tokens(make_corpus(spark, [(1, "abcd")]), path).first().n_tokens == 4


@pytest.mark.parametrize("documents", [[], [(1, None)]])
def test_corpus_without_text_has_no_tokens(spark, documents):
    assert collect_sorted(count_tokens(make_corpus(spark, documents)), "n_tokens") == [
        (0,)
    ] * len(documents)


def test_report_matches_reference_with_public_vocabulary(spark, sample_shop):
    model = load_model(None)
    vocabulary = [(model.id_to_piece(i), model.get_score(i)) for i in range(len(model))]
    tokenize = Unigram(vocabulary, unk_id=0, byte_fallback=True).tokenize
    documents = pq.read_table(f"{sample_shop}/documents.parquet").to_pylist()
    expected = {
        row["doc_id"]: len(tokenize(model.normalize(row["text"]))) for row in documents
    }
    assert dict(unigram_token_counts(spark, sample_shop).collect()) == expected
