"""Tests for the helpers shared by corpus operators."""

import random
import re
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopmart.llm.support import arrays
from shopmart.llm.support.automata import compile_patterns
from shopmart.llm.support.blocks import pack, unpack
from shopmart.llm.support.components import connected_components
from shopmart.llm.support.spans import merge_spans, running_totals
from shopmart.llm.support.texts import iter_slices, hash_words

quick_settings = settings(deadline=None, database=None, max_examples=60)

PATTERNS = ["a(b|cd)*c?", r"(?i:B){2,3}[^a]", r"\d+\.?", "(ab?){2,}", "c.a"]


def test_rows_are_grouped_exactly_even_if_all_hashes_collide(monkeypatch):
    monkeypatch.setattr(
        arrays,
        "row_hashes",
        lambda first_column, *_: np.zeros(len(first_column), np.uint64),
    )
    left = np.array([3, 1, 3, 1, 2, 3])
    right = np.array([0, 0, 1, 0, 0, 0])
    assert arrays.find_first_occurrences(left, right).tolist() == [0, 1, 2, 1, 4, 0]


@quick_settings
@given(
    st.lists(
        st.none() | st.text("aAbé\x00 \n\x0b\xa0", max_size=40), min_size=1, max_size=6
    )
)
def test_word_hashes_match_iff_words_are_equal(texts):
    hashes, counts = hash_words(pa.array(["skipped", *texts], pa.string())[1:])
    words_per_text = [(text or "").encode().lower().split() for text in texts]
    all_words = [word for words in words_per_text for word in words]
    assert counts.tolist() == [len(words) for words in words_per_text]
    assert (
        len(set(zip(all_words, hashes, strict=True)))
        == len(set(all_words))
        == len(set(hashes))
    )


def test_slices_respect_size_limit_except_for_oversized_text():
    column = pa.array(["aa", None, "bbb", "c" * 50, "d"])
    assert list(iter_slices(column, 8)) == [slice(0, 3), slice(3, 4), slice(4, 5)]


@pytest.mark.parametrize(
    "values", [np.arange(-5, 900), np.zeros(0, np.uint32), np.ones(3, bool)]
)
def test_pack_unpack_round_trip(values):
    assert np.array_equal(unpack(pack(values), values.dtype), values)


@quick_settings
@given(st.text("abBcd1.", max_size=40), st.integers(1, 30))
def test_combined_automaton_finds_match_starts_for_each_pattern(fragment, repetitions):
    text = fragment * repetitions
    automaton = compile_patterns(PATTERNS, anywhere=True, backwards=True)
    states = automaton.states_after(np.frombuffer(text.encode(), np.uint8)[::-1])[::-1]
    compiled = list(enumerate(map(re.compile, PATTERNS)))
    expected = [
        sum(1 << bit for bit, p in compiled if p.match(text, i))
        for i in range(len(text))
    ]
    assert automaton.accepts[states].tolist() == expected


def test_automaton_state_propagates_across_lanes():
    automaton = compile_patterns(["x(ab)+y"], anywhere=True)
    states = automaton.states_after(np.frombuffer(b"x" + b"ab" * 2000 + b"y", np.uint8))
    assert np.flatnonzero(automaton.accepts[states]).tolist() == [4001]


def test_automata_are_minimal():
    assert len(compile_patterns(["(a|b)*abb"]).accepts) == 5
    assert len(compile_patterns(["aa*|a{2,}|a{1,3}"]).accepts) == 3


@pytest.mark.parametrize("pattern", [r"(a)\1", "a(?=b)", "^a", "a+?", "(?s:.)"])
def test_rejects_unsupported_regex_syntax(pattern):
    with pytest.raises(ValueError):
        compile_patterns([pattern])


def test_running_totals_support_any_array_length(spark):
    lists = [list(range(1, count + 1)) for count in (0, 1, 2, 3, 4, 7, 8, 9, 33)]
    df = spark.createDataFrame([(values,) for values in lists], "values array<int>")
    totals = [row[0] for row in df.select(running_totals(F.col("values"))).collect()]
    assert totals == [list(accumulate(values)) for values in lists]


def test_merges_nested_adjacent_and_duplicate_spans(spark):
    spans = [(20, 22), (0, 9), (2, 3), (9, 11), (12, 13), (20, 22)]
    df = spark.createDataFrame([(spans,)], "spans array<struct<start: int, end: int>>")
    assert df.select(merge_spans(F.col("spans"))).first()[0] == [
        (0, 11),
        (12, 13),
        (20, 22),
    ]


def test_long_randomly_ordered_chain_forms_one_component(spark):
    chain = random.Random(0).sample(range(60), 60)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:], strict=False)]
    edges_df = spark.createDataFrame(
        [*edges, (200, 101), (200, 100)], "doc_id long, component long"
    )
    expected = dict.fromkeys(range(1, 60), 0) | {101: 100, 200: 100}
    assert dict(connected_components(edges_df).collect()) == expected
