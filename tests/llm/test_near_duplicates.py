"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from shopmart.llm import near_duplicates
from shopmart.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from shopmart.llm.queries import near_duplicate_groups
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_extras_untouched,
    assert_matches_plain_sql,
    make_corpus,
    mutate_text,
    sort_rows,
    generate_prose,
    collect_sorted,
)


def build_shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def group_by_brute_force(documents, width):
    shingle_sets = [(doc_id, build_shingles(text, width)) for doc_id, text in documents]
    components = {doc_id: doc_id for doc_id, _ in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(
        [s for s in shingle_sets if s[0] is not None and s[1]], 2
    ):
        if 5 * len(left & right) >= 4 * len(left | right):
            min_label, max_label = sorted((components[left_id], components[right_id]))
            components = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in components.items()
            }
    return sort_rows(
        (i, len(shingles), components[i], components[i] == i)
        for i, shingles in shingle_sets
    )


def make_near_duplicate_corpus():
    """Build duplicates, tight and loose clusters, a chain, a pair at the threshold and a long pair."""
    chain = [generate_prose(3, 100)]
    for step in range(12):
        chain.append(mutate_text(chain[-1], step, 4))
    texts = [
        *[generate_prose(0, 50)] * 20,
        *(mutate_text(generate_prose(1, 200), seed, 1) for seed in range(40)),
        *(
            mutate_text(generate_prose(2, 100), seed, 1 + seed % 7)
            for seed in range(80)
        ),
        *chain,
        *("a b c d e", "A b\nc d e f", "p q r s", "p q r s t", "one", "ONE ", "é", "É"),
        *(generate_prose(4, 30_000), mutate_text(generate_prose(4, 30_000), 0, 200)),
    ]
    ids = np.random.default_rng(0).permutation(len(texts)).tolist()
    return [
        *zip(ids, texts, strict=True),
        *EDGE_CASE_DOCUMENTS,
        (9100, generate_prose(9007, 25)),
        (9101, ""),
    ]


@pytest.mark.parametrize(("width", "tile_shingles"), [(2, 12_000), (5, 400_000)])
def test_groups_match_brute_force(spark, width, tile_shingles):
    documents = make_near_duplicate_corpus()
    groups_df = group_near_duplicates(
        make_corpus(spark, documents), SimilarityConfig(width), tile_shingles
    )
    assert collect_sorted(groups_df, "*") == group_by_brute_force(documents, width)


def make_word_sequence(start, stop, source_id=0):
    return " ".join(f"w{source_id}x{position}" for position in range(start, stop))


def test_longer_text_joins_group_via_non_representative_member(spark):
    documents = [
        (1, make_word_sequence(0, 100)),
        (2, make_word_sequence(5, 125)),
        (3, make_word_sequence(5, 105)),
    ]
    groups_df = group_near_duplicates(make_corpus(spark, documents))
    assert collect_sorted(groups_df, "doc_id", "component_id") == [
        (1, 1),
        (2, 1),
        (3, 1),
    ]


@pytest.mark.parametrize(("width", "tile_shingles"), [(2, 400_000), (5, 1_000)])
def test_variable_length_excerpt_groups_match_brute_force(spark, width, tile_shingles):
    rng = np.random.default_rng(width)
    texts = [
        make_word_sequence(rng.integers(40), rng.integers(90, 160), source_id)
        for source_id in range(60)
        for _ in range(rng.integers(2, 14))
    ]
    documents = list(zip(rng.permutation(len(texts)).tolist(), texts, strict=True))
    groups_df = group_near_duplicates(
        make_corpus(spark, documents), SimilarityConfig(width), tile_shingles
    )
    assert collect_sorted(groups_df, "*") == group_by_brute_force(documents, width)


def test_blank_rows_with_duplicate_ids_do_not_merge_groups(spark):
    documents = [
        (1, make_word_sequence(0, 100)),
        (1, None),
        (2, make_word_sequence(12, 112)),
        (2, " "),
    ]
    groups_df = group_near_duplicates(make_corpus(spark, documents))
    assert collect_sorted(groups_df, "doc_id", "component_id") == [
        (1, 1),
        (1, 1),
        (2, 2),
        (2, 2),
    ]


def page(doc_id, num_unique_words):
    return " ".join(
        [
            generate_prose(5, 164),
            *(f"own{doc_id}x{position}" for position in range(num_unique_words)),
        ]
    )


def test_templated_pages_avoid_all_pairs_comparison(spark, monkeypatch):
    # The template has 160 shingles, so two pages match if they add at most 40 words combined.
    unique_word_counts = [*[30] * 150, *[45] * 100, 29, 20, 20, 11]
    documents = [
        (doc_id, page(doc_id, num_words))
        for doc_id, num_words in enumerate(unique_word_counts)
    ]
    original_confirmed_links = near_duplicates._confirmed_links
    candidate_sets = []

    def spy_confirmed_links(members_df, *args):
        candidate_sets.append(set(collect_sorted(members_df, "doc_id", "is_probe")))
        return original_confirmed_links(members_df, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed_links", spy_confirmed_links)
    groups_df = group_near_duplicates(make_corpus(spark, documents), tile_shingles=500)
    assert collect_sorted(groups_df, "*") == group_by_brute_force(documents, 5)
    assert collect_sorted(groups_df.where("NOT kept"), "doc_id") == [
        (251,),
        (252,),
        (253,),
    ]
    assert {doc_id for doc_id, is_probe in candidate_sets[-1] if is_probe} == {
        251,
        252,
        253,
    }
    assert not any(unique_word_counts[doc_id] == 45 for doc_id, _ in candidate_sets[-1])


def test_finds_pair_when_all_other_candidates_are_pruned(spark):
    documents = [
        (doc_id, page(doc_id, 41 if doc_id < 300 else 20)) for doc_id in range(302)
    ]
    groups_df = group_near_duplicates(
        make_corpus(spark, documents), tile_shingles=3_000
    )
    assert collect_sorted(groups_df.where("NOT kept"), "doc_id", "component_id") == [
        (301, 300)
    ]


def test_min_and_max_hashes_both_estimate_jaccard_similarity():
    config = SimilarityConfig(shingle_words=1)
    match_rates = []
    for seed in range(40):
        words = [f"{seed}-{i}" for i in range(100)]
        texts = pa.array([" ".join(words[:90]), " ".join(words[10:])])
        left, right = config.signatures(*config.shingles(texts)).T
        match_rates.append((left == right).reshape(2, -1).mean(axis=1))
    assert np.mean(match_rates, axis=0) == pytest.approx([0.8, 0.8], abs=0.015)
    assert config.band_rows == 8


def test_deduplication_keeps_one_document_per_group(spark):
    text = generate_prose(1, 300)
    deduplicated_df = drop_near_duplicates(
        make_corpus(
            spark, [(3, text), (2, mutate_text(text, 0, 2)), *EDGE_CASE_DOCUMENTS]
        )
    )
    assert collect_sorted(deduplicated_df, "doc_id", "text") == sort_rows(
        [(2, mutate_text(text, 0, 2)), *EDGE_CASE_DOCUMENTS]
    )
    assert_extras_untouched(deduplicated_df)


def test_empty_corpus_has_no_groups(spark):
    assert group_near_duplicates(make_corpus(spark, [])).collect() == []


def test_report_matches_plain_sql(spark, sample_shop):
    assert_matches_plain_sql(spark, near_duplicate_groups, sample_shop)
