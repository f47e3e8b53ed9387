"""Compare prefix-doubling passage deduplication with a brute-force, set-based reference."""

import hashlib
import random
import re

import pyarrow.parquet as pq
import pytest

from shopmart.llm.queries import repeated_passage_removal
from shopmart.llm.repeated_passages import remove_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_corpus,
    mutate_text,
    sort_rows,
    generate_prose,
)


def reference_passage_dedup(documents, length):
    seen = set()
    for doc_id, text in sorted(
        documents, key=lambda d: (d[0] is None, d[0] or 0, d[1] or "")
    ):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removal_mask[start : start + length] = b"x" * length
            seen.add(data[start : start + length])
        retained_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        yield doc_id, len(data), [
            match.span() for match in re.finditer(b"x+", removal_mask)
        ], retained_bytes


def make_repetitive_corpus(length):
    rng = random.Random(length)
    passage_a, passage_b = (
        "".join(rng.choices("abcdefgh", k=length)) for _ in range(2)
    )
    texts = [
        *[generate_prose(0, 60)] * 6,
        *(mutate_text(generate_prose(1, 300), seed, 6) for seed in range(8)),
        *(
            f"{generate_prose(10 + i, 40)} {generate_prose(2, 30)} {generate_prose(30 + i, i)}"
            for i in range(12)
        ),
        *(
            f"<{passage_a}>",
            f"[{passage_a}]",
            f"({passage_a[:-1]})",
            passage_a[:20],
            passage_a[20:],
            passage_b,
            passage_a + passage_b,
        ),
        *(
            "a" * 700,
            "a" * length,
            "ab" * 300,
            "é" * 200 + "è",
            generate_prose(3, 7) * 20,
        ),
        *("".join(rng.choices(["0" * 30, "01" * 9, "1"], k=80)) for _ in range(6)),
        f"{generate_prose(4, 12_000)} {generate_prose(4, 6_000)}",
    ]
    ids = rng.sample(range(-50, 2**40, 2**20), len(texts))
    return [
        *zip(ids, texts, strict=True),
        *EDGE_CASE_DOCUMENTS,
        (None, generate_prose(0, 60)),
    ]


@pytest.mark.parametrize(
    ("length", "layout"),
    [
        (100, {"waves": 2, "block_bytes": 4000, "shard_questions": 20_000}),
        (131, {"waves": 1}),
        (21, {"waves": 1}),
    ],
)
def test_removes_only_later_occurrences(spark, length, layout):
    documents = make_repetitive_corpus(length)
    rows = remove_repeated_passages(
        make_corpus(spark, documents), length, **layout
    ).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), row.kept)
        for row in rows
    ]
    assert sort_rows(actual) == sort_rows(reference_passage_dedup(documents, length))


@pytest.mark.parametrize(
    "documents", [[], [(1, None)], [(1, generate_prose(1, 50)), (2, "short")]]
)
def test_corpus_without_duplicates_is_unchanged(spark, documents):
    rows = remove_repeated_passages(make_corpus(spark, documents)).collect()
    assert sort_rows(map(tuple, rows)) == sort_rows(
        reference_passage_dedup(documents, 100)
    )


def test_report_matches_reference_on_sample_corpus(spark, sample_shop):
    table = pq.read_table(
        f"{sample_shop}/documents.parquet", columns=["doc_id", "text"]
    )
    documents = list(zip(*table.to_pydict().values(), strict=True))
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in reference_passage_dedup(
            documents, 100
        )
    ]
    assert sorted(repeated_passage_removal(spark, sample_shop).collect()) == expected
