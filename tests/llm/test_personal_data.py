"""Tests for rule-based and context-based PII detection. All addresses and numbers are fake."""

import hashlib
import random
import re

from shopmart.llm.personal_data import (
    SEED_KINDS,
    BootstrapConfig,
    find_personal_data,
    learn_patterns,
    redact_personal_data,
)
from shopmart.llm.queries import personal_data_findings
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    as_arrow,
    assert_extras_untouched,
    make_corpus,
    sort_rows,
    generate_prose,
    collect_sorted,
    write_corpus,
)

# Fragments of fake addresses and numbers, concatenated at random to build test inputs.
FRAGMENTS = [
    *(
        "a",
        "@",
        "x@example",
        ".org",
        ".",
        ".",
        "-",
        " ",
        " ",
        "+",
        "(",
        ")",
        "_",
        "é",
        "😀",
        "\n",
    ),
    *("1", "25", "256", "007", "10.0.", "4111 1111 1111 1111", "+1 555", "0100"),
]


def passes_luhn(digits):
    weighted_digits = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return sum(sum(divmod(value, 10)) for value in weighted_digits) % 10 == 0


REFERENCE_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value, _: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda _, digits: 13 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda _, digits: 9 <= len(digits) <= 15),
}


def find_seed_matches(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.findall("[0-9]", match[0]))
    ]


def test_seed_spans_match_reference_rules(spark, settings):
    settings({"spark.sql.ansi.enabled": "true"})
    rng = random.Random(0)
    documents = [
        *((i, "".join(rng.choices(FRAGMENTS, k=50))) for i in range(800)),
        (
            800,
            f"{generate_prose(0, 50_000)} {'1 ' * 30_000}x@a{'.b' * 30_000} "
            + "10.0.0.1 é " * 3000,
        ),
        *((doc_id, "at 10.0.0.7") for doc_id in (None, 9006, 801, 801)),
        *EDGE_CASE_DOCUMENTS,
    ]
    findings_df = find_personal_data(
        make_corpus(spark, documents), BootstrapConfig(max_iterations=1)
    )
    actual = [
        (doc_id, [tuple(span) for span in spans if span.kind in SEED_KINDS])
        for doc_id, spans in findings_df.select("doc_id", "personal_data").collect()
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, find_seed_matches(text)) for doc_id, text in documents
    )
    assert {span[0] for _, spans in actual for span in spans} == set(SEED_KINDS)
    assert "Python" not in findings_df._jdf.queryExecution().executedPlan().toString()


def make_context_corpus():
    """Build a corpus that takes several bootstrap iterations to label.

    Seed matches establish the "contact" context. The identifiers found there establish
    "account", which in turn matches one more identifier.
    """
    mentions = [
        *(f"Contact: user{i}@example.org" for i in range(12)),
        *(f"contact HX-{i}000" for i in range(5)),
        *(f"account=HX-{i}000" for i in range(5)),
        "account ZQ-77777",
        *(f"the 10.0.0.{i}" for i in range(5)),
        "the model-3000",
    ]
    return [
        (i, f"{generate_prose(i, 60)} {text} {generate_prose(100 + i, 60)}")
        for i, text in enumerate(mentions)
    ]


def test_learned_contexts_detect_identifiers_over_multiple_iterations(spark):
    findings_df = find_personal_data(make_corpus(spark, make_context_corpus())).select(
        "text", "personal_data"
    )
    identifiers = [
        text[span.start : span.end]
        for text, spans in findings_df.collect()
        for span in spans
        if span.kind not in SEED_KINDS
    ]
    assert sorted(identifiers) == sorted(
        [*(f"HX-{i}000" for i in [*range(5)] * 2), "ZQ-77777"]
    )


def test_first_iteration_learns_only_from_seeds(spark):
    patterns_df = learn_patterns(
        make_corpus(spark, make_context_corpus()), BootstrapConfig(max_iterations=1)
    )
    assert patterns_df.collect() == [("before", "contact", 12, 12 / 18)]


def test_redaction_changes_only_personal_data(spark):
    documents = [(1, "é a@b.cd, +1 555 010 0199!"), *EDGE_CASE_DOCUMENTS]
    redacted_df = redact_personal_data(make_corpus(spark, documents))
    expected = [(1, "é [PERSONAL], [PERSONAL]!"), *EDGE_CASE_DOCUMENTS]
    assert collect_sorted(redacted_df, "doc_id", "text") == sort_rows(expected)
    assert_extras_untouched(redacted_df)


def test_empty_corpus_has_no_findings(spark):
    assert find_personal_data(make_corpus(spark, [])).collect() == []


def test_report_lists_spans_by_kind(spark, tmp_path):
    data_dir = write_corpus(tmp_path, documents=as_arrow([(1, "10.0.0.1 a@b.cd")]))
    spans = "email:9:15,ip:0:8"
    digest = hashlib.sha256(spans.encode()).hexdigest()
    assert personal_data_findings(spark, data_dir).collect() == [
        (1, 1, 1, 0, 0, digest, spans)
    ]
