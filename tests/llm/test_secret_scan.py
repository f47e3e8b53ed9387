"""Compare secret scanning with Python's `re` module. All credentials are synthetic."""

import hashlib
import random
import re

from shopmart.llm.queries import secret_findings
from shopmart.llm.secret_scan import RULES, Rule, find_secrets, redact_secrets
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

# Synthetic credential fragments, concatenated at random to build test documents.
FRAGMENTS = [
    *(
        "token",
        "PassWord",
        "api_key",
        "apikey",
        "secret",
        "=",
        ": ",
        " = ",
        '"',
        "'",
        " ",
        "\n",
    ),
    *(
        "AKIA",
        "EXAMPLE0",
        "0123456789ab",
        "abcdef",
        "é",
        "😀",
        "ghp_",
        "Bearer ",
        "://u:",
        "@",
    ),
    "eyJmadeupheader0.eyJmadeupclaims0.madeup",
    "-----BEGIN TEST PRIVATE KEY-----\nbWFkZSB1cA==\n-----END TEST PRIVATE KEY-----",
]


def reference_secret_matches(text):
    spans = [
        (match.start(), rule_index, match.end())
        for rule_index, rule in enumerate(RULES)
        for match in re.finditer(
            f"(?:{rule.lead})(?P<value>{rule.value})", text or "", re.ASCII
        )
        if len(match["value"].encode()) >= rule.min_length
    ]
    return [
        (RULES[rule_index].kind, start, end) for start, rule_index, end in sorted(spans)
    ]


def test_spans_match_rules_applied_independently(spark):
    rng = random.Random(0)
    documents = [
        *((i, "".join(rng.choices(FRAGMENTS, k=60))) for i in range(1500)),
        (2000, f"{generate_prose(0, 200_000)} secret={'0f' * 3000} end"),
        (2001, "secret: token: abcdefgh"),
        *((2002 + i, "0123456789abcdef") for i in range(9)),
        *EDGE_CASE_DOCUMENTS,
    ]
    actual = (
        find_secrets(make_corpus(spark, documents))
        .select("doc_id", "secrets")
        .collect()
    )
    expected = [(doc_id, reference_secret_matches(text)) for doc_id, text in documents]
    assert sort_rows((i, list(map(tuple, spans))) for i, spans in actual) == sort_rows(
        expected
    )
    assert {span[0] for _, spans in expected for span in spans} == {
        rule.kind for rule in RULES
    }


def test_overlapping_secrets_get_one_placeholder(spark):
    documents = [(1, f"😀 token={'ab' * 15} and AKIA{'X' * 16}"), *EDGE_CASE_DOCUMENTS]
    redacted_df = redact_secrets(make_corpus(spark, documents))
    expected = [(1, "😀 [REDACTED] and [REDACTED]"), *EDGE_CASE_DOCUMENTS]
    assert collect_sorted(redacted_df, "doc_id", "text") == sort_rows(expected)
    assert_extras_untouched(redacted_df)


def test_supports_custom_rules_and_empty_corpus(spark):
    rules = [Rule("pin", "pin ", r"\d+", 4)]
    findings_df = find_secrets(make_corpus(spark, [(1, "pin 123, pin 1234")]), rules)
    assert findings_df.first().secrets == [("pin", 9, 17)]
    assert find_secrets(make_corpus(spark, [])).collect() == []


def test_report_hashes_base_secret_kinds_and_lists_all_findings(spark, tmp_path):
    text = f"ghp_{'x' * 20} token={'a' * 24}"
    report_df = secret_findings(
        spark, write_corpus(tmp_path, documents=as_arrow([(1, text)]))
    )
    base_findings = "assign:25:55,hex:31:55"
    digest = hashlib.sha256(base_findings.encode()).hexdigest()
    assert report_df.collect() == [
        (1, 1, 0, 1, digest, f"service_token:0:24,{base_findings}")
    ]
