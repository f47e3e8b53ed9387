"""Detect credentials in text using a single automaton for all rules.

The rules are compiled into one minimal automaton, which scans each text once in reverse to find
the start position of every match. Only the matches are rescanned, to find their end positions.
Scanning requires no shuffle, and no input can cause regex backtracking.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmart.llm.support.automata import SEPARATOR, Automaton, compile_patterns
from shopmart.llm.support.frames import temp_column_name
from shopmart.llm.support.spans import redact_spans
from shopmart.llm.support.texts import TextBuffer, sliced_udf


@dataclass(frozen=True)
class Rule:
    """A detection rule: a `lead` prefix followed by a `value` of at least `min_length` bytes.

    A rule's matches are leftmost-longest and non-overlapping. A match whose value is too short is
    discarded, and the search resumes after it.
    """

    kind: str
    lead: str
    value: str
    min_length: int = 1


RULES = (
    Rule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
        r"[A-Za-z0-9+/_.=-]+",
        6,
    ),
    Rule("access", "AKIA", r"[A-Z0-9]+", 16),
    Rule("hex", "", r"[0-9a-f]{24,}"),
    Rule(
        "service_token",
        r"gh[pousr]_|xox[abprs]-|[sr]k_live_|AIza",
        r"[A-Za-z0-9_-]+",
        20,
    ),
    Rule("web_token", "eyJ", r"[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 30),
    Rule("bearer", r"Bearer +", r"[A-Za-z0-9+/_.=-]+", 24),
    Rule("url_login", "://", r"[A-Za-z0-9_.%-]+:[^\s/@]+@", 6),
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----",
        r"[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----",
    ),
)


@dataclass(frozen=True)
class _Scanner:
    """Compiled rules, callable on a text column to return the secret spans in each text."""

    rules: Sequence[Rule]
    all_rules: Automaton
    wholes: Sequence[Automaton]
    leads: Sequence[Automaton]

    def _matches(self, data: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Yield (start, rule index, end) for each secret, using byte offsets."""
        states = self.all_rules.states_after(data[::-1])[::-1]
        starts = np.flatnonzero((self.all_rules.accepts > 0)[states])
        rule_bits = self.all_rules.accepts[states[starts]]
        for rule_index, rule in enumerate(self.rules):
            rule_starts = starts[rule_bits >> rule_index & 1 == 1]
            while len(rule_starts):
                start = int(rule_starts[0])
                end = self.wholes[rule_index].longest_match(data, start, len(data))
                if (
                    end - self.leads[rule_index].longest_match(data, start, end)
                    >= rule.min_length
                ):
                    yield start, rule_index, end
                rule_starts = rule_starts[np.searchsorted(rule_starts, end) :]

    def __call__(self, column: pa.Array) -> pa.Array:
        texts = TextBuffer.of(column, bytes([SEPARATOR]))
        matches = np.array(sorted(self._matches(texts.data)), np.int64).reshape(-1, 3)
        starts, rule_indices, ends = matches.T
        continuation_bytes = np.flatnonzero(texts.data & 0xC0 == 0x80)
        doc_starts = texts.offsets[np.searchsorted(texts.offsets, starts, "right") - 1]
        doc_starts, starts, ends = (
            pos - np.searchsorted(continuation_bytes, pos)
            for pos in (doc_starts, starts, ends)
        )
        spans = pa.StructArray.from_arrays(
            [
                pa.array([rule.kind for rule in self.rules], pa.string()).take(
                    rule_indices
                ),
                pa.array(starts - doc_starts, pa.int32()),
                pa.array(ends - doc_starts, pa.int32()),
            ],
            ["kind", "start", "end"],
        )
        span_offsets = np.searchsorted(matches[:, 0], texts.offsets)
        return pa.ListArray.from_arrays(pa.array(span_offsets, pa.int32()), spans)


def _compile_scanner(rules: Sequence[Rule]) -> _Scanner:
    patterns = [f"(?:{rule.lead})(?:{rule.value})" for rule in rules]
    return _Scanner(
        rules,
        compile_patterns(patterns, anywhere=True, backwards=True),
        [compile_patterns([pattern]) for pattern in patterns],
        [compile_patterns([rule.lead]) for rule in rules],
    )


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, name: str = "secrets"
) -> DataFrame:
    """Add an array column of secret spans (`kind`, `start`, `end`), sorted by start, then rule.

    Offsets are in code points, and matches of different rules may overlap. Each row's full text is
    scanned independently, regardless of ids or duplicates. Null or empty text has no spans. An
    existing column `name` is replaced and other columns are preserved. Empty input returns no rows.
    """
    scan = sliced_udf(
        _compile_scanner(rules), "array<struct<kind: string, start: int, end: int>>"
    )
    return docs.withColumn(name, scan("text"))


def redact_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, placeholder: str = "[REDACTED]"
) -> DataFrame:
    """Replace each run of secrets with one placeholder, preserving other content and null texts."""
    spans_col = temp_column_name()
    redacted_text = redact_spans(F.col("text"), F.col(spans_col), placeholder)
    return (
        find_secrets(docs, rules, spans_col)
        .withColumn("text", redacted_text)
        .drop(spans_col)
    )
