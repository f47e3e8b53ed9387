"""Column expressions on arrays of spans: structs with a `start` and an exclusive `end`.

All run in roughly linear time in the text length, regardless of the number of spans.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for `func`; inside a lambda Spark would recompute it per element."""
    return F.transform(F.array(value), func)[0]


def running_totals(numbers: Column) -> Column:
    """Compute the inclusive prefix sums of an array by adding shifted copies of it."""

    def add_shifted(totals: Column, bit: Column) -> Column:
        shift = F.pow(2, bit).cast("int")
        return F.transform(
            totals, lambda n, i: n + F.coalesce(F.get(totals, i - shift), F.lit(0))
        )

    def compute_prefix_sums(values: Column) -> Column:
        bits = F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int"))
        return F.aggregate(bits, values, add_shifted)

    return evaluate_once(numbers, compute_prefix_sums)


def regex_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as spans with code point offsets.

    Each also has its `value` and the text `before` and `after` it, up to the neighbouring matches.
    """

    def build_spans(values: Column, gaps: Column) -> Column:
        lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            running_totals(lengths),
            lambda end, i: F.struct(
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                gaps[i].alias("before"),
                gaps[i + 1].alias("after"),
            ),
        )

    def build_spans_or_empty(values: Column) -> Column:
        spans = evaluate_once(
            F.split(text, pattern), lambda gaps: build_spans(values, gaps)
        )
        return F.when(F.size(values) > 0, spans).otherwise(F.array())

    return evaluate_once(
        F.regexp_extract_all(text, F.lit(pattern), 0), build_spans_or_empty
    )


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them in order."""

    # Sort starts and ends separately. A merged span ends where the next start exceeds an end.
    def merge(starts: Column, ends: Column) -> Column:
        run_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
        )
        run_ends = F.filter(
            ends, lambda end, i: (i == F.size(ends) - 1) | (F.get(starts, i + 1) > end)
        )
        return F.zip_with(
            run_starts,
            run_ends,
            lambda s, e: F.struct(s.alias("start"), e.alias("end")),
        )

    return evaluate_once(
        F.sort_array(spans["start"]),
        lambda starts: evaluate_once(
            F.sort_array(spans["end"]), lambda ends: merge(starts, ends)
        ),
    )


def total_span_length(spans: Column) -> Column:
    """Return the total length of non-overlapping spans as a bigint."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, x: acc + x["end"] - x["start"]
    )


def replace_runs(units: Column, spans: Column, replacement: str) -> Column:
    """Concatenate an array of strings, substituting `replacement` for each span of elements.

    `spans` must be sorted and disjoint.
    """

    def join(parts: Column, runs: Column) -> Column:
        gaps = F.zip_with(
            F.concat(F.array(F.lit(0)), runs["end"]),
            F.concat(runs["start"], F.array(F.size(parts))),
            lambda start, end: F.array_join(F.slice(parts, start + 1, end - start), ""),
        )
        return F.array_join(gaps, replacement)

    return evaluate_once(
        units, lambda parts: evaluate_once(spans, lambda runs: join(parts, runs))
    )


def redact_spans(text: Column, spans: Column, placeholder: str) -> Column:
    """Replace each contiguous run of code points covered by `spans` with one placeholder."""
    redacted = replace_runs(F.split(text, ""), merge_spans(spans), placeholder)
    return F.when(F.size(spans) > 0, redacted).otherwise(text)
