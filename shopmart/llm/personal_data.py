"""Detect personal data (PII) with regex rules and context patterns bootstrapped from their matches.

Emails, IP addresses, card and phone numbers are the seeds. A pattern is the one or two words before
or after a mention. Patterns and mentioned values form a bipartite graph, over which confidence is
propagated iteratively (after Riloff and Jones, 1999): a pattern is scored by the fraction of its
corpus-wide occurrences that are adjacent to trusted values, and a value by its best pattern.
A pattern such as "contact" can thus discover handles and account numbers that no rule covers, which
in turn support further patterns. A common word never qualifies.

Only Spark built-in functions are used. Mentions are stored as hashes, not as text.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopmart.llm.support.frames import (
    IDENTITY_COLUMNS,
    broadcast_if_small,
    build_identity_columns,
    temp_column_name,
    join_findings,
)
from shopmart.llm.support.spans import redact_spans, regex_matches
from shopmart.operators.joins import semi_join, join_aggregate
from shopmart.runtime.scratch import materialize, materialize_with_metrics

DISCOVERED_KIND = "identifier"

_CONTEXT_CHARACTERS = 96
_WORD_BREAKS = r"""[\s:=,;#"'()<>\[\]]+"""


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, position: Column) -> Column:
        product = digit.cast("int") * (1 + position % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    terms = F.transform(F.split(F.reverse(digits), ""), weight_digit)
    return F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10 == 0


def _is_card(value: Column) -> Column:
    digits = _extract_digits(value)
    return F.length(digits).between(13, 19) & _passes_luhn(digits)


@dataclass(frozen=True)
class _Rule:
    """Selects leftmost `pattern` matches validated by `holds`. Texts without `clue` are skipped."""

    pattern: str
    holds: Callable[[Column], Column]
    clue: str = ""


# Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflow on long runs.
_RULES = {
    "email": _Rule(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
        "@",
    ),
    "ip": _Rule(
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        lambda value: F.forall(
            F.split(value, r"\."), lambda octet: octet.cast("double") <= 255
        ),
    ),
    "card": _Rule(r"[0-9](?:[ -]?[0-9])++", _is_card),
    "phone": _Rule(
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(9, 15),
        "+",
    ),
    # Candidates for pattern-based discovery: tokens containing a digit or an @.
    DISCOVERED_KIND: _Rule(
        r"(?<![\p{L}\w./@-])(?=[A-Za-z_./-]*+[0-9@])[\w@][\w./@-]*\w",
        lambda value: F.length(value).between(5, 128),
    ),
}
KINDS = tuple(_RULES)
SEED_KINDS = KINDS[:-1]


@dataclass(frozen=True)
class BootstrapConfig:
    """A trusted pattern needs `min_support` distinct trusted values and `min_confidence`."""

    min_support: int = 3
    min_confidence: float = 0.4
    max_iterations: int = 4


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), _WORD_BREAKS), "")


def _find_matches(kind: str) -> Column:
    rule, text = _RULES[kind], F.col("text")

    def build_mention(match: Column) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"),
            match["start"].alias("start"),
            match["end"].alias("end"),
            F.xxhash64(F.lit(kind), F.lower(match["value"])).alias("instance"),
            F.right(match["before"], F.lit(_CONTEXT_CHARACTERS)).alias("before"),
            F.left(match["after"], F.lit(_CONTEXT_CHARACTERS)).alias("after"),
        )

    valid_matches = F.filter(
        regex_matches(text, rule.pattern), lambda match: rule.holds(match["value"])
    )
    return F.when(
        text.contains(rule.clue), F.transform(valid_matches, build_mention)
    ).otherwise(F.array())


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Return all seeds and the candidate identifiers that overlap no seed, with their patterns."""
    matches = docs.where(F.col("text").rlike("[0123456789@]")).select(
        *build_identity_columns(), F.inline(F.concat(*map(_find_matches, KINDS)))
    )
    is_seed = F.col("kind") != DISCOVERED_KIND
    start = F.col("start")
    end = F.col("end")
    doc_window = Window.partitionBy(*IDENTITY_COLUMNS)
    max_seed_end = F.max(F.when(is_seed, end)).over(doc_window.orderBy(start))
    next_seed_start = F.min(F.when(is_seed, start)).over(
        doc_window.orderBy(start.desc())
    )
    no_seed_overlap = (F.coalesce(max_seed_end, start) <= start) & (
        F.coalesce(next_seed_start, end) >= end
    )

    before = F.reverse(_words(F.col("before")))
    after = _words(F.col("after"))
    phrases = (
        ("before", F.get(before, 0)),
        ("before", F.concat(F.get(before, 1), F.lit(" "), F.get(before, 0))),
        ("after", F.get(after, 0)),
        ("after", F.concat(F.get(after, 0), F.lit(" "), F.get(after, 1))),
    )
    patterns = [
        F.struct(F.lit(side).alias("side"), text.alias("phrase"))
        for side, text in phrases
    ]
    return (
        matches.distinct()
        .withColumns({"is_seed": is_seed, "is_clear": no_seed_overlap})
        .where("is_seed OR is_clear")
        .withColumn("patterns", F.array(*patterns))
        .drop("is_clear", "before", "after")
    )


def _count_phrases(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    """Count the corpus-wide occurrences of the given one- and two-word phrases."""
    phrases, metrics = materialize_with_metrics(
        phrases, size=F.sum(F.octet_length("phrase"))
    )
    phrase_words = F.split("phrase", " ")
    phrase_lookup = phrases.withColumn(
        "hash", F.xxhash64(F.get(phrase_words, 0), F.get(phrase_words, 1))
    )
    next_word = F.get("words", F.col("place") + 1)
    bigram_hash = F.when(next_word.isNotNull(), F.xxhash64("word", next_word))
    hashes = F.array(F.xxhash64("word"), bigram_hash)
    return (
        docs.select(_words(F.col("text")).alias("words"))
        .select("words", F.posexplode_outer("words").alias("place", "word"))
        .select(F.explode_outer(hashes).alias("hash"))
        .join(
            broadcast_if_small(phrase_lookup, metrics["count"], metrics["size"]), "hash"
        )
        .groupBy("phrase")
        .agg(F.count("*").alias("occurrences"))
    )


def _build_pattern_graph(
    docs: DataFrame, mentions: DataFrame, min_support: int
) -> DataFrame:
    """Build one edge per pattern and value, for the patterns that could reach `min_support`."""
    edges = (
        mentions.select("instance", "is_seed", F.inline("patterns"))
        .where(F.col("phrase").isNotNull())
        .groupBy("side", "phrase", "instance", "is_seed")
        .agg(F.count("*").alias("mentions"))
    )
    candidate_patterns = (
        edges.groupBy("side", "phrase").count().where(F.col("count") >= min_support)
    )
    return join_aggregate(
        edges,
        _count_phrases(docs, candidate_patterns.select("phrase").distinct()),
        "phrase",
    )


def _bootstrap(
    edges: DataFrame, settings: BootstrapConfig
) -> tuple[DataFrame, DataFrame]:
    """Propagate confidence and return the trusted patterns and the non-seed values they match."""
    trust = F.when(F.col("is_seed"), 1.0).otherwise(F.col("trust"))
    mentions = F.col("mentions")
    confidence = F.sum(trust * mentions) / (
        F.greatest(F.max("occurrences"), F.sum(mentions)) + 1
    )
    discovered = edges.select("instance", F.lit(0.0).alias("trust")).limit(0)
    previous_count = 0
    for _ in range(max(settings.max_iterations, 1)):
        patterns = materialize(
            edges.join(discovered, "instance", "left")
            .groupBy("side", "phrase")
            .agg(F.count(trust).alias("support"), confidence.alias("confidence"))
            .where(F.col("support") >= settings.min_support)
            .where(F.col("confidence") >= settings.min_confidence)
        )
        discovered, metrics = materialize_with_metrics(
            edges.where("NOT is_seed")
            .join(patterns, ["side", "phrase"])
            .groupBy("instance")
            .agg(F.max("confidence").alias("trust"))
        )
        if metrics["count"] == previous_count:
            break
        previous_count = metrics["count"]
    return patterns, discovered


def learn_patterns(
    docs: DataFrame, settings: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return the patterns `find_personal_data` uses: `side`, `phrase`, `support`, `confidence`."""
    edges = materialize(
        _build_pattern_graph(
            docs, materialize(_extract_mentions(docs)), settings.min_support
        )
    )
    return _bootstrap(edges, settings)[0]


def find_personal_data(
    docs: DataFrame,
    settings: BootstrapConfig = BootstrapConfig(),
    name: str = "personal_data",
) -> DataFrame:
    """Add an array of detected spans (`kind`, `start`, `end`), in KINDS order and then by start.

    Offsets are in code points. Seeds of different kinds may overlap; a discovered identifier never
    overlaps another span. A null or empty text has no spans. Each row gets the spans of its own
    text, even if its id is null or duplicated. Duplicate rows add to phrase counts but not to
    mention counts, so they cannot inflate a pattern's confidence.
    Overwrites any existing column `name` and preserves the others. Empty input returns no rows.
    """
    mentions = materialize(_extract_mentions(docs))
    _, discovered = _bootstrap(
        materialize(_build_pattern_graph(docs, mentions, settings.min_support)),
        settings,
    )
    accepted = mentions.where("is_seed").union(
        semi_join(mentions, discovered.select("instance"))
    )
    rank = F.array_position(F.lit(list(KINDS)), F.col("kind")).alias("rank")
    ranked_span = F.struct(rank, "kind", "start", "end")
    findings = accepted.groupBy(*IDENTITY_COLUMNS).agg(
        F.sort_array(F.collect_list(ranked_span)).alias("spans")
    )
    spans = F.transform("spans", lambda span: span.dropFields("rank"))
    return join_findings(docs, findings, spans, name).withColumn(
        name, F.coalesce(name, F.array())
    )


def redact_personal_data(
    docs: DataFrame,
    settings: BootstrapConfig = BootstrapConfig(),
    placeholder: str = "[PERSONAL]",
) -> DataFrame:
    """Replace each run of detected spans with one placeholder, preserving other text and nulls."""
    spans_column = temp_column_name()
    redacted_text = redact_spans(F.col("text"), F.col(spans_column), placeholder)
    return (
        find_personal_data(docs, settings, spans_column)
        .withColumn("text", redacted_text)
        .drop(spans_column)
    )
