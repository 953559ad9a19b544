"""Detects personal data (PII) by bootstrapping from seed entities, using only Spark built-ins.

Strict regexes find the seeds: email addresses, IP addresses, card numbers and phone numbers.
The words around a seed form lexical patterns. Patterns and the identifiers they surround form a
bipartite graph that is scored iteratively: a pattern's reliability is the mean trust of its
instances, and an instance's trust is the reliability of its best pattern (Pantel and Pennacchiotti,
"Espresso", 2006). Reliable patterns then discover identifiers that the strict regexes miss.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    flatten,
    forall,
    get,
    greatest,
    inline,
    isnotnull,
    left,
    length,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from housemill.llm.corpus import select_bodies
from housemill.operators.joins import lookup_join, salted_lookup_join
from housemill.runtime import ScratchScope, spread, stage

# Characters of context on each side of a mention used to build its patterns.
_CONTEXT_CHARS = 48


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _is_ip_address(value: Column) -> Column:
    octets = split(value, r"\.")
    return forall(
        octets, lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False))
    )


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    digits = _extract_digits(value)
    terms = transform(split(reverse(digits), ""), luhn_term)
    checksum = aggregate(terms, lit(0), lambda acc, term: acc + term)
    return when(length(digits).between(12, 19), checksum % 10 == 0).otherwise(False)


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


def _is_identifier(value: Column) -> Column:
    return (length(value) >= 6) & (
        value.contains("@") | (length(_extract_digits(value)) >= 2)
    )


@dataclass(frozen=True)
class _Detector:
    """Detects ``pattern`` matches that pass ``valid``, skipping texts with no ``hint`` match."""

    kind: str | None
    hint: str
    pattern: str
    valid: Callable[[Column], Column]


# The lookbehinds and possessive quantifiers do not change what matches. They keep the search linear
# and avoid recursion on long runs of letters or digits.
_SEED_DETECTORS = (
    _Detector(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        isnotnull,
    ),
    _Detector(
        "ip", "[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip_address
    ),
    _Detector("card", "[0-9]", r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    _Detector("phone", r"\+", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
)
KINDS = tuple(detector.kind for detector in _SEED_DETECTORS)

# Candidates for discovery: a token containing a digit or an @, plus any trailing digit groups.
_CANDIDATE_DETECTOR = _Detector(
    None,
    "[0-9@]",
    r"(?<![\w@.+-])[A-Za-z_.+-]*+[0-9@]\w*+(?:[@.:+-]\w++|\)? ?[0-9]\w*+)*+",
    _is_identifier,
)


@dataclass(frozen=True)
class BootstrapConfig:
    """Bootstrap settings: run up to ``rounds`` rounds, stopping early if one finds nothing new.

    A pattern is accepted if it surrounds at least ``support`` distinct trusted instances of a kind
    and its reliability for that kind is at least ``confidence``.
    """

    rounds: int = 3
    support: int = 3
    confidence: float = 0.75


def _find_matches(detector: _Detector, detector_index: int) -> Column:
    """Return each match in ``text`` with the preceding gap length and the context on both sides."""
    text = col("text")

    def build_matches(search_result: Column) -> Column:
        return transform(
            search_result["values"],
            lambda value, index: struct(
                lit(detector_index).alias("finder"),
                index.alias("place"),
                lit(detector.kind).cast("string").alias("kind"),
                value.alias("value"),
                detector.valid(value).alias("valid"),
                length(search_result["gaps"][index]).alias("gap"),
                right(search_result["gaps"][index], lit(_CONTEXT_CHARS)).alias(
                    "before"
                ),
                left(search_result["gaps"][index + 1], lit(_CONTEXT_CHARS)).alias(
                    "after"
                ),
            ),
        )

    # Bind both regex searches to a lambda variable so they run once, not once per match.
    search_result = struct(
        regexp_extract_all(text, lit(detector.pattern), 0).alias("values"),
        split(text, detector.pattern).alias("gaps"),
    )
    prefiltered = when(text.rlike(detector.hint), array(search_result)).otherwise(
        array()
    )
    return flatten(transform(prefiltered, build_matches))


def _context_patterns() -> Column:
    """Build a mention's lexical patterns from the words before, after and around it."""
    word_regex = lit(r"\p{L}+")
    before = reverse(regexp_extract_all(lower("before"), word_regex, 0))
    after = regexp_extract_all(lower("after"), word_regex, 0)
    placeholder, space = lit("_"), lit(" ")
    templates = (
        (get(before, 0), space, placeholder),
        (get(before, 1), space, get(before, 0), space, placeholder),
        (get(before, 0), space, placeholder, space, get(after, 0)),
        (placeholder, space, get(after, 0), space, get(after, 1)),
    )
    return array_compact(array(*(concat(*template) for template in templates)))


def _extract_mentions(matched: DataFrame) -> DataFrame:
    """Return seeds with their ``kind``, and candidates that overlap no seed with a null ``kind``."""
    row_window = Window.partitionBy("row_key")
    # A detector's gaps and matches cover the text, so their cumulative length gives the offset.
    detector_window = Window.partitionBy("row_key", "finder").orderBy("place")
    end = F.sum(col("gap") + length("value")).over(detector_window)
    seed_end, seed_start = (
        when(isnotnull("kind"), col(name)) for name in ("end", "start")
    )
    max_seed_end = F.max(seed_end).over(row_window.orderBy("start"))
    next_seed_start = F.min(seed_start).over(row_window.orderBy(desc("start")))
    overlaps_seed = (max_seed_end > col("start")) | (next_seed_start < col("end"))
    return (
        matched.filter("size(matches) > 0")
        .select("row_key", "matches")
        .dropDuplicates(["row_key"])
        .select("row_key", inline("matches"))
        .withColumn("end", end)
        .filter("valid")
        .withColumn("start", col("end") - length("value"))
        .withColumn("touches_seed", overlaps_seed)
        .filter("kind is not null or touches_seed is not true")
        .select(
            "row_key",
            "kind",
            "start",
            "end",
            "value",
            _context_patterns().alias("patterns"),
        )
    )


def _find_reliable_patterns(
    edges: DataFrame, trusted: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    """Return patterns with enough support and confidence, with their ``kind`` and ``reliability``.

    Reliability is the mean trust of a pattern's distinct instances, smoothed with one extra
    untrusted instance to penalise patterns with few instances.
    """
    trust_by_kind = [when(col("kind") == kind, col("trust")) for kind in KINDS]
    scores = [
        struct(
            (F.sum(trust) / (count("*") + 1)).alias("reliability"),
            count(trust).alias("support"),
            lit(kind).alias("kind"),
        )
        for kind, trust in zip(KINDS, trust_by_kind)
    ]
    return (
        salted_lookup_join(edges, trusted, ["value"], ["pattern"])
        .groupBy("pattern")
        .agg(greatest(*scores).alias("best"))
        .select("pattern", "best.*")
        .filter(col("support") >= bootstrap.support)
        .filter(col("reliability") >= bootstrap.confidence)
    )


def _find_trusted_instances(
    mentions: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    """Return each seed or discovered ``value`` with its ``kind`` and ``trust``."""
    edges = stage(
        mentions.select(explode("patterns").alias("pattern"), "value").distinct()
    )

    def keep_highest_trust(scored: DataFrame) -> DataFrame:
        best = F.max(struct("trust", "kind")).alias("best")
        return stage(
            scored.groupBy("value").agg(best).select("value", "best.kind", "best.trust")
        )

    trusted = keep_highest_trust(
        mentions.dropna(subset="kind").selectExpr("value", "kind", "1d trust")
    )
    trusted_count = trusted.count()
    for _ in range(bootstrap.rounds):
        patterns = _find_reliable_patterns(edges, trusted, bootstrap)
        extracted = salted_lookup_join(edges, patterns, ["pattern"], ["value"], "inner")
        trusted = keep_highest_trust(
            trusted.union(extracted.select("value", "kind", "reliability"))
        )
        trusted_count, previous_count = trusted.count(), trusted_count
        if trusted_count == previous_count:
            break
    return trusted


def find_personal_data(
    docs: DataFrame, bootstrap: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and personal data ``spans``, ordered by start and then kind.

    Each span has a ``kind`` from :data:`KINDS`, a ``start`` and an exclusive ``end`` in code
    points, a ``confidence`` and a ``seed`` flag. Seeds are the leftmost matches of each kind that
    pass its validation, and seeds of different kinds may overlap. Discovered spans never overlap
    a seed.

    Null texts are treated as empty and have no spans. Long texts are searched without truncation.
    Duplicate rows get the same spans and add no evidence, and ids may be null. Other columns are
    ignored, and empty input produces empty output.
    """
    detectors = [*_SEED_DETECTORS, _CANDIDATE_DETECTOR]
    texts = spread(select_bodies(docs)).withColumn(
        "text", make_valid_utf8(col("body").cast("string"))
    )
    matches = concat(
        *(_find_matches(detector, index) for index, detector in enumerate(detectors))
    )
    with ScratchScope(docs.sparkSession) as scope:
        matched = stage(texts.select("doc_id", "row_key", matches.alias("matches")))
        mentions = stage(_extract_mentions(matched))
        candidates = mentions.filter("kind is null").select(
            "row_key", "start", "end", "value"
        )
        trusted = _find_trusted_instances(mentions, bootstrap)
        discovered = salted_lookup_join(
            candidates, trusted, ["value"], ["row_key"], "inner"
        )

        span_columns = ["row_key", "kind", "start", "end"]
        seeds = mentions.dropna(subset="kind").selectExpr(
            *span_columns, "1d confidence", "true seed"
        )
        spans = seeds.union(discovered.selectExpr(*span_columns, "trust", "false"))
        kind_order = array_position(lit(list(KINDS)), col("kind"))
        span_struct = struct("kind", "start", "end", "confidence", "seed").alias("span")
        sorted_spans = sort_array(
            collect_list(struct("start", kind_order, span_struct))
        )["span"]
        spans_by_row = spans.groupBy("row_key").agg(sorted_spans.alias("spans"))
        result = lookup_join(
            matched.select("doc_id", "row_key"), spans_by_row, ["row_key"]
        )
        return scope.result(
            result.selectExpr("doc_id", "coalesce(spans, array()) spans")
        )
