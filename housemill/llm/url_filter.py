"""Classifies URLs by explicit rules, falling back to a weighted vocabulary.

All terms are matched in a single Aho-Corasick pass over each URL. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    expr,
    lit,
    lower,
    make_valid_utf8,
    nvl,
    regexp_extract,
    size,
    struct,
    translate,
    when,
)

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_HITS_SCHEMA = (
    "strict_terms array<string>, soft_terms array<string>, soft_weight double"
)


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a ``path`` prefix on a lowercase host and its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class Vocabulary:
    """Lowercase blocklist terms to match against URLs.

    A single ``strict`` term blocks a URL. ``soft`` terms block it only when at least
    ``soft_count`` distinct terms match and their weights sum to at least ``soft_weight``.
    """

    strict: Sequence[str]
    soft: Mapping[str, float]
    soft_count: int = 2
    soft_weight: float = 2.0


def read_vocabulary(
    terms_df: DataFrame, most_terms: int = 1_000_000, **thresholds: float
) -> Vocabulary:
    """Build a vocabulary from ``term``, ``strict`` and ``weight`` columns and soft thresholds.

    Terms are lowercased, and null or empty terms are ignored. A duplicated term is strict if any
    of its rows is. Otherwise it takes its maximum weight, defaulting to 1. The whole vocabulary is
    sent to every task, so more than ``most_terms`` terms raises ``ValueError``.
    """
    grouped = terms_df.filter("term != ''").groupBy(lower("term").alias("term"))
    deduplicated = grouped.agg(
        F.max("strict").alias("strict"), expr("nvl(max(weight), 1d) weight")
    )
    rows = deduplicated.orderBy("term").limit(most_terms + 1).collect()
    if len(rows) > most_terms:
        raise ValueError(f"The vocabulary has more than {most_terms} terms.")
    soft_weights = {row.term: row.weight for row in rows if not row.strict}
    return Vocabulary(
        [row.term for row in rows if row.strict], soft_weights, **thresholds
    )


# Terms typical of adult, gambling, piracy, pill-selling and fraudulent sites, in English, French,
# German and Spanish. Strict terms block a URL on their own; soft terms are grouped by weight.
_STRICT_TERMS = """
    bukkake camgirl camgirls camsex carding cumshot fullz gangbang hentai keygen keygens livesex
    milf porn porno pornografia pornographie pornos pornstar pornstars sexcam sexcams sexchat
    sexfilme sextape warez xxx
"""
_SOFT_TERMS = {
    1.5: """
        bdsm bondage casino casinos counterfeit cracked erotic erotica erotico erotik erotique
        escort escorte escorts fetisch fetish nsfw nude nudes nulled orgy spielautomaten sportsbook
        sportwetten steroids striptease swingers topless torrent torrents tragamonedas viagra voyeur
    """,
    1.0: """
        adult adulte adultos apuestas baccarat bet bets betting blackjack bookmaker crack desnudas
        dvdrip gamble gambling hookup jackpot lottery nackt naked nue nues pastillas payday pillen
        pills pilules poker replica rezeptfrei roulette ruleta serials sex sexe sexo sexy slots
        spins wager webcam wetten
    """,
    0.5: """
        barato billig bonus cheap dating descargar download free girls gratis gratuit hack hot
        kostenlos leaked pharmacy prize rencontre singles telecharger unlock winnings
    """,
}
DEFAULT_BLOCKLIST_VOCABULARY = Vocabulary(
    strict=_STRICT_TERMS.split(),
    soft={
        term: weight for weight, terms in _SOFT_TERMS.items() for term in terms.split()
    },
)


def _match_whole_terms(automaton: ahocorasick.Automaton, url: str | None) -> set[str]:
    """Return the terms found in the percent-decoded URL with no adjacent letter on either side."""
    text = f" {unquote(url or '').lower()} "
    return {
        term
        for end_index, term in (automaton.iter(text) if len(automaton) else ())
        if not text[end_index - len(term)].isalpha()
        and not text[end_index + 1].isalpha()
    }


def vocabulary_hits(url: Column, vocabulary: Vocabulary) -> Column:
    """Return a struct of distinct ``strict_terms`` and ``soft_terms`` and total ``soft_weight``."""
    strict_terms = frozenset(vocabulary.strict)
    soft_weights = dict(vocabulary.soft)

    @arrow_udf(_HITS_SCHEMA)
    def match_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for term in strict_terms | soft_weights.keys():
            automaton.add_word(term, term)
        automaton.make_automaton()
        for urls in batches:
            matches = [_match_whole_terms(automaton, url) for url in urls.to_pylist()]
            soft_matches = [sorted(terms & soft_weights.keys()) for terms in matches]
            fields = [
                pa.array(
                    [sorted(terms & strict_terms) for terms in matches],
                    pa.list_(pa.string()),
                ),
                pa.array(soft_matches, pa.list_(pa.string())),
                pa.array(
                    [sum(map(soft_weights.get, terms)) for terms in soft_matches],
                    pa.float64(),
                ),
            ]
            yield pa.StructArray.from_arrays(
                fields, ["strict_terms", "soft_terms", "soft_weight"]
            )

    return match_terms(make_valid_utf8(url))


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the longest matching rule's ``name`` and ``verdict``, or null. Block wins ties."""
    dotted_host = concat(lit("."), "host")
    path = col("path")
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    match_exprs = [
        when(
            dotted_host.endswith(f".{rule.host}") & path.startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted_rules
    ]
    return coalesce(
        *match_exprs, lit(None).cast("struct<name: string, verdict: string>")
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    vocabulary: Vocabulary = DEFAULT_BLOCKLIST_VOCABULARY,
) -> DataFrame:
    """Assign an allow or block ``verdict`` to each row of ``pages`` (``page_id``, ``url``).

    Also returns the ``host`` (after the first ``://``, with A-Z lowercased), the ``path``, the
    matched ``rule`` or null, and the columns of :func:`vocabulary_hits`. A null URL, or one
    without ``://``, has an empty host and path, so only the vocabulary can block it. Long URLs are
    not truncated. Block rules win ties between rules of equal length. Rows are classified
    independently, so null and duplicate ids pass through. Other columns are ignored, and empty
    input produces empty output.
    """
    host, path = (
        regexp_extract(nvl("url", lit("")), _HOST_AND_PATH_PATTERN, n) for n in (1, 2)
    )
    parsed = pages.select(
        "page_id",
        translate(host, ascii_uppercase, ascii_lowercase).alias("host"),
        path.alias("path"),
        vocabulary_hits(col("url"), vocabulary).alias("hits"),
    ).withColumn("rule", _longest_matching_rule(rules))
    blocked_by_vocabulary = (size("hits.strict_terms") > 0) | (
        (size("hits.soft_terms") >= vocabulary.soft_count)
        & (col("hits.soft_weight") >= vocabulary.soft_weight)
    )
    verdict = coalesce(
        "rule.verdict", when(blocked_by_vocabulary, BLOCK).otherwise(ALLOW)
    )
    return parsed.select(
        "page_id",
        "host",
        "path",
        col("rule.name").alias("rule"),
        verdict.alias("verdict"),
        "hits.*",
    )
