"""All URLs in this file are synthetic test data."""

import random
import re

import pytest

from housemill.llm.queries import SITE_RULES, url_verdicts
from housemill.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    Vocabulary,
    classify_urls,
    read_vocabulary,
)
from tests.llm.support import documents, collect_multiset


def make_pages_df(spark, rows):
    column_mapping = {
        "doc_id": "page_id",
        "text": "url",
        "body": "host",
        "row": "rule",
        "node": "hits",
    }
    return documents(spark, rows).withColumnsRenamed(column_mapping)


def run_url_filter(spark, urls, *filter_args):
    rows = classify_urls(
        make_pages_df(spark, list(enumerate(urls))), *filter_args
    ).collect()
    return dict(zip(urls, sorted(rows, key=lambda row: row.page_id)))


def test_terms_match_at_word_boundaries_and_score_by_weight(spark):
    expected = {
        "http://a.example.org/PORN/1": BLOCK,
        "http://xxx2.example.org": BLOCK,
        "http://a.example.org/?q=%70orn": BLOCK,
        "http://a.example.org/popcorn-pornography-xxxl": ALLOW,
        "http://essex.example.org/alphabet/adulthood": ALLOW,
        "http://a.example.org/casino": ALLOW,
        "http://casino.example.org/casino/casino": ALLOW,
        "http://a.example.org/casino-poker": BLOCK,
        "http://a.example.org/free/download": ALLOW,
        "http://a.example.org/free/download/crack": BLOCK,
        "no scheme, but warez": BLOCK,
        "http://a.example.org/" + "a/" * 200_000 + "keygen": BLOCK,
    }
    actual = run_url_filter(spark, list(expected))
    assert {url: row.verdict for url, row in actual.items()} == expected
    assert actual["http://a.example.org/casino-poker"][-3:] == (
        [],
        ["casino", "poker"],
        2.5,
    )


def test_longest_matching_rule_overrides_vocabulary(spark):
    expected = {
        "x://WWW.Example.com/en/xxx": (
            "www.example.com",
            "/en/xxx",
            "www.example.com/en/",
            ALLOW,
        ),
        "https://m.example.com/en/#top": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            BLOCK,
        ),
        "https://myexample.com/en/1": ("myexample.com", "/en/1", "com/", ALLOW),
        "https://example.com/EN/1": ("example.com", "/EN/1", "com/", ALLOW),
        "https://example.com?to=http://a.net/es/": ("example.com", "", None, ALLOW),
        "x://É.net/fr/\n": ("É.net", "/fr/\n", "net/fr/", BLOCK),
        "example.net/es/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    actual = run_url_filter(spark, list(expected), SITE_RULES)
    assert {url: row[1:5] for url, row in actual.items()} == expected


def test_block_rule_wins_ties_and_edge_case_rows_pass_through(spark):
    pages_df = make_pages_df(spark, [(None, "http://a.org/"), (None, "http://a.org/")])
    result = classify_urls(
        pages_df, [UrlRule(ALLOW, "org"), UrlRule(BLOCK, "org")], Vocabulary([], {})
    )
    assert collect_multiset(result, "page_id", "verdict") == {(None, BLOCK): 2}
    assert classify_urls(make_pages_df(spark, [])).collect() == []


def reference_url_filter(url, strict, soft):
    """Return the host, path, rule, verdict and term hits by checking every substring and rule."""
    host, path = re.match("([^/?#]*)([^?#]*)", url.partition("://")[2]).groups()
    host, text = host.lower(), f" {url.lower()} "
    boundaries = [i for i, char in enumerate(text) if not char.isalpha()]
    substrings = {text[start + 1 : end] for start in boundaries for end in boundaries}
    strict_hits = substrings & strict
    weights = [soft[term] for term in substrings & soft.keys() - strict]
    rules = [
        r
        for r in SITE_RULES
        if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
    ]
    rule = max(rules, key=lambda r: len(r.name), default=None)
    verdict = BLOCK if strict_hits or len(weights) >= 2 and sum(weights) >= 2 else ALLOW
    decision = (rule.name, rule.verdict) if rule else (None, verdict)
    return host, path, *decision, len(strict_hits), len(weights), sum(weights)


def test_query_matches_naive_scan_with_thousands_of_overlapping_terms(spark, tmp_path):
    rng = random.Random(0)

    def random_string(length):
        return "".join(rng.choices("abcd-1", k=length))

    strict = {random_string(6) for _ in range(1500)}
    soft = {
        random_string(rng.randint(3, 6)): rng.choice([0.5, 1.0, 1.5])
        for _ in range(4000)
    }
    rows = [(term.upper(), True, None) for term in strict] + [
        (None, True, 1.0),
        ("", True, 1.0),
    ]
    rows += [
        (term, None, scale * weight)
        for term, weight in soft.items()
        for scale in (0.5, 1)
    ]
    terms_df = spark.createDataFrame(rows, "term string, strict boolean, weight double")
    terms_df.write.parquet(str(tmp_path / "terms"))
    sites = [
        "x://WWW.example.com/en/",
        "x://m.example.com/en/",
        "x://a.net/fr/",
        "",
        "x://a.org/",
    ]
    urls = list(enumerate(rng.choice(sites) + random_string(25) for _ in range(2000)))
    make_pages_df(spark, urls).select("page_id", "url").write.parquet(
        str(tmp_path / "pages.parquet")
    )

    actual = sorted(
        url_verdicts(spark, str(tmp_path), str(tmp_path / "terms")).collect()
    )
    assert actual == [
        (page_id, *reference_url_filter(url, strict, soft)) for page_id, url in urls
    ]
    assert len({(row.verdict, row.n_strict > 0) for row in actual if not row.rule}) == 3
    with pytest.raises(ValueError):
        read_vocabulary(terms_df, most_terms=100)
