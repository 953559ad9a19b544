"""Test PII detection. All addresses and numbers in this file are synthetic."""

import random
from collections import Counter, defaultdict

import pytest

from housemill.llm.personal_data import BootstrapConfig, find_personal_data
from tests.llm.support import (
    documents,
    collect_multiset,
    make_edge_case_rows,
    reference_seed_spans,
)


def collect_seed_spans(result):
    seeds_expr = (
        "transform(filter(spans, s -> s.seed), s -> (s.kind, s.start, s.end)) seeds"
    )
    return collect_multiset(result.selectExpr("doc_id", seeds_expr), "*")


def collect_discovered_entities(spark, rows, config=BootstrapConfig()):
    texts = dict(rows)
    result = collect_multiset(
        find_personal_data(documents(spark, rows), config), "doc_id", "spans"
    )
    return {
        texts[doc_id][start:end]: kind
        for doc_id, spans in result
        for kind, start, end, _, is_seed in spans
        if not is_seed
    }


def test_seed_spans_match_reference_regexes(spark, like_a_cluster):
    parts = [
        "a",
        "_",
        "@",
        ".",
        " ",
        "-",
        "+",
        "(",
        ")",
        "1",
        "25",
        "256",
        "007",
        "🙂",
        "é",
        "\n",
    ]
    parts += ["4111 1111 1111 1111", "10.0.0.1", "+44 20 7946 0000", "jo@example.org"]
    rng = random.Random(0)
    rows = [
        (n, "".join(rng.choices(parts, k=40))) for n in range(400)
    ] + make_edge_case_rows()
    rows += [
        (7, "a@b.c_d@e.f"),
        (7, "a@b.c_d@e.f"),
        (None, "1.2.3.4@5.6.7.8 99999999999.1.1.1"),
    ]
    expected = Counter((doc_id, reference_seed_spans(text)) for doc_id, text in rows)
    assert {span[0] for _, spans in expected for span in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }
    assert collect_seed_spans(find_personal_data(documents(spark, rows))) == expected


def test_long_runs_and_many_matches_do_not_overflow_or_hang(spark):
    rows = [
        (1, "7" * 300_000),
        (2, "a" * 300_000 + " @"),
        (3, "1 " * 100_000),
        (4, "x@y" + ".z" * 50_000),
        (5, "to 10.0.0.1 " * 20_000),
    ]
    spans_by_id = dict(
        collect_seed_spans(find_personal_data(documents(spark, rows))).keys()
    )
    assert spans_by_id == {
        1: (),
        2: (),
        3: (),
        4: (("email", 0, 100_003),),
        5: reference_seed_spans(rows[4][1]),
    }


def test_bootstrap_learns_new_patterns_from_discovered_entities(spark):
    texts = [f"please ring me on +1 202 555 01{n:02d} tonight" for n in range(95)]
    local_numbers = [f"202-555-02{n:02d}" for n in range(16)]
    texts += [f"please ring me on {number} tonight" for number in local_numbers]
    texts += [
        f"our hotline is {number} always"
        for number in [*local_numbers, "020 7946 0999"]
    ]
    texts += [f"order number A{n:07d} shipped" for n in range(20)]
    texts += ["order number 10.0.0.1 shipped", "please ring me on Tuesday tonight"]
    rows = list(enumerate(texts))

    first_round = dict.fromkeys(local_numbers, "phone")
    assert (
        collect_discovered_entities(spark, rows, BootstrapConfig(rounds=1))
        == first_round
    )
    assert collect_discovered_entities(spark, rows) == first_round | {
        "020 7946 0999": "phone"
    }


def test_confidences_match_reference_bootstrap(spark):
    rng = random.Random(1)
    config = BootstrapConfig(rounds=3, support=3, confidence=0.41)
    seed_formats = {"phone": "+1 202 555 01{:02d}", "ip": "10.0.0.{}"}
    context_words = {
        "phone": ["ring", "call", "dial", "at"],
        "ip": ["ping", "host", "route", "at"],
    }
    texts, values_by_pattern, accepted = [], defaultdict(set), {}
    for kind in rng.choices(list(seed_formats), k=300):
        value = rng.choice([seed_formats[kind], kind + "-555-02{:02d}"]).format(
            rng.randrange(100)
        )
        accepted |= {} if value.startswith(kind) else {value: (1.0, kind)}
        a, b, c, d = rng.choices(context_words[kind], k=4)
        texts.append(f"{a} {b} {value} {c} {d}")
        for pattern in (f"{b} _", f"{a} {b} _", f"{b} _ {c}", f"_ {c} {d}"):
            values_by_pattern[pattern].add(value)

    for _ in range(config.rounds):
        previous = dict(accepted)
        for values in values_by_pattern.values():
            matches = [previous[value] for value in values & previous.keys()]
            confidences = {
                kind: [score for score, match_kind in matches if match_kind == kind]
                for kind in seed_formats
            }
            kind_stats = (
                (sum(scores) / (len(values) + 1), len(scores), kind)
                for kind, scores in confidences.items()
            )
            reliability, support, kind = max(kind_stats)
            if support >= config.support and reliability >= config.confidence:
                accepted |= {
                    v: max(accepted.get(v, ()), (reliability, kind)) for v in values
                }
        if len(accepted) == len(previous):
            break

    result = find_personal_data(
        documents(spark, list(enumerate(texts))), config
    ).collect()
    spans_by_value = {
        texts[doc_id][span.start : span.end]: span
        for doc_id, spans in result
        for span in spans
    }
    assert spans_by_value.keys() == accepted.keys() and len(set(accepted.values())) > 10
    for value, span in spans_by_value.items():
        assert (span.confidence, span.kind) == pytest.approx(accepted[value])


def test_duplicate_seeds_do_not_increase_pattern_support(spark):
    texts = ["write to jo@example.org today"] * 50 + ["write to room-101-b today"]
    assert collect_discovered_entities(spark, list(enumerate(texts))) == {}


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(documents(spark, [])).count() == 0
