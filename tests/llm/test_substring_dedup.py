import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from housemill.llm.relative_lz import ReferenceBlock
from housemill.llm.substring_dedup import remove_copied_words
from tests.llm.support import (
    covered_positions,
    documents,
    collect_multiset,
    make_edge_case_rows,
    make_passage,
    make_words,
    sliding_windows,
    reference_word_dedup,
)

COLUMNS = ("doc_id", "n_words", "spans", "text")


def make_block(references):
    block = ReferenceBlock()
    for reference in references:
        block.add(reference)
    return block


@settings(deadline=None, max_examples=500)
@given(st.lists(st.text("abc", max_size=25), max_size=4), st.text("abcd", max_size=40))
def test_each_factor_is_the_longest_match_at_its_start(references, text):
    def is_in_references(substring):
        return any(substring in reference for reference in references)

    expected, start = [], 0
    while start < len(text):
        end = max(
            (
                end
                for end in range(start, len(text) + 1)
                if is_in_references(text[start:end])
            ),
            default=0,
        )
        expected += [(start, end)] * (end > start)
        start = max(end, start + 1)
    assert [factor[:2] for factor in make_block(references).factors(text)] == expected


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.text("ab", max_size=25), max_size=4),
    st.text("abc", max_size=40),
    st.integers(1, 6),
)
def test_matches_cover_exactly_the_windows_in_reference_block(references, text, length):
    reference_windows = {
        window
        for reference in references
        for window in sliding_windows(reference, length)
    }
    starts = [
        i
        for i, window in enumerate(sliding_windows(text, length))
        if window in reference_windows
    ]
    spans = make_block(references).matches(text, length)
    assert {
        position for span in spans for position in range(*span)
    } == covered_positions(starts, length)


def test_finds_window_spanning_two_greedy_factors():
    block = make_block(["xab", "abcd"])
    assert [factor[:2] for factor in block.factors("xabcd")] == [(0, 3), (3, 5)]
    assert list(block.matches("xabcd", 4)) == [(1, 5)]


def test_edge_cases_and_length_threshold_match_brute_force(spark):
    at_threshold = make_passage("fifty", 50)
    below_threshold = make_passage("short", 49)
    rows = [
        *make_edge_case_rows(),
        (2, "b " + "\n\t ".join(make_words("fifty", 50)) + " y"),
        (1, f"a {at_threshold} z"),
        (3, f"a {below_threshold} z"),
        (4, f"b {below_threshold} y"),
        (5, f"{make_passage(5, 60)} again {make_passage(5, 60)}"),
        (6, at_threshold.upper()),
        (7, "la " * 300),
        (8, "la " * 60),
    ]
    result = collect_multiset(remove_copied_words(documents(spark, rows)), *COLUMNS)
    assert result == Counter(reference_word_dedup(rows, 50))
    spans_by_id = {doc_id: spans for doc_id, _, spans, _ in result}
    assert [spans_by_id[n] for n in range(1, 9)] == [
        (),
        ((1, 51),),
        (),
        (),
        (),
        (),
        (),
        ((0, 60),),
    ]
    assert spans_by_id[905] == ()


@pytest.mark.parametrize("block_passages", [2, 1000])
def test_skewed_anchors_do_not_affect_results(spark, like_a_cluster, block_passages):
    rng = random.Random(0)
    rows = [
        (
            rng.randrange(100),
            f"{make_passage(n, n % 7, 3)} one and the same line {make_passage(-n, 20, 3)}",
        )
        for n in range(150)
    ]
    result = remove_copied_words(documents(spark, rows + rows[:30]), 8, block_passages)
    assert collect_multiset(result, *COLUMNS) == Counter(
        reference_word_dedup(rows + rows[:30], 8)
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_copied_words(documents(spark, [])).count() == 0
