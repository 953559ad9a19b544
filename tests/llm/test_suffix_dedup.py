import os
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from housemill.llm.suffix_arrays import SuffixArray
from housemill.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.support import (
    documents,
    collect_multiset,
    make_edge_case_rows,
    make_passage,
    reference_byte_dedup,
)

COLUMNS = ("doc_id", "n_bytes", "spans", "kept")


@settings(deadline=None)
@given(
    st.lists(
        st.text("ab\0", min_size=1, max_size=40).map(str.encode), min_size=1, max_size=6
    )
)
def test_suffix_and_lcp_arrays_match_naive_sort(strings):
    suffix_array = SuffixArray(strings)
    symbols = suffix_array.symbols.tolist()
    order = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    adjacent_pairs = zip(order, order[1:])
    lcp_lengths = [
        len(os.path.commonprefix([symbols[a:], symbols[b:]])) for a, b in adjacent_pairs
    ]
    assert suffix_array.order.tolist() == order
    assert suffix_array.common_prefixes().tolist() == [0, *lcp_lengths]


def test_edge_cases_and_length_threshold_match_brute_force(spark):
    at_threshold, below_threshold = (
        make_passage("enough", 200).encode()[:400],
        make_passage("short", 200).encode()[:399],
    )
    at_threshold, below_threshold = (
        text.decode("ascii", "replace").replace("�", "e")
        for text in (at_threshold, below_threshold)
    )
    rows = [
        *make_edge_case_rows(),
        (1, f"<{at_threshold}>"),
        (2, f"[{at_threshold}]"),
        (3, f"<{below_threshold}>"),
        (4, f"[{below_threshold}]"),
        (5, "x" * 400),
        (6, "y" * 401),
        (7, "start " + "abc" * 2000 + " end"),
        (8, f"{make_passage(8, 100)} | {make_passage(9, 30)} / {make_passage(8, 100)}"),
    ]
    result = collect_multiset(remove_repeated_bytes(documents(spark, rows)), *COLUMNS)
    assert result == Counter(reference_byte_dedup(rows, 400))
    deduplicated = {doc_id: content for doc_id, _, _, content in result}
    assert (deduplicated[1], deduplicated[3], deduplicated[5], deduplicated[6]) == (
        b"<>",
        f"<{below_threshold}>".encode(),
        b"x" * 400,
        b"",
    )


@pytest.mark.parametrize("crowd", [1, 3])
def test_repeats_are_found_across_shards(spark, like_a_cluster, crowd):
    rng = random.Random(crowd)

    def make_random_text(size):
        return "".join(rng.choices("ab\né", k=size))

    rows = [
        (
            n,
            make_random_text(rng.randrange(9))
            + "the same boilerplate"
            + make_random_text(30),
        )
        for n in range(150)
    ]
    result = remove_repeated_bytes(
        documents(spark, rows), 24, shard_bytes=300, crowd=crowd
    )
    assert collect_multiset(result, *COLUMNS) == Counter(reference_byte_dedup(rows, 24))


def test_matches_do_not_cross_document_boundaries(spark):
    rows = [
        (1, "abcd"),
        (2, "efgh"),
        (3, "abcd\nefgh"),
        (4, "abcdefgh"),
        (5, "abcd\0efgh"),
    ]
    result = remove_repeated_bytes(documents(spark, rows, partitions=1), 6)
    assert collect_multiset(result, "spans") == {((),): 5}


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(documents(spark, [])).count() == 0
