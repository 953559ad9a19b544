import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from housemill.llm import exact_dedup
from housemill.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.support import documents, collect_multiset, make_edge_case_rows


def reference_duplicate_groups(rows, select_id, normalise):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[normalise((text or "").encode())].append(doc_id)
    for text, ids in groups.items():
        keep_id = select_id(set(ids) - {None}, default=None)
        for i, doc_id in enumerate(ids):
            yield doc_id, keep_id, len(ids), i == ids.index(keep_id), hashlib.sha256(
                text
            ).digest()


@pytest.mark.parametrize(("largest", "fan"), [(False, 2), (True, 3), (True, 32)])
def test_duplicate_groups_match_reference_at_any_tree_depth(
    spark, like_a_cluster, largest, fan
):
    rows = [(n - 300, "hot" if n % 3 == 0 else f"Text {n % 211}") for n in range(900)]
    rows += [
        *make_edge_case_rows(),
        (2**63 - 1, "HOT"),
        (-(2**63), "hot"),
        (1000, "É"),
        (1001, "é"),
    ]
    result_df = find_exact_duplicates(
        documents(spark, rows, 5), largest, largest, fan
    ).drop("row_key")
    select_id, normalise = (max, bytes.lower) if largest else (min, bytes)
    assert collect_multiset(result_df, "*") == Counter(
        reference_duplicate_groups(rows, select_id, normalise)
    )


def test_equal_digests_are_merged_only_when_verified():
    entries = np.ones(3, exact_dedup._ENTRY_DTYPE)
    entries["identity"] = [
        b"d" * 32 + check_byte * 16 for check_byte in (b"x", b"y", b"x")
    ]
    entries["identifier"] = entries["doc_id"] = [7, 8, 5]
    assert exact_dedup._merge_runs(entries)[["doc_id", "copies"]].tolist() == [
        (5, 2),
        (8, 1),
    ]


def test_keeps_one_complete_row_per_distinct_text(spark):
    docs_df = documents(spark, make_edge_case_rows())
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_multiset(deduped_df, "doc_id") == Counter(
        (n,) for n in (901, 903, 904, 905, 906, 906, None, -5)
    )
    assert not collect_multiset(deduped_df, "*") - collect_multiset(docs_df, "*")


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).count() == 0
