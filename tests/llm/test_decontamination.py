from collections import Counter

import pytest

from housemill.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.support import (
    reference_contamination,
    documents,
    collect_multiset,
    make_edge_case_rows,
    make_passage,
    make_words,
)

COLUMNS = ("doc_id", "n_words", "hits", "items")


def make_benchmark_df(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def test_edge_cases_and_short_items_match_brute_force(spark):
    question = make_words("question", 30)
    items = [
        (9, " ".join(question)),
        (10, " ".join(question[5:20])),
        (10, make_passage("odd", 12)),
        (11, "Seven words make this whole item here"),
        (12, "Zebra"),
        (13, "?!"),
        (14, None),
        (None, make_passage("one", 10)),
    ]
    rows = [
        *make_edge_case_rows(),
        (1, "Intro: " + ", ".join(question[8:18]).replace("b", "B") + "."),
        (2, " ".join(question[8:17])),
        (3, " ".join(question[:10][::-1])),
        (4, "seven_words make THIS whole item here; zebra, zebras"),
        (5, "seven words make this whole item"),
        (6, " ".join(question).replace("é", "É")),
    ]
    result = collect_multiset(
        find_contamination(documents(spark, rows), make_benchmark_df(spark, items)),
        *COLUMNS,
    )
    assert result == Counter(reference_contamination(rows, items, 10))
    matches_by_doc = {
        doc_id: (len(hits), item_ids) for doc_id, _, hits, item_ids in result
    }
    assert (matches_by_doc[1], matches_by_doc[4]) == (
        (10, ("10", "9")),
        (8, ("11", "12")),
    )
    assert matches_by_doc[2] == matches_by_doc[5] == (0, ())


@pytest.mark.parametrize("length", [3, 8])
def test_common_shingles_match_brute_force(spark, like_a_cluster, length):
    items = [(n, make_passage(n, 2 + n, 3)) for n in range(3, 14)]
    rows = [(n, make_passage(-n, n, 3)) for n in range(120)]
    result_df = find_contamination(
        documents(spark, rows), make_benchmark_df(spark, items), length
    )
    assert collect_multiset(result_df, *COLUMNS) == Counter(
        reference_contamination(rows, items, length)
    )


def test_shared_instruction_does_not_cause_join_explosion(spark):
    instruction = make_passage("instruction", 30)
    items = [(n, f"{instruction} question{n}") for n in range(3000)]
    # Joining every occurrence to every item would produce over 300 million pairs.
    rows = [
        (1, " ".join([instruction] * 5000)),
        (2, f"so {instruction} question7"),
        (3, "clean"),
    ]
    all_item_ids = tuple(sorted(str(n) for n, _ in items))
    result_df = find_contamination(
        documents(spark, rows), make_benchmark_df(spark, items)
    )
    assert collect_multiset(result_df, *COLUMNS) == {
        (1, 150_000, tuple(range(150_000)), all_item_ids): 1,
        (2, 32, tuple(range(1, 32)), all_item_ids): 1,
        (3, 1, (), ()): 1,
    }


def test_drop_contaminated_preserves_clean_rows_including_duplicates(spark):
    docs_df = documents(spark, make_edge_case_rows())
    clean_df = drop_contaminated(
        docs_df, make_benchmark_df(spark, [(1, make_passage("two", 10))])
    )
    expected_df = docs_df.filter(~docs_df.text.eqNullSafe(make_passage("two", 90)))
    assert collect_multiset(clean_df, "*") == collect_multiset(expected_df, "*")
    assert clean_df.columns == docs_df.columns


def test_handles_empty_corpus_or_benchmark(spark):
    rows = [(1, "a few words")]
    result_df = find_contamination(documents(spark, rows), make_benchmark_df(spark, []))
    assert collect_multiset(result_df, *COLUMNS) == {(1, 3, (), ()): 1}
    assert (
        find_contamination(documents(spark, []), make_benchmark_df(spark, rows)).count()
        == 0
    )
