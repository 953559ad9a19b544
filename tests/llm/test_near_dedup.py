import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from housemill.llm import near_dedup, probminhash
from housemill.llm.components import connected_components
from housemill.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from housemill.llm.queries import near_copies
from tests.llm.support import (
    documents,
    collect_multiset,
    make_edge_case_rows,
    make_passage,
    make_words,
    stored,
    sliding_windows,
)


def reference_shingle_weights(text):
    words = tuple((text or "").encode().lower().split())
    counts = Counter(sliding_windows(words, 5) or [words])
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def reference_probability_jaccard(x, y):
    pairs = Counter(
        (x.get(shingle, 0), y.get(shingle, 0)) for shingle in x.keys() | y.keys()
    )
    return sum(
        count / sum(n * max(c / a, d / b) for (c, d), n in pairs.items())
        for (a, b), count in pairs.items()
        if a and b
    )


def reference_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def brute_force_clusters(rows):
    weights = {doc_id: reference_shingle_weights(text) for doc_id, text in rows}
    inverted_index = defaultdict(list)
    for doc_id, shingles in weights.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    posting_lists = set(map(tuple, inverted_index.values()))
    candidate_pairs = {pair for ids in posting_lists for pair in combinations(ids, 2)}
    edges = [
        (a, b)
        for a, b in candidate_pairs
        if reference_probability_jaccard(weights[a], weights[b]) > 0.8 - 1e-12
    ]
    roots = reference_connected_components(weights, edges)
    sizes = Counter(roots.values())
    return Counter(
        (doc_id, root, sizes[root], doc_id == root) for doc_id, root in roots.items()
    )


@settings(deadline=None)
@given(*[st.lists(st.sampled_from(["a", "A", "b"]), max_size=40).map(" ".join)] * 2)
def test_probability_jaccard_matches_reference(left, right):
    weighted_sets = probminhash.weighted_shingles([left.encode(), right.encode()], 5)
    expected = reference_probability_jaccard(
        reference_shingle_weights(left), reference_shingle_weights(right)
    )
    assert probminhash.probability_jaccard(*weighted_sets) == pytest.approx(expected)


@pytest.mark.parametrize("size", [3, 40, 3000])
def test_signature_collision_rate_matches_similarity(size):
    rng = np.random.default_rng(size)
    shingles = np.unique(rng.integers(1 << 63, size=size).astype(np.uint64))
    subsets = (shingles, shingles[size // 4 :])
    weighted_sets = [
        (subset, rng.dirichlet(np.ones(len(subset)))) for subset in subsets
    ]
    left, right = probminhash.minhash_signatures(weighted_sets, 8192)
    assert (left == right).mean() == pytest.approx(
        probminhash.probability_jaccard(*weighted_sets), abs=0.02
    )
    assert (probminhash.minhash_signatures(weighted_sets[1:], 8192)[0] == right).all()


def test_connected_components_of_chains_and_stars_across_partitions(
    spark, like_a_cluster
):
    nodes = [number.to_bytes(16, "little") for number in range(400)]
    random.Random(0).shuffle(nodes)
    edges = [
        *zip(nodes[:60], nodes[1:60]),
        *((nodes[60], node) for node in nodes[61:300]),
    ]
    edges += zip(nodes[300::2], nodes[301::2])
    expected = reference_connected_components(nodes, edges)
    result = connected_components(
        spark.createDataFrame(edges, "one binary, other binary")
    )
    assert collect_multiset(result, "*") == Counter(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_finds_all_matches_in_large_buckets_and_at_threshold(spark):
    rng = random.Random(1)
    template = make_passage("template", 100)
    edited_words = make_words("drift", 200)
    rows = [f"{template} {make_passage(n, rng.randrange(8, 30))}" for n in range(250)]
    for step in range(12):
        edited_words[15 * step : 15 * step + 8] = make_words(-step - 1, 8)
        rows.append(" ".join(edited_words))
    rows += [
        make_passage("on", 104),
        make_passage("on", 84),
        make_passage("off", 104),
        make_passage("off", 83),
    ]
    phrases = [make_passage(f"refrain {n}", 12) for n in range(7)]
    rows += [
        " ".join(phrase for phrase in phrases for _ in range(rng.randrange(4)))
        for _ in range(90)
    ]
    rows = list(enumerate(rows))
    result = collect_multiset(
        find_near_duplicates(documents(spark, rows)).drop("row_key"), "*"
    )
    assert result == brute_force_clusters(rows)
    sizes = {doc_id: size for doc_id, _, size, _ in result}
    assert [sizes[doc_id] for doc_id in (250, 262, 264)] == [12, 2, 1]
    assert 1 == min(sizes[n] for n in range(250)) and max(sizes.values()) > 50


def test_links_similar_documents_when_bucket_pivot_is_shorter(spark):
    template = make_words("template", 104)
    # Only the first two meet the threshold. In buckets this large, the central pivots miss them.
    texts = [template + make_words(n, 12 if n < 2 else 14) for n in range(60)]
    texts += [template[:70], template[34:]]
    rows = list(enumerate(map(" ".join, texts)))
    result = collect_multiset(
        find_near_duplicates(documents(spark, rows)).drop("row_key"), "*"
    )
    assert result == brute_force_clusters(rows)
    assert (1, 0, 2, False) in result


def test_near_misses_are_not_compared_with_every_cluster_member(spark, monkeypatch):
    def make_edited_row(doc_id, num_edits):
        words = make_words("original", 200)
        for position in random.Random(doc_id).sample(range(5, 195, 5), num_edits):
            words[position] = f"new{doc_id}"
        return doc_id, " ".join(words)

    rows = [
        make_edited_row(0, 0),
        *(make_edited_row(n, 3 if n < 400 else 5) for n in range(1, 500)),
    ]
    original_links = near_dedup._links
    pair_counts = []

    def spy_links(pairs, *args):
        pair_counts.append(pairs.distinct().count())
        return original_links(pairs, *args)

    monkeypatch.setattr(near_dedup, "_links", spy_links)
    assert collect_multiset(
        find_near_duplicates(documents(spark, rows)), "class_size"
    ) == {(400,): 400, (1,): 100}
    assert sum(pair_counts) < 15 * len(rows)


def test_templated_page_pairs_are_verified_once_and_shuffled_in_tiles(
    spark, monkeypatch
):
    rng = random.Random(2)
    slots = [
        (make_passage(f"fixed {n}", 9), make_words(f"choice {n}", 2)) for n in range(30)
    ]
    texts = (" ".join(f"{a} {rng.choice(b)}" for a, b in slots) for _ in range(150))
    rows = list(enumerate(texts))
    original_links = near_dedup._links
    original_stage = near_dedup.stage
    pairs = []
    staged_counts = []

    def spy_links(candidates, *args):
        pairs.extend(
            map(frozenset, candidates.selectExpr("hex(node)", "hex(pivot)").collect())
        )
        return original_links(candidates, *args)

    def spy_stage(df):
        staged = original_stage(df)
        staged_counts.append(staged.count() if "number" in staged.columns else 0)
        return staged

    monkeypatch.setattr(near_dedup, "_links", spy_links)
    monkeypatch.setattr(near_dedup, "stage", spy_stage)
    result = collect_multiset(
        find_near_duplicates(documents(spark, rows)).drop("row_key"), "*"
    )
    assert result == brute_force_clusters(rows)
    assert len(pairs) == len(set(pairs)) < math.comb(len(rows), 2) / 2
    assert 0 < sum(staged_counts) < len(pairs) / 3


def test_query_matches_brute_force_clusters(spark, data_dir):
    expected = brute_force_clusters(stored(data_dir, "documents", "doc_id", "text"))
    assert collect_multiset(near_copies(spark, data_dir), "*") == expected


def test_keeps_one_full_row_per_cluster_with_edge_cases(spark):
    long_near_duplicate = make_passage("long", 59_000) + " with another end"
    short_rows = [(951, "Too short"), (952, "too  short")]
    docs = documents(
        spark, [*make_edge_case_rows(), (950, long_near_duplicate), *short_rows]
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_multiset(deduplicated, "doc_id") == Counter(
        (n,) for n in (901, 904, 905, 906, 906, None, -5, 951)
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0
