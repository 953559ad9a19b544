"""Tests comparing vector search and clustering against brute force."""

import re

import numpy as np
import pytest

from housemill.plans import retrieval
from housemill.retrieval import blocks, cells, search
from housemill.schemas import CHAT_MESSAGES, LISTING_VECTORS
from tests.support import make_df, read_table_rows

# Small enough that a few hundred vectors form a multi-level tree and hot nodes split into buckets.
TINY_LAYOUT = cells.IndexLayout(shelf_rows=60, cell_rows=8, fan_out=8, lane_rows=40)


def table(spark, vectors):
    rows = [{"id": key, "embedding": list(vector)} for key, vector in vectors.items()]
    return make_df(spark, LISTING_VECTORS, rows).repartition(3)


def brute_force_neighbours(queries, corpus, k):
    ids = np.array(list(corpus))
    matrix = np.array(list(corpus.values()), float)
    matches_by_query = {}
    for query_id, vector in queries.items():
        distances = np.square(matrix - np.array(vector, float)).sum(axis=1)
        top_k = np.lexsort((ids, distances))[:k]
        matches_by_query[query_id] = list(zip(distances[top_k], ids[top_k]))
    return matches_by_query


def neighbours(result_df):
    return {
        row[0]: [tuple(match) for match in row.neighbours]
        for row in result_df.collect()
    }


def read_valid_vectors(folder, source):
    rows = [
        row
        for row in read_table_rows(folder, source)
        if row.get("role", "user") == "user"
    ]
    return {
        row[source.key]: row["embedding"]
        for row in rows
        if len(row["embedding"] or ()) == 64
    }


@pytest.fixture(
    scope="module", params=["spread", "ties", "far from the origin", "outliers"]
)
def vectors(request):
    """Return queries and a corpus, where a third of each are duplicates of one vector."""
    rng = np.random.default_rng(5)
    points = rng.normal(size=(900, 6))
    if request.param == "ties":
        points = points.round()
    if request.param == "far from the origin":
        points = points + 1e6
    if request.param == "outliers":
        points[5::100] *= 1e30
    points[::3] = points[0]
    id_vector_pairs = list(
        zip(rng.permutation(900).tolist(), points.astype(np.float32).tolist())
    )
    return dict(id_vector_pairs[:150]), dict(id_vector_pairs[150:])


def test_single_shard_search_is_exact(spark, vectors):
    queries, corpus = vectors
    result_df = search.nearest(table(spark, queries), "id", table(spark, corpus), 4)
    assert neighbours(result_df) == brute_force_neighbours(queries, corpus, 4)


def test_cell_search_is_exact_with_small_tiles(spark, vectors):
    queries, corpus = vectors
    result_df = search.nearest(
        table(spark, queries), "id", table(spark, corpus), 4, TINY_LAYOUT
    )
    assert neighbours(result_df) == brute_force_neighbours(queries, corpus, 4)


def test_shard_search_prunes_distant_cells():
    rng = np.random.default_rng(1)
    points = np.repeat(rng.normal(size=(20, 16)), 50, axis=0) + rng.normal(
        0, 0.1, (1000, 16)
    )
    shard = blocks.VectorShard(np.arange(1000), points, np.split(np.arange(1000), 20))
    _, ids, _ = shard.search(points[::10], *shard.floors(points[::10]), 3)
    expected = brute_force_neighbours(
        dict(enumerate(points[::10])), dict(enumerate(points)), 3
    )
    assert list(ids) == [key for matches in expected.values() for _, key in matches]
    assert shard.pairs_compared == 100 * 50


@pytest.mark.parametrize("size", [0, 1, 3])
def test_corpus_smaller_than_k_is_returned_in_full(spark, size):
    queries = {1: [0.0, 0.0]}
    corpus = {key: [key % 2 * 2 - 1.0, 0.0] for key in range(size)}
    result_df = search.nearest(table(spark, queries), "id", table(spark, corpus), 5)
    assert neighbours(result_df).get(1, []) == [(1.0, key) for key in range(size)]


def validate_and_measure_recall(rows, queries, corpus, ground_truth):
    """Assert that results have correct distances and are ranked by them, then return the recall."""
    matches_by_query = {}
    for query_id, rank, neighbour_id, distance in sorted(rows):
        matches_by_query.setdefault(query_id, []).append((distance, neighbour_id))
        assert rank == len(matches_by_query[query_id])
        assert distance == pytest.approx(
            np.square(np.subtract(queries[query_id], corpus[neighbour_id])).sum()
        )
    assert matches_by_query.keys() == queries.keys()
    assert all(
        matches == sorted(set(matches)) and len(matches) == 5
        for matches in matches_by_query.values()
    )
    return np.mean(
        [
            match[0] <= ground_truth[query_id][-1][0]
            for query_id in matches_by_query
            for match in matches_by_query[query_id]
        ]
    )


def test_approximate_search_has_high_recall_and_is_deterministic(spark, rough_dir):
    queries = read_valid_vectors(rough_dir, CHAT_MESSAGES)
    corpus = read_valid_vectors(rough_dir, LISTING_VECTORS)
    rows = retrieval.nearest_listings_approx(spark, rough_dir).collect()
    assert (
        validate_and_measure_recall(
            rows, queries, corpus, brute_force_neighbours(queries, corpus, 5)
        )
        > 0.95
    )
    assert sorted(
        retrieval.nearest_listings_approx(spark, rough_dir).collect()
    ) == sorted(rows)


def test_similar_listings_exclude_self_matches(spark, rough_dir):
    corpus = read_valid_vectors(rough_dir, LISTING_VECTORS)
    rows = retrieval.similar_listings_approx(spark, rough_dir).collect()
    assert all(row.id != row.similar_id for row in rows)
    assert (
        validate_and_measure_recall(
            rows, corpus, corpus, brute_force_neighbours(corpus, corpus, 6)
        )
        > 0.95
    )


@pytest.fixture(scope="module")
def many_vectors():
    """Return more vectors than fit in one shard, with heavily skewed cluster sizes."""
    rng = np.random.default_rng(2)
    centroids = rng.normal(size=(8, 64))[np.arange(200) % 8] + rng.normal(
        0, 0.5, (200, 64)
    )
    points = centroids[rng.zipf(1.2, 30_000) % 200] + rng.normal(0, 0.2, (30_000, 64))
    return dict(enumerate(points.astype(np.float32).tolist()))


def test_multi_shard_similarity_search_has_high_recall(spark, many_vectors):
    result_df = search.find_corpus_neighbours(table(spark, many_vectors))
    rows = (
        search.explode_neighbours(result_df, "id", "similar_id")
        .where("id % 100 = 0")
        .collect()
    )
    queries = {key: many_vectors[key] for key in range(0, 30_000, 100)}
    assert (
        validate_and_measure_recall(
            rows,
            queries,
            many_vectors,
            brute_force_neighbours(queries, many_vectors, 6),
        )
        > 0.85
    )


def test_clustering_fits_on_all_vectors_of_large_input(spark, many_vectors):
    outliers = {30_000 + i: [1000.0 + i] * 64 for i in range(2)}
    members = cells.cluster_vectors(
        table(spark, many_vectors | outliers), 16
    ).members.toPandas()
    assert members.cell.nunique() >= 12
    single_cell_inertia = 30_000 * np.var([*many_vectors.values()], axis=0).sum()
    assert members.squared_distance.sum() < 0.65 * single_cell_inertia
    assert members.cell.isin(members.cell[members.id >= 30_000]).sum() == 2


def test_clustering_is_compact_converged_and_deterministic(spark, data_dir, tmp_path):
    corpus = read_valid_vectors(data_dir, LISTING_VECTORS)
    members = retrieval.cluster_listing_vectors(
        spark, data_dir, output=str(tmp_path)
    ).toPandas()
    assert sorted(members.id) == sorted(corpus) and members.cell.nunique() >= 12
    matrix = np.array([corpus[key] for key in members.id])
    centroid_rows = spark.read.parquet(str(tmp_path / "centres")).collect()
    centroids = np.array([row.centre for row in sorted(centroid_rows)])
    for cell in set(members.cell):
        assert np.allclose(
            matrix[members.cell == cell].mean(axis=0), centroids[cell], atol=1e-12
        )
    distances = np.square(matrix[:, None] - centroids).sum(axis=2)
    assert np.allclose(
        distances[members.index, members.cell], members.squared_distance, atol=1e-12
    )
    inertia = members.squared_distance.sum()
    assert 0.995 * inertia <= distances.min(axis=1).sum()
    assert inertia <= 0.65 * matrix.var(axis=0).sum() * len(matrix)
    rerun_df = retrieval.cluster_listing_vectors(spark, data_dir).select("id", "cell")
    assert dict(rerun_df.collect()) == dict(zip(members.id, members.cell))


@pytest.mark.parametrize("size", [0, 1, 40])
def test_clustering_handles_empty_input_and_identical_vectors(spark, size):
    clustering = cells.cluster_vectors(
        table(spark, dict.fromkeys(range(size), [0.1, 0.7])), 16
    )
    members = clustering.members.select("cell", "squared_distance").collect()
    assert members == [(0, pytest.approx(0, abs=1e-20))] * size
