"""Tests for embedding deduplication and exact search against brute-force pairwise comparison."""

import math
from itertools import combinations

import duckdb
import numpy as np
import pytest

from tests.llm.corpus import (
    EMBEDDING_SCHEMA,
    find_connected_components,
    table,
    with_conflicting_columns,
)
from tickloom.llm import jobs, jobs_sql
from tickloom.llm.cross_polytope import CrossPolytopeHash, hadamard
from tickloom.llm.embedding_dedup import group_similar_embeddings
from tickloom.llm.mtree import MTree
from tickloom.llm.search import top_inner_products
from tickloom.llm.vectors import normalize_rows

INVALID_VECTORS = [None, [1.0, None], [math.nan, 1.0], [math.inf, 1.0]]


def make_vectors_at_cosine(rng, unit_vectors, cosine):
    noise = rng.normal(size=unit_vectors.shape)
    orthogonal = normalize_rows(
        noise - (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_fast_transform_matches_hadamard_matrix():
    expected = [
        [(-1) ** (row & column).bit_count() for column in range(16)]
        for row in range(16)
    ]
    assert hadamard(np.eye(16)).tolist() == expected


@pytest.mark.parametrize("dimensions", [3, 64, 300])
def test_lsh_collision_rate_is_high_at_threshold_and_low_for_orthogonal_pairs(
    dimensions,
):
    rng = np.random.default_rng(dimensions)
    lsh = CrossPolytopeHash()
    unit_vectors = normalize_rows(rng.normal(size=(1000, dimensions)))
    buckets = lsh.buckets(unit_vectors)

    def collision_rate(cosine):
        return (
            (
                buckets[:, :, None]
                == lsh.buckets(make_vectors_at_cosine(rng, unit_vectors, cosine))[
                    :, None
                ]
            )
            .any(axis=(1, 2))
            .mean()
        )

    assert collision_rate(0.93) >= 0.995
    assert collision_rate(0) <= 0.005


@pytest.mark.parametrize("tile_size", [8, 768])
def test_edge_counts_and_groups_match_brute_force(spark, tile_size):
    rng = np.random.default_rng(1)
    base = normalize_rows(rng.normal(size=(60, 32)))
    chain = [base[:1]]
    for _ in range(10):
        chain.append(make_vectors_at_cosine(rng, chain[-1], 0.95))
    cluster = make_vectors_at_cosine(rng, np.repeat(base[1:2], 50, axis=0), 0.965)
    parts = [
        base,
        3 * make_vectors_at_cosine(rng, base[:30], 0.931),
        make_vectors_at_cosine(rng, base[30:], 0.929),
    ]
    parts += [cluster, base[[1] * 70], *chain]
    vectors = rng.permutation(np.vstack(parts)).astype(np.float32)
    labels = rng.choice([0, 1], len(vectors), p=[0.85, 0.15]).tolist()
    unit_vectors = normalize_rows(vectors.astype(float))
    ids = range(len(vectors))
    edges = [
        (a, b)
        for a, b in combinations(ids, 2)
        if labels[a] == labels[b] and unit_vectors[a] @ unit_vectors[b] >= 0.93
    ]
    components = find_connected_components(ids, edges)

    embeddings = table(spark, zip(ids, vectors.tolist(), labels), EMBEDDING_SCHEMA)
    actual = group_similar_embeddings(
        embeddings, within="label", tile_size=tile_size
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (i, sum(i in edge for edge in edges), components[i], components[i] == i)
        for i in ids
    ]


def test_invalid_or_incomparable_vectors_form_singleton_groups(spark):
    singletons = [(vector, 0) for vector in [*INVALID_VECTORS, [], [0.0, 0.0]] * 2] + [
        ([1.0, 2.0], None)
    ] * 2
    singletons.append(([1.0, 2.0, 0.0], 0))
    rows = [(i, *fields) for i, fields in enumerate(singletons)]
    rows += [
        (50, [1e30, 2e30], 0),
        (50, [1e30, 2e30], 0),
        (51, [1e-30, 2e-30], 0),
        (None, [1.0, 2.0], 0),
    ]
    embeddings = with_conflicting_columns(
        table(spark, rows, EMBEDDING_SCHEMA), "node", "digest", "scope", "kept"
    )
    actual = sorted(
        map(tuple, group_similar_embeddings(embeddings, within="label").collect())
    )
    assert actual == [
        *((i, 0, i, True) for i in range(len(singletons))),
        (50, 1, 50, True),
        (51, 1, 50, False),
    ]


def test_empty_input_returns_no_groups_or_search_results(spark):
    empty_df = table(spark, [], EMBEDDING_SCHEMA)
    assert group_similar_embeddings(empty_df).collect() == []
    assert (
        top_inner_products(
            table(spark, [(1, [1.0], 0)], EMBEDDING_SCHEMA), empty_df
        ).collect()
        == []
    )
    assert top_inner_products(empty_df, empty_df).collect() == []


def test_mtree_finds_nearest_neighbors_and_prunes_most_points():
    rng = np.random.default_rng(2)
    points = np.repeat(rng.normal(size=(40, 16)), 100, axis=0) + rng.normal(
        0, 0.05, (4000, 16)
    )
    queries = points[::80] + 0.01
    neighbors = MTree(points, page_size=8).nearest(queries, 5)
    for query_index, query in enumerate(queries):
        expected = np.argsort(np.linalg.norm(points - query, axis=1))[:5]
        assert set(expected) <= set(neighbors.points[neighbors.queries == query_index])
    assert neighbors.distances_computed < 0.15 * len(queries) * len(points)


def test_search_job_matches_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(jobs_sql.TOP_INNER_PRODUCTS).fetchall()
    assert sorted(
        map(tuple, jobs.nearest_embeddings(spark, sample_dir).collect())
    ) == sorted(expected)


@pytest.mark.parametrize(("size", "block_size"), [(150, 40), (150, 1000), (0, 2)])
def test_search_is_exact_with_ties_mixed_dimensions_and_edge_case_rows(
    spark, size, block_size
):
    rng = np.random.default_rng(3)
    vectors = [
        *(rng.integers(-3, 4, (size, 3)) / 3).astype(np.float32).tolist(),
        [],
        [-0.001],
        [2.0**40, 1.0],
    ]
    rows = [
        *enumerate(vectors),
        (0, vectors[0]),
        (None, [9.0]),
        *enumerate(INVALID_VECTORS, 500),
    ]
    embeddings = with_conflicting_columns(
        table(spark, rows, "vec_id long, embedding array<float>"), "id", "score", "rank"
    )

    quantized = [[math.floor(256 * x) for x in vector] for vector in vectors]
    expected = []
    for i, query in enumerate(quantized):
        scores = sorted(
            (-sum(a * b for a, b in zip(query, row)), j)
            for j, row in enumerate(quantized)
            if j != i
        )
        expected += [
            (i, rank, j, -score) for rank, (score, j) in enumerate(scores[:5], 1)
        ]
    actual = top_inner_products(
        embeddings, embeddings, block_size=block_size, page_size=4
    )
    assert sorted(map(tuple, actual.collect())) == expected
