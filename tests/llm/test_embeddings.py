import logging
import math

import numpy as np

from lobbyledger.llm import queries
from lobbyledger.llm.components import merge_labels
from lobbyledger.llm.embeddings import link_near_duplicates
from lobbyledger.llm.nn_descent import NNDescent
from tests.llm.corpora import sort_rows, save_tables

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"


def table(spark, vectors, labels):
    rows = zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    return spark.createDataFrame(rows, EMBEDDINGS_SCHEMA).selectExpr(
        "*", "0 AS node", "1 AS vector"
    )


def nodes(spark, vectors, labels):
    columns = "vec_id AS node", "label AS space", "embedding AS vector"
    return table(spark, vectors, labels).selectExpr(*columns)


def brute_force(vectors, labels):
    normed = vectors.astype(np.float32).astype(np.float64)
    normed /= np.linalg.norm(normed, axis=1, keepdims=True)
    adjacency = (
        (normed @ normed.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(normed), dtype=bool)
    )
    ids = np.arange(len(normed))
    component_ids = np.arange(len(normed))
    merge_labels(component_ids, *np.nonzero(adjacency))
    columns = ids, adjacency.sum(axis=1), component_ids, ids == component_ids
    return list(zip(*[column.tolist() for column in columns]))


def test_pairs_duplicates_and_dense_clusters_match_brute_force(spark):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(700, 48))
    cluster_sizes = [300, 40, 25, 12, 9, *[2] * 100, *[1] * 595]
    vectors = np.repeat(centroids, cluster_sizes, axis=0)
    vectors += rng.normal(size=vectors.shape) * rng.uniform(
        0.03, 0.13, (len(vectors), 1)
    )
    labels = np.repeat(np.arange(700) % 2, cluster_sizes)
    duplicate_indices = np.array([0] * 200 + [400, 401, 1000])
    vectors = np.vstack([vectors, vectors[duplicate_indices], vectors[-5:]])
    labels = np.hstack([labels, labels[duplicate_indices], labels[-5:] + 2])
    order = rng.permutation(len(vectors))
    result = link_near_duplicates(
        table(spark, vectors[order], labels[order]), tile_rows=64
    )
    assert sorted(result.rows.collect()) == brute_force(vectors[order], labels[order])
    assert result.recall == 1


def test_single_linkage_connects_dense_clusters_and_outliers(spark):
    rng = np.random.default_rng(3)
    # Along an arc: an outlier, a border point, its cluster, two linked border points, another cluster.
    angles = np.repeat([-0.34, -0.16, 0, 0.16, 0.34, 0.5], [1, 1, 300, 1, 1, 300])
    angles = np.tile(np.append(angles, [0.73] * 50), 3)
    vectors = rng.normal(size=(len(angles), 48)) * 0.002
    vectors[:, :2] += np.column_stack([np.cos(angles), np.sin(angles)])
    labels = np.repeat(np.arange(3), len(angles) // 3)
    expected = brute_force(vectors, labels)
    assert sum(is_representative for *_, is_representative in expected) == 6
    result = link_near_duplicates(table(spark, vectors, labels), tile_rows=64)
    assert sorted(result.rows.collect()) == expected


def test_equidistant_vectors_do_not_evict_links(spark):
    vectors = np.kron(np.eye(60), [[1, 0], [1, 0.1]])
    seeds_df = NNDescent(trees=1).seeds(
        nodes(spark, vectors, np.zeros(120, int)), seed=0
    )
    links = seeds_df.where(NNDescent().is_link).select("node", "neighbour").collect()
    assert sorted(links) == [(node, node ^ 1) for node in range(120)]


def test_nn_descent_finds_links_missed_by_seeding(spark):
    vectors = np.random.default_rng(2).normal(size=(1500, 4))
    labels = np.zeros(1500, int)
    expected = np.array([n_links for _, n_links, *_ in brute_force(vectors, labels)])

    def measure_recall(max_rounds):
        descent = NNDescent(
            trees=2, leaf_size=8, max_rounds=max_rounds, min_progress=0.01
        )
        result = link_near_duplicates(
            table(spark, vectors, labels), descent, min_recall=0
        )
        n_links = np.array([row.n_links for row in sorted(result.rows.collect())])
        assert (n_links <= expected).all()
        assert math.isclose(
            result.recall, np.mean(n_links[expected > 0] / expected[expected > 0])
        )
        return result.recall

    assert measure_recall(max_rounds=0) < 0.8
    assert measure_recall(max_rounds=6) > 0.98


def make_vectors_with_dense_cluster(n_scattered, n_clustered):
    """Return vectors (scattered, then clustered), labels and the scattered vectors' true link counts."""
    rng = np.random.default_rng(2)
    scattered = rng.normal(size=(n_scattered, 4))
    cluster = rng.normal(1, 0.001, (n_clustered, 4))
    labels = np.repeat([0, 1], [n_scattered, n_clustered])
    link_counts = np.array(
        [n_links for _, n_links, *_ in brute_force(scattered, labels[:n_scattered])]
    )
    return np.vstack([scattered, cluster]), labels, link_counts


def test_dense_cluster_does_not_inflate_audited_recall(spark):
    vectors, labels, expected = make_vectors_with_dense_cluster(300, 6000)
    descent = NNDescent(
        neighbours=4, max_neighbours=6, trees=1, leaf_size=8, max_rounds=0
    )
    result = link_near_duplicates(table(spark, vectors, labels), descent, min_recall=0)
    n_links = np.array([row.n_links for row in sorted(result.rows.collect())[:300]])
    assert result.recall < 0.98
    assert math.isclose(
        result.recall, np.mean(n_links[expected > 0] / expected[expected > 0])
    )


def test_dense_cluster_does_not_stop_nn_descent_early(spark):
    vectors, labels, expected = make_vectors_with_dense_cluster(1500, 20_000)
    descent = NNDescent(
        max_neighbours=12, trees=2, leaf_size=8, max_rounds=6, min_progress=0.01
    )
    graph_df = descent.search(nodes(spark, vectors, labels), seed=0)
    assert (
        graph_df.where(descent.is_link).where("node < 1500").count()
        > 0.98 * expected.sum()
    )


def test_audits_rare_links_and_falls_back_to_exact_search_on_low_recall(spark, caplog):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(1500, 48))
    labels = np.zeros(1500, int)
    vectors[:6] = vectors[6:12] + rng.normal(size=(6, 48)) * 0.15
    df = table(spark, vectors, labels)
    low_recall_descent = NNDescent(trees=1, leaf_size=2, max_rounds=0)
    unmeasured = link_near_duplicates(
        df, low_recall_descent, audit_rows=5, max_audit_turns=2
    )
    assert unmeasured[1:] == (None, 0, False)
    with caplog.at_level(logging.WARNING):
        result = link_near_duplicates(
            df, low_recall_descent, audit_rows=600, max_searches=1
        )
    assert (
        result.recall < 0.98
        and result[2:] == (12, True)
        and "Audited recall" in caplog.text
    )
    assert sorted(result.rows.collect()) == brute_force(vectors, labels)


def test_handles_edge_case_vectors(spark, tmp_path):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0, 0.0], 1)]
    expected = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows]
    rows += [(31, [1.0, 2.0], 1)] * 2 + [
        (30, [1e30, 2e30], 1),
        (None, [1e-30, 2e-30], 1),
    ]
    expected += [(31, 3, 30, False)] * 2 + [(30, 3, 30, True), (None, 3, 30, False)]
    input_dir = save_tables(
        tmp_path, embeddings=spark.createDataFrame(rows, EMBEDDINGS_SCHEMA)
    )
    result_df = queries.embedding_groups(spark, input_dir).drop(
        "audited_recall", "audited_links"
    )
    assert sort_rows(result_df.collect()) == sort_rows(expected)
