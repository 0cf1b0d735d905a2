import numpy as np
import pytest

from closebell.llm import frames
from closebell.llm.embedding_dedup import link_similar_vectors, compute_num_passes
from closebell.session import create_local_df
from tests.llm.corpus import brute_force_components, with_colliding_columns
from tests.support import INF, NAN, collect_sorted_tuples


def make_embeddings(spark, rows):
    schema = "vec_id bigint, embedding array<double>, label int"
    return create_local_df(spark, rows, schema).repartition(3)


def rotate_to_cosine(
    vector: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Return a random vector with exactly the given cosine similarity to the input unit vector."""
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= orthogonal @ vector * vector
    return cosine * vector + np.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def random_unit_vectors(count: int, rng: np.random.Generator) -> list[np.ndarray]:
    return [vector / np.linalg.norm(vector) for vector in rng.normal(size=(count, 24))]


@pytest.mark.usefixtures("as_if_large")
def test_chains_and_groups_larger_than_window_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    rng = np.random.default_rng(0)
    vectors = random_unit_vectors(200, rng)
    vectors += [
        rotate_to_cosine(vectors[0], rng.uniform(0.986, 0.999), rng) for _ in range(120)
    ]
    for _ in range(30):
        vectors.append(rotate_to_cosine(vectors[-1], 0.99, rng))
    vectors += vectors[:10]
    labeled_vectors = [
        (vector, int(vec_id % 7 == 0)) for vec_id, vector in enumerate(vectors)
    ]
    rows = [
        (vec_id, list(vector), label)
        for vec_id, (vector, label) in enumerate(labeled_vectors)
    ]
    components_df = link_similar_vectors(
        make_embeddings(spark, rows), window=8, block_vectors=32
    )
    expected = brute_force_components(
        labeled_vectors, lambda a, b: a[1] == b[1] and a[0] @ b[0] >= 0.98
    )
    assert (
        collect_sorted_tuples(components_df, "vec_id", "component_id", "n_links")
        == expected
    )


def test_isolated_pairs_near_threshold_meet_recall_without_false_positives(spark):
    rng, rows = np.random.default_rng(1), []
    for pair_id, vector in enumerate(random_unit_vectors(3000, rng)):
        neighbor = rotate_to_cosine(vector, 0.979999 if pair_id % 2 else 0.980001, rng)
        rows += [
            (2 * pair_id, list(vector), 0),
            (2 * pair_id + 1, list(3 * neighbor), 0),
        ]
    components_df = link_similar_vectors(make_embeddings(spark, rows), recall=0.99)
    matched_pair_ids = [
        vec_id // 2
        for (vec_id,) in collect_sorted_tuples(
            components_df.where("NOT kept"), "vec_id"
        )
    ]
    assert (
        all(pair_id % 2 == 0 for pair_id in matched_pair_ids)
        and len(matched_pair_ids) >= 0.99 * 1500
    )


def test_pairs_in_dense_cluster_meet_recall(spark):
    rng = np.random.default_rng(2)
    center = np.full(64, 1 / 8)
    vectors = [rotate_to_cosine(center, 0.96, rng) for _ in range(20_000)]
    vectors = np.array(
        vectors + [rotate_to_cosine(vector, 0.981, rng) for vector in vectors[:1000]]
    )
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]
    components_df = link_similar_vectors(make_embeddings(spark, rows))
    _, roots, link_counts = np.array(
        collect_sorted_tuples(components_df, "vec_id", "component_id", "n_links")
    ).T
    expected = np.array(
        [(vectors @ vector >= 0.98).sum() - 1 for vector in vectors[:1000]]
    )
    assert (roots[:1000] == roots[-1000:]).sum() >= 999
    assert (link_counts[:1000] == expected).sum() >= 999 and (
        link_counts[:1000] <= expected
    ).all()


def test_num_passes_grows_slowly_with_vector_count():
    passes = [
        compute_num_passes(10**exponent, 0.98, 0.999, 64) for exponent in (1, 4, 9)
    ]
    assert 1 == passes[0] < passes[1] < passes[2] < 40


def test_assigns_components_to_edge_case_vectors(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, NAN], [1.0, INF]]
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [(12, [1.0, 2.0], None), (13, [1.0, 2.0], None), (14, [1.0, 2.0], 1)]
    rows += [
        (15, [1.0, 2.0, 0.0], 0),
        (None, [1.0, 2.0], 0),
        *[(16, [1.0, 2.0], 0)] * 2,
    ]
    rows += [(17, [1.0, 2.0], 0), (18, [1e300, 2e300], 0), (19, [1e-300, 2e-300], 0)]
    embeddings_df = with_colliding_columns(
        make_embeddings(spark, rows), "kept", "width", "value"
    )
    assert collect_sorted_tuples(link_similar_vectors(embeddings_df)) == [
        *((vec_id, 0, vec_id, True) for vec_id in range(16)),
        *((vec_id, 3, 16, vec_id == 16) for vec_id in range(16, 20)),
    ]
    assert link_similar_vectors(embeddings_df.limit(0)).count() == 0
