from math import inf, nan, sqrt

import numpy as np
import pytest
from pyspark.sql.functions import array, randn

from fleetpulse.llm.embedding_dedup import find_similar_vectors
from fleetpulse.llm.hyperplanes import MAX_TABLES, SignHash
from tests.llm.support import find_connected_components, create_df
from tests.support import collect_sorted_rows

VECTORS_DDL = "vec_id long, embedding array<double>"


def rotate_vectors(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Return random unit vectors with exactly the given cosine similarity to the input unit vectors."""
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal -= vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    return cosine * vectors + sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal, axis=1, keepdims=True
    )


def test_links_and_components_match_brute_force(spark):
    rng = np.random.default_rng(0)
    base = rng.standard_normal((600, 48))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    chain = [base[400:410]]
    for _ in range(5):
        chain.append(rotate_vectors(chain[-1], 0.96, rng))
    near_threshold = [
        rotate_vectors(base[:200], 0.9500001, rng),
        rotate_vectors(base[200:400], 0.9499999, rng),
    ]
    dense_cluster = [
        rotate_vectors(base[[500] * size], cosine, rng)
        for size, cosine in ((500, 0.998), (150, 0.972), (40, 0.9501))
    ]
    vectors = np.vstack(
        [
            base,
            *chain[1:],
            *near_threshold,
            *dense_cluster,
            base[[501] * 300],
            7 * base[[501, 3]],
        ]
    )
    ids = rng.permutation(len(vectors)).tolist()

    result = find_similar_vectors(
        create_df(spark, VECTORS_DDL, zip(ids, vectors.tolist())), part_size=64
    )

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    is_similar = unit_vectors @ unit_vectors.T >= 0.95
    min_ids = [
        min(ids[i] for i in component)
        for component in find_connected_components(len(ids), zip(*is_similar.nonzero()))
    ]
    assert collect_sorted_rows(result) == sorted(
        zip(ids, is_similar.sum(axis=1) - 1, min_ids, np.equal(ids, min_ids))
    )


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, nan], [inf, 1.0]] * 2
    rows = [
        (1, [1.0]),
        (2, [1.0, 0.0]),
        (3, [1e300, 1e299]),
        (4, [1e-300, 0.0]),
        (None, [2.0, 0.0]),
        (None, None),
    ]
    rows += [
        (5, [-1.0, 0.0]),
        (5, [-1.0, 0.0]),
        (6, [1.0, 0.0, 0.0]),
        *enumerate(invalid_vectors, 10),
    ]

    result = collect_sorted_rows(
        find_similar_vectors(create_df(spark, VECTORS_DDL, rows))
    )

    assert result[:2] == [(None, 0, None, True), (None, 3, 2, False)]
    assert result[2:6] == [
        (1, 0, 1, True),
        (2, 3, 2, True),
        (3, 3, 2, False),
        (4, 3, 2, False),
    ]
    assert result[6:] == [(5, 1, 5, True)] * 2 + [
        (vec_id, 0, vec_id, True) for vec_id in (6, *range(10, 22))
    ]


def test_oversized_vectors_do_not_force_padding_of_other_vectors(spark):
    """Padding every row to the longest vector would require gigabytes of memory."""
    regular_vectors = spark.range(9000).select(
        "id", array(*(randn(seed) for seed in range(32)))
    )
    oversized_vectors = spark.range(-2, 0).selectExpr(
        "id", "array_repeat(double(id), 100000)"
    )
    result = find_similar_vectors(
        regular_vectors.union(oversized_vectors).toDF("vec_id", "embedding")
    )
    assert collect_sorted_rows(result.filter("n_links > 0")) == [
        (-2, 1, -2, True),
        (-1, 1, -2, False),
    ]


@pytest.mark.parametrize("vectors", [0, 10**5, 10**10])
@pytest.mark.parametrize("threshold", [0.6, 0.95, 0.999])
def test_lsh_tables_meet_false_negative_bound_at_any_scale(vectors, threshold):
    lsh = SignHash.sized_for(vectors, threshold, miss=1e-4, seed=0)
    collision_probability = (1 - np.arccos(threshold) / np.pi) ** lsh.key_bits
    assert (1 - collision_probability) ** lsh.tables < 1e-4
    assert lsh.tables <= MAX_TABLES
