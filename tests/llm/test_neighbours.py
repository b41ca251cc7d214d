"""Test nearest neighbour search against a brute-force search."""

import math

import numpy as np
import pyarrow as pa
import pytest

from aftertaste.llm.neighbours import CollisionCountingLsh, build_index
from tests.llm.support import make_df
from tests.support import assert_rows_equal

EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())}
)


@pytest.mark.parametrize("group_rows", [8192, 100])
def test_recall_on_random_vectors(spark, group_rows):
    vectors = (
        np.random.default_rng(6).standard_normal((1500, 64))
        * np.arange(1, 1501)[:, None]
    )
    embeddings = make_df(spark, EMBEDDINGS_SCHEMA, enumerate(vectors.tolist()))
    index = build_index(embeddings, CollisionCountingLsh(group_rows=group_rows))
    actual = index.search(embeddings.filter("vec_id % 10 = 0"), 5).collect()

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T - 3 * np.eye(len(unit_vectors))
    assert len(actual) == 150 * 5
    assert all(
        row.score == pytest.approx(similarities[row.query_id, row.vec_id])
        for row in actual
    )
    assert (
        np.mean(
            [
                row.vec_id in np.argsort(-similarities[row.query_id])[:5]
                for row in actual
            ]
        )
        >= 0.95
    )


def test_handles_ties_edge_case_vectors_and_few_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [(vec_id, [1.0, 2.0, 3.0]) for vec_id in range(100, 140)]
    rows += [(vec_id, vector) for vec_id, vector in enumerate(invalid_vectors, 10)]
    rows += [
        (1, [3e300, 4e300]),
        (2, [-3e-300, -4e-300]),
        (3, [4.0, 3.0]),
        (3, [4.0, 3.0]),
    ]
    rows += [(4, [7.0]), (None, [1.0, 1.0])]
    embeddings = make_df(spark, EMBEDDINGS_SCHEMA, rows).selectExpr(
        "*", "1 AS dimensions", "2 AS score"
    )
    index = build_index(embeddings, CollisionCountingLsh(group_rows=8))
    assert_rows_equal(
        index.search(
            embeddings.filter("vec_id IN (1, 4, 101) OR vec_id BETWEEN 10 AND 20"), 3
        ),
        [
            (1, 1, 3, 0.96),
            (1, 2, 2, -1.0),
            (101, 1, 100, 1.0),
            (101, 2, 102, 1.0),
            (101, 3, 103, 1.0),
        ],
    )
