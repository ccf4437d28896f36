import math
from random import Random

import pytest

from blotter.llm.vector_search import _choose_block_size, find_top_matches
from tests.helpers import assert_same_rows
from tests.llm.samples import EMBEDDING_SCHEMA, make_dataframe


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scores = {
            vec_id: sum(
                math.floor(64 * a) * math.floor(64 * b) for a, b in zip(query, vector)
            )
            for vec_id, vector in candidates
            if vec_id != query_id
        }
        for rank, vec_id in enumerate(
            sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k], 1
        ):
            yield query_id, rank, vec_id, scores[vec_id]


@pytest.mark.parametrize(("k", "largest"), [(1, 1), (7, 2), (500, 40), (5, 2**23)])
def test_top_k_matches_brute_force_with_many_blocks_ties_and_large_scores(
    spark, k, largest
):
    rng = Random(k)
    rows = [
        (vec_id, [float(rng.randint(-largest, largest)) for _ in range(3)])
        for vec_id in range(150)
    ]
    queries = make_dataframe(spark, rows[::4], EMBEDDING_SCHEMA)
    candidates = make_dataframe(spark, rows, EMBEDDING_SCHEMA)
    assert_same_rows(
        find_top_matches(queries, candidates, k, block_size=16),
        brute_force_top_k(rows[::4], rows, k),
    )


def test_duplicate_vectors_and_components_at_integer_type_boundaries(spark):
    boundary_values = [
        sign * (2**bits + delta) / 64
        for sign in (1, -1)
        for bits in (7, 15)
        for delta in (-1, 0, 1)
    ]
    rows = list(
        enumerate(
            [[value, 1.0] for value in boundary_values]
            + [[0.5, 0.5]] * 30
            + [[], [1.0, 2.0, 3.0]]
        )
    )
    vectors = make_dataframe(spark, rows, EMBEDDING_SCHEMA)
    assert_same_rows(
        find_top_matches(vectors, vectors, 3, block_size=8),
        brute_force_top_k(rows, rows, 3),
    )


def test_block_size_grows_with_input_up_to_per_task_limit():
    assert [
        _choose_block_size(n_scores, 64, 8) for n_scores in (0, 16 * 10**8, 10**16)
    ] == [2048, 10_000, 65_536]
    assert _choose_block_size(10**16, 4096, 8) == 1024


def test_null_and_duplicate_ids_and_out_of_range_vectors(spark):
    vectors = make_dataframe(
        spark,
        [(None, [1.0]), (1, [1.0]), (1, [1.0]), (2, [0.5]), (2, [-1.0]), (3, [1e30])],
        EMBEDDING_SCHEMA,
    )
    assert_same_rows(
        find_top_matches(vectors, vectors, k=5), [(1, 1, 2, 2048), (2, 1, 1, 2048)]
    )


def test_query_with_only_a_self_match_returns_no_rows(spark):
    vectors = make_dataframe(spark, [(1, [1.0])], EMBEDDING_SCHEMA)
    assert find_top_matches(vectors, vectors, k=5).isEmpty()
