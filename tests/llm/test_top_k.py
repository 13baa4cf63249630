import random

import pytest

from hoopworth.llm import jobs, plain_sql
from hoopworth.llm.top_k import top_inner_products
from tests.llm.corpus import run_duckdb_query, write_corpus
from tests.support.tables import assert_same_rows


def brute_force_top_k(queries, vectors, k):
    for query_id, query in {(query_id, tuple(query)) for query_id, query in queries}:
        scores = [
            (sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        scores = [
            (-max(min(score, 2**63 - 1), -(2**63)), vec_id) for score, vec_id in scores
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -negated_score


def assert_matches_brute_force(spark, queries, vectors, k, **options):
    input_dfs = (
        spark.createDataFrame(rows, "vec_id long, vector array<long>")
        for rows in (queries, vectors)
    )
    assert sorted(top_inner_products(*input_dfs, k, **options).collect()) == sorted(
        brute_force_top_k(queries, vectors, k)
    )


@pytest.mark.parametrize(("n_lists", "block_rows"), [(2, 4096), (3, 25), (8, 60)])
def test_ties_duplicates_and_mixed_dimensions_match_brute_force(
    spark, n_lists, block_rows
):
    rng = random.Random(n_lists)
    vectors = [
        (vec_id, [rng.randint(-3, 3) for _ in range(6)]) for vec_id in range(200)
    ]
    vectors += [(vec_id, [3] * 6) for vec_id in range(200, 300)]
    vectors += [(-1, [3] * 6)] * 3 + [
        (300, []),
        (301, [9]),
        (302, [0] * 6),
        (303, [1] * 9),
        (5, [2, -2] * 3),
    ]
    assert_matches_brute_force(
        spark,
        vectors[::9] + vectors[-8:],
        vectors,
        7,
        n_lists=n_lists,
        block_rows=block_rows,
    )


def test_handles_negative_scores_and_fewer_than_k_candidates(spark):
    vectors = [(1, [5, 5]), (2, [-1, -2]), (3, [-4, 1]), (4, [-9, -9])]
    assert_matches_brute_force(spark, vectors, vectors, 2)
    assert_matches_brute_force(spark, vectors, vectors, 20)


def test_scores_beyond_double_precision_are_exact(spark):
    large_values = [2**30 + 1, 2**30 + 3, -(2**30), 2**62, -(2**62), 7]
    vectors = [(vec_id, [value, vec_id]) for vec_id, value in enumerate(large_values)]
    assert_matches_brute_force(spark, vectors, vectors, 4, block_rows=2)


def test_job_matches_reference_sql(spark, sample_dir, tmp_path):
    edge_case_rows = [
        (0, [-0.001, 0.5]),
        (20, None),
        (40, [None, 1]),
        (60, [float("nan"), 1]),
        (1, [float("-inf"), 1]),
    ]
    edge_case_rows += [(-20, [0.26, -0.7]), (None, [1, 1]), (2, [0.3, 0.3])]
    for data_dir in (sample_dir, write_corpus(tmp_path, embeddings=edge_case_rows)):
        assert_same_rows(
            jobs.exact_top_k(spark, data_dir),
            run_duckdb_query(plain_sql.TOP_INNER_PRODUCTS_SQL, data_dir),
        )
