import math
import random

import pytest
from pyspark.sql import functions as F

from fleetmart.llm.top_k import quantize, top_k
from tests.compare import assert_rows_equal


def create_vectors_df(spark, rows):
    df = spark.createDataFrame(list(rows), "vec_id long, vector array<long>")
    return df.withColumns({"block": F.lit("x"), "floor": F.lit("y")})


def compute_reference_top_k(queries, candidates, k):
    for query_id, query in queries:
        scored = [
            (-sum(x * y for x, y in zip(query, vector, strict=False)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        for rank, (negated_score, vec_id) in enumerate(sorted(scored)[:k], 1):
            yield query_id, rank, vec_id, -negated_score


@pytest.mark.usefixtures("scalable_plans")
@pytest.mark.parametrize(
    "size", [1, 300, 200_000_000], ids=["ties", "two_passes", "huge_scores"]
)
def test_top_k_matches_full_sort(spark, size):
    rng = random.Random(size)
    rows = [(n, [rng.randint(-size, size) for _ in range(4)]) for n in range(-20, 100)]
    rows += [(n, rows[0][1]) for n in range(100, 160)] + [(161, []), (168, [size])]
    queries = [row for row in rows if row[0] % 7 == 0]
    result_df = top_k(
        create_vectors_df(spark, queries),
        create_vectors_df(spark, rows),
        k=5,
        block_numbers=90,
    )
    assert_rows_equal(result_df, compute_reference_top_k(queries, rows, 5))


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], []),
        ([(1, [1])], []),
        ([(1, [0]), (2, [0])], [(1, 1, 2, 0), (2, 1, 1, 0)]),
        ([(1, [2]), (1, [2]), (2, [-9]), (2, [-3])], [(1, 1, 2, -6), (2, 1, 1, -6)]),
    ],
    ids=["empty", "alone", "zeros", "repeated_ids"],
)
def test_fewer_candidates_than_k(spark, rows, expected):
    assert_rows_equal(
        top_k(create_vectors_df(spark, rows), create_vectors_df(spark, rows)), expected
    )


def test_rejects_vectors_whose_scores_could_overflow(spark):
    large_norm_df = create_vectors_df(spark, [(1, [2**40]), (2, [2**40])])
    with pytest.raises(ValueError, match="too long"):
        top_k(large_norm_df, large_norm_df)


def test_quantize_drops_rows_with_null_or_non_finite_values(spark):
    rows = [
        (1, [0.5, -0.001]),
        (2, None),
        (3, [None, 1.0]),
        (4, [math.nan]),
        (5, [-math.inf]),
    ]
    rows += [(None, [1.0]), (6, [])]
    embeddings_df = spark.createDataFrame(rows, "vec_id int, embedding array<float>")
    assert_rows_equal(quantize(embeddings_df), [(1, [128, -1]), (6, [])])
