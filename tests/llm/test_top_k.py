import math
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import with_conflicting_columns
from wardline.llm import queries
from wardline.llm.top_k import quantise, top_k_by_inner_product


def clamp_to_long(value):
    return max(-(2**63), min(value, 2**63 - 1))


def brute_force_top_k(rows, k, query_stride):
    valid_rows = [
        (vec_id, tuple(math.floor(clamp_to_long(1024 * x)) for x in vector))
        for vec_id, vector in rows
        if vec_id is not None
        and vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    expected = Counter()
    for query_id, query in {row for row in valid_rows if row[0] % query_stride == 0}:
        products = (
            (sum(a * b for a, b in zip(query, vector)), i)
            for i, vector in valid_rows
            if i != query_id
        )
        scored = [(-clamp_to_long(product), i) for product, i in products]
        expected.update(
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(sorted(scored)[:k], 1)
        )
    return expected


def search(spark, rows, k, query_stride, **options):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(2)
    vectors = with_conflicting_columns(
        quantise(with_conflicting_columns(df, "vector")), "score", "row", "query_id"
    )
    result = top_k_by_inner_product(
        vectors.filter(f"vec_id % {query_stride} = 0"), vectors, k, **options
    )
    return Counter(map(tuple, result.collect()))


def test_handles_duplicate_vectors_and_edge_cases_across_tiles(spark):
    rng = random.Random(0)
    rows = [
        (i, [0.5] * 3 if i % 3 == 0 else [rng.uniform(-0.6, 0.6) for _ in range(3)])
        for i in range(-100, 500)
    ]
    rows += [
        (520, None),
        (540, [1.0, None, 1.0]),
        (560, [math.nan] * 3),
        (561, [math.inf] * 3),
        (562, [1e30] * 3),
    ]
    rows += [
        (None, [9.0] * 3),
        (600, [0.0] * 3),
        (620, []),
        (640, [0.9]),
        (641, [0.1, 0.1, 0.1, 7.0]),
    ]
    rows += [(660, [0.2, -0.9, 0.3])] * 30 + [(660, [0.0, 0.3, -0.8])]
    assert search(spark, rows, 10, 20, block_components=100) == brute_force_top_k(
        rows, 10, 20
    )


def test_extreme_ids_and_scores_beyond_double_precision_are_exact(spark):
    rows = [(i, [1e6, (i % 7) / 1024]) for i in (*range(12), 2**63 - 1, -(2**63))]
    assert search(spark, rows, 3, 4, block_components=16) == brute_force_top_k(
        rows, 3, 4
    )


def test_includes_large_magnitude_vectors(spark):
    rows = [
        (0, [1.0, 1.0]),
        (1, [3e9, 1.0]),
        (2, [2.0**40, -(2.0**40)]),
        (3, [2.0**40, 2.0**40]),
        (4, [0.5, -1e308]),
    ]
    actual = search(spark, rows, 10, 2, block_components=6)
    assert actual == brute_force_top_k(rows, 10, 2)
    # The second score is the difference of two terms that each overflow a 64-bit integer.
    assert {
        (0, 2, 1, 3_000_000_001 * 2**20),
        (2, 4, 3, 0),
        (2, 1, 1, 2**63 - 1),
    } <= set(actual)


@pytest.mark.parametrize(
    "rows", [[], [(0, [1.0])], [(1, [1.0])], [(0, [1.0]), (1, [-0.0001]), (2, [-3.0])]]
)
def test_handles_fewer_than_k_candidates(spark, rows):
    assert search(spark, rows, 10, 100) == brute_force_top_k(rows, 10, 100)


def test_job_matches_brute_force(spark, medium_data):
    rows = pq.read_table(f"{medium_data}/embeddings.parquet").to_pylist()
    result = queries.nearest_embeddings(spark, medium_data)
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    expected = brute_force_top_k(
        [(row["vec_id"], row["embedding"]) for row in rows], 10, 100
    )
    assert Counter(map(tuple, result.collect())) == expected
