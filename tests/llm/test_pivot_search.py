"""Tests for top-k search against brute-force pairwise scoring."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from martwright.llm.pivot_search import (
    PivotBlock,
    build_pivot_table,
    choose_pivots,
    pivot_distances,
    search_top_k,
)
from martwright.llm.queries import nearest_vectors
from tests.llm.corpora import assert_matches_sql, documents

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def reference_top_k(rows: list[tuple[int, list[int]]], k: int) -> list[tuple]:
    scores_by_query = {}
    for query_id, query in rows:
        scores = scores_by_query.setdefault(query_id, {})
        for vec_id, vector in rows:
            if vec_id != query_id:
                score = min(sum(a * b for a, b in zip(query, vector)), 2**63 - 1)
                scores[vec_id] = max(score, scores.get(vec_id, score))
    return sorted(
        (query_id, rank, *match)
        for query_id, scores in scores_by_query.items()
        for rank, match in enumerate(
            sorted(scores.items(), key=lambda m: (-m[1], m[0]))[:k], 1
        )
    )


def test_search_terminates_early_with_exact_results():
    vectors = np.random.default_rng(1).integers(-500, 500, (20_000, 4))
    distances = pivot_distances(vectors, choose_pivots(vectors[:500], 32))
    block = PivotBlock(np.arange(len(vectors)), vectors, distances)
    for query_id in range(30):
        ids, _, n_scored = block.search(
            query_id, vectors[query_id], distances[query_id], k=5
        )
        ranking = np.argsort(-(vectors @ vectors[query_id]), kind="stable")
        assert list(ids) == list(ranking[ranking != query_id][:5])
        assert n_scored < len(vectors) / 20


def test_handles_multiple_blocks_ties_duplicates_and_edge_cases(spark):
    rng = np.random.default_rng(2)
    valid_rows = [
        (n, rng.integers(-2, 3, 5).tolist() if n % 3 else [1] * 5)
        for n in range(-9, 200)
    ]
    valid_rows += [
        (300, []),
        (301, [0] * 5),
        (302, [1] * 9),
        (4, [2] * 5),
        valid_rows[0],
    ]
    valid_rows += [
        (303, [2**31 + 1, 3]),
        (304, [2**31 + 1, 4]),
        (305, [2**31 + 1, 5]),
        (306, [2**40]),
    ]
    invalid_rows = [(400, None), (401, [1, None]), (None, [9] * 5)]
    df = documents(spark, valid_rows + invalid_rows, VECTOR_SCHEMA)

    pivot_table = build_pivot_table(df, n_pivots=6, sample_rows=20)
    assert sorted(
        search_top_k(pivot_table, df, k=4, block_rows=70).collect()
    ) == reference_top_k(valid_rows, 4)
    assert search_top_k(pivot_table, df.limit(0)).isEmpty()
    assert search_top_k(build_pivot_table(df.limit(0)), df).isEmpty()


def test_components_are_floored_and_must_be_finite(spark, tmp_path):
    nan, infinity = float("nan"), float("inf")
    embeddings = {
        0: [1, -0.001],
        1: [0.5, 0.5],
        2: [nan, 1],
        3: [infinity, 1],
        50: None,
    }
    vectors = pa.array(embeddings.values(), pa.list_(pa.float32()))
    table = pa.table({"vec_id": list(embeddings), "embedding": vectors})
    pq.write_table(table, tmp_path / "embeddings.parquet")
    assert nearest_vectors(spark, str(tmp_path)).collect() == [
        (0, 1, 1, 256 * 128 - 128)
    ]


def test_query_matches_sql_definition(spark, small_dir):
    assert_matches_sql(
        nearest_vectors(spark, small_dir), "highest_inner_products", small_dir
    )
