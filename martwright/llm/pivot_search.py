"""Exact top-k inner-product search with a pivot table (after Micó, Oncina and Vidal, 1994).

Each vector's distances to a few dozen pivots are precomputed. By the triangle inequality, the
distance between two vectors is at least the difference in their distances to any pivot. The largest
difference is a lower bound on their distance and, with their norms, gives an upper bound on their
inner product. A query scores candidates in descending order of that bound, and stops when no
remaining bound can reach its k-th best score.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from martwright.llm import ragged
from martwright.llm.texts import annotate
from martwright.storage.scratch import materialize

# Bounds are widened by this fraction of the squared distances, far more than any rounding error.
ROUNDING_MARGIN = 1e-9

# Candidates are scored in slices that start at this size and double.
INITIAL_SLICE_SIZE = 64

BIGINT = np.iinfo(np.int64)
FLOAT32_EXACT_INT_LIMIT = 1 << 24

MATCH_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("query_id", "vec_id", "score")]
)


@dataclass(frozen=True)
class PivotTable:
    """The `pivots` and a materialized table of `vec_id`, `vector` and pivot `distances`."""

    pivots: np.ndarray
    rows: DataFrame


class PivotBlock:
    """An in-memory block of the pivot table."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, distances: np.ndarray):
        self.ids = ids
        self.vectors = vectors
        self.as_floats = vectors.astype(np.float32)
        self.distances = np.ascontiguousarray(distances.T)
        self._gaps = np.empty_like(self.distances)
        self.squared_lengths = np.square(vectors, dtype=float).sum(axis=1)

    def search(
        self, query_id: int, vector: np.ndarray, distances: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the top `k` ids and scores, excluding `query_id`, and the number of rows scored."""
        gaps = np.subtract(self.distances, distances[:, None], out=self._gaps)
        distance_bounds = np.abs(gaps, out=gaps).max(axis=0)
        sq_norm_sums = self.squared_lengths + np.square(vector, dtype=float).sum()
        score_bounds = (sq_norm_sums - distance_bounds**2) / 2 + ROUNDING_MARGIN * (
            sq_norm_sums + distances.max() ** 2
        )
        order = np.argsort(-np.maximum(score_bounds, BIGINT.min, out=score_bounds))
        order = order[self.ids[order] != query_id]

        ids = np.empty(0, np.int64)
        scores = np.empty(0, np.int64)
        n_scored, magnitude = 0, sq_norm_sums.max()
        while n_scored < len(order) and (
            len(ids) < k or score_bounds[order[n_scored]] >= scores[-1]
        ):
            rows = order[n_scored : 2 * n_scored + INITIAL_SLICE_SIZE]
            n_scored += len(rows)
            products = self._products(rows, vector, magnitude)
            if len(ids) == k:
                rows = rows[products >= scores[-1]]
                products = products[products >= scores[-1]]
            if len(rows):
                ids, scores = _select_top_k(
                    np.append(ids, self.ids[rows]), np.append(scores, products), k
                )
        return ids, scores, n_scored

    def _products(
        self, rows: np.ndarray, vector: np.ndarray, magnitude: float
    ) -> np.ndarray:
        """Compute inner products using the fastest dtype that is exact up to `magnitude`."""
        if magnitude < FLOAT32_EXACT_INT_LIMIT:
            return (
                self.as_floats.take(rows, axis=0) @ vector.astype(np.float32)
            ).astype(np.int64)
        if magnitude < BIGINT.max:
            return self.vectors.take(rows, axis=0) @ vector
        exact = self.vectors[rows].astype(object) @ vector.astype(object)
        return exact.clip(BIGINT.min, BIGINT.max).astype(np.int64)


def build_pivot_table(
    vectors: DataFrame, n_pivots: int = 32, sample_rows: int = 4096
) -> PivotTable:
    """Index every valid row (`vec_id`, integer `vector`).

    Pivots are chosen by farthest-first traversal over at most `sample_rows` rows. They affect only
    how many candidates a search can prune, never its results.
    """
    fraction = sample_rows / max(sample_rows, vectors.count())
    sample = (
        _filter_valid_vectors(vectors.sample(fraction, seed=0))
        .limit(sample_rows)
        .toArrow()
    )
    pivots = choose_pivots(
        _to_padded_matrix(sample["vector"].combine_chunks()), n_pivots
    )
    return PivotTable(
        pivots, materialize(_with_distances(_filter_valid_vectors(vectors), pivots))
    )


def search_top_k(
    table: PivotTable, queries: DataFrame, k: int = 5, block_rows: int = 4096
) -> DataFrame:
    """Return each query's top `k` inner products: `query_id`, 1-based `rank`, `vec_id` and `score`.

    Queries have the same schema as the indexed vectors and never match their own `vec_id`. Ties go
    to the smaller `vec_id`. Both sides are hash-partitioned by id into blocks of about `block_rows`,
    and every query block is paired with every table block, so neither side has to fit in memory
    and duplicate vectors are spread across blocks.

    Rows with a null id, vector or component are skipped. Shorter vectors, including empty ones, are
    zero-padded, and scores are clamped to the bigint range. Rows that share an id are deduplicated,
    keeping the best score. If either side is empty, the result is empty. Other columns are ignored.
    """
    query_df = materialize(
        _with_distances(_filter_valid_vectors(queries), table.pivots)
    )
    n_query_blocks, n_table_blocks = (
        max(1, math.ceil(df.count() / block_rows)) for df in (query_df, table.rows)
    )

    def group_by_tile(
        rows: DataFrame,
        block_col: str,
        n_blocks: int,
        other_col: str,
        n_other_blocks: int,
    ):
        bucketed = rows.withColumn(
            block_col, pmod(xxhash64("vec_id"), n_blocks).cast("int")
        )
        replicated = bucketed.withColumn(
            other_col, explode(sequence(lit(0), lit(n_other_blocks - 1)))
        )
        return replicated.groupBy("query_block", "table_block")

    tiles = group_by_tile(
        query_df, "query_block", n_query_blocks, "table_block", n_table_blocks
    ).cogroup(
        group_by_tile(
            table.rows, "table_block", n_table_blocks, "query_block", n_query_blocks
        )
    )
    matches = tiles.applyInArrow(
        lambda left, right: _search_tile(left, right, k),
        "query_id bigint, vec_id bigint, score bigint",
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = matches.withColumn("rank", row_number().over(rank_window))
    return ranked.filter(col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def choose_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Select pivots by farthest-first traversal, starting with the origin."""
    sample, pivots = sample.astype(float), [np.zeros(sample.shape[1])]
    min_distances = np.full(len(sample), np.inf)
    while len(pivots) < min(n_pivots, len(sample) + 1):
        min_distances = np.minimum(
            min_distances, np.linalg.norm(sample - pivots[-1], axis=1)
        )
        pivots.append(sample[min_distances.argmax()])
    return np.array(pivots)


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return distances from vectors (rows) to pivots (columns), zero-padding shorter pivots."""
    pivots = np.pad(pivots, [(0, 0), (0, vectors.shape[1] - pivots.shape[1])])
    return np.column_stack(
        [np.linalg.norm(vectors - pivot, axis=1) for pivot in pivots]
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
    )
    return df.filter(isnotnull("vec_id") & forall("vector", isnotnull))


def _with_distances(rows: DataFrame, pivots: np.ndarray) -> DataFrame:
    def compute_distances(vectors: pa.Array) -> list[pa.Array]:
        distances = pivot_distances(_to_padded_matrix(vectors, pivots.shape[1]), pivots)
        return [pa.FixedSizeListArray.from_arrays(distances.ravel(), len(pivots))]

    return annotate(
        rows,
        [col("vector")],
        compute_distances,
        "distances array<double>",
        rows.columns,
    )


def _search_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    if not queries.num_rows or not candidates.num_rows:
        return MATCH_SCHEMA.empty_table()
    width = max(
        pc.max(pc.list_value_length(t["vector"])).as_py() for t in (queries, candidates)
    )
    unpack = partial(_unpack_rows, width=width)
    block = PivotBlock(*unpack(candidates))
    results = []
    for query_id, vector, distances in zip(*unpack(queries)):
        ids, scores, _ = block.search(query_id, vector, distances, k)
        results.append((np.full(len(ids), query_id), ids, scores))
    matches = pa.table(
        [np.concatenate(column) for column in zip(*results)], schema=MATCH_SCHEMA
    )
    max_scores = matches.group_by(["query_id", "vec_id"], use_threads=False).aggregate(
        [("score", "max")]
    )
    return max_scores.select(["query_id", "vec_id", "score_max"]).rename_columns(
        MATCH_SCHEMA.names
    )


def _select_top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, ~scores))
    _, first_indices = np.unique(ids[order], return_index=True)
    top_indices = order[np.sort(first_indices)[:k]]
    return ids[top_indices], scores[top_indices]


def _unpack_rows(
    rows: pa.Table, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    vectors, distances = (
        rows[name].combine_chunks() for name in ("vector", "distances")
    )
    return (
        rows["vec_id"].to_numpy(),
        _to_padded_matrix(vectors, width),
        _to_padded_matrix(distances),
    )


def _to_padded_matrix(lists: pa.Array, min_width: int = 0) -> np.ndarray:
    lengths = pc.list_value_length(lists).to_numpy()
    values = lists.flatten().to_numpy()
    matrix = np.zeros((len(lists), lengths.max(initial=min_width)), values.dtype)
    matrix[ragged.parent_indices(lengths), ragged.ranges(0, lengths)] = values
    return matrix
