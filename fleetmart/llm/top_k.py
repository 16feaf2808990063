"""Exact maximum inner product search, using histogram-based selection instead of sorting.

Queries and candidates are hash-partitioned into blocks. Each pair of blocks is a tile that one task
scores with a matrix product. Neither side is broadcast, and the scores are never persisted.

Each query has a floor: a lower bound on its k-th score. In each pass the tiles build histograms of
their scores from the floor up, the histograms are summed across the cluster, and the floor is
raised to the bin containing the k-th score. The bins narrow until each covers a single value. A
final pass emits only the scores at or above the floor, breaking ties by the smaller id.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetmart.sources.scratch import RollingCheckpoint, materialize

_BIN_BITS = 10
_NUM_BINS = 1 << _BIN_BITS
_SCORE_BATCH_SIZE = 1 << 21
_NO_SCORE = -(1 << 62)
_MAX_SCORE = 1 << 60
_MAX_EXACT_DOUBLE_INT = 1 << 53


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize each `embedding` element x to floor(scale * x), returning `vec_id` and `vector`.

    Rows with a null id, a null embedding, or a null or non-finite element are dropped.
    """
    is_finite = F.forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    vector = F.transform("embedding", lambda x: F.floor(scale * x.cast("double")))
    valid_df = embeddings.filter(F.isnotnull("vec_id") & is_finite)
    return valid_df.select(F.col("vec_id").cast("long"), vector.alias("vector"))


def top_k(
    queries: DataFrame, candidates: DataFrame, k: int = 5, block_numbers: int = 1 << 19
) -> DataFrame:
    """Return up to `k` top candidates per query, as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs must be in the format `quantize` returns; other columns are ignored. A candidate
    with the same id as the query is skipped. Duplicate ids keep only the greatest vector. Shorter
    vectors are zero-padded. If either input is empty, so is the result. Raises ValueError if the
    norms are so large that a score might exceed 2**60. `block_numbers` is the approximate number
    of vector elements per block.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, num_query_blocks, query_norm = _assign_blocks(
        queries, "query_block", block_numbers
    )
    candidates, num_blocks, candidate_norm = _assign_blocks(
        candidates, "block", block_numbers
    )
    score_bound = math.ceil(query_norm * candidate_norm * (1 + 1e-9))
    if score_bound > _MAX_SCORE:
        raise ValueError(
            "the vectors are too long for exact 64-bit scores; use a smaller scale"
        )
    dtype = np.float64 if score_bound < _MAX_EXACT_DOUBLE_INT else np.int64

    def map_tiles(
        bounded_queries: DataFrame, reducer: Callable, *columns: str
    ) -> DataFrame:
        def process_tile(tile_queries: pa.Table, tile_candidates: pa.Table) -> pa.Table:
            results = [
                reducer(*batch)
                for batch in _score_batches(tile_queries, tile_candidates, dtype)
            ]
            return pa.table(
                list(np.hstack([np.empty((3, 0), np.int64), *results])), list(columns)
            )

        left = bounded_queries.withColumn("block", _explode_range(num_blocks))
        right = candidates.withColumn("query_block", _explode_range(num_query_blocks))
        tiles = left.groupBy("query_block", "block").cogroup(
            right.groupBy("query_block", "block")
        )
        return tiles.applyInArrow(
            process_tile, ", ".join(f"{name} long" for name in columns)
        )

    bounded_queries = queries.withColumn("floor", F.lit(-score_bound).cast("long"))
    checkpoint = RollingCheckpoint(queries.sparkSession)
    for shift in reversed(range(0, (2 * score_bound).bit_length(), _BIN_BITS)):
        bins = map_tiles(
            bounded_queries,
            partial(_build_histograms, shift=shift, k=k),
            "vec_id",
            "bin",
            "size",
        )
        joined_df = bounded_queries.join(_find_kth_score_bin(bins, k), "vec_id")
        offset = F.shiftleft("bin", shift)
        bounded_queries = checkpoint.store(
            joined_df.withColumn("floor", F.col("floor") + offset).drop("bin")
        )

    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        map_tiles(
            bounded_queries,
            partial(_select_top_candidates, k=k),
            "query_id",
            "vec_id",
            "score",
        )
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def _assign_blocks(
    vectors: DataFrame, block_col: str, block_numbers: int
) -> tuple[DataFrame, int, float]:
    """Return one materialized vector per id with its block, the block count, and the max norm."""
    deduped_df = materialize(
        vectors.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    num_elements, max_squared_norm = deduped_df.agg(
        F.sum(F.size("vector") + 1), F.max(squared_norm)
    ).first()
    num_blocks = math.ceil((num_elements or 1) / block_numbers)
    block_id = F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)).cast("int")
    return (
        deduped_df.withColumn(block_col, block_id),
        num_blocks,
        math.sqrt(max_squared_norm or 0),
    )


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def _find_kth_score_bin(bins: DataFrame, k: int) -> DataFrame:
    """Sum the tile histograms and find each query's lowest bin with fewer than k scores above."""
    bin_window = Window.partitionBy("vec_id").orderBy(F.desc("bin"))
    return (
        bins.groupBy("vec_id", "bin")
        .agg(F.sum("size").alias("size"))
        .withColumn("above", F.sum("size").over(bin_window) - F.col("size"))
        .filter(F.col("above") < k)
        .groupBy("vec_id")
        .agg(F.min("bin").alias("bin"))
    )


def _score_batches(
    queries: pa.Table, candidates: pa.Table, dtype: type
) -> Iterator[tuple]:
    """Yield (query ids, floors, ascending candidate ids, scores) for each batch of queries."""
    if not len(queries) or not len(candidates):
        return
    candidates = candidates.sort_by("vec_id")
    left = _to_matrix(queries, dtype)
    right = _to_matrix(candidates, dtype)
    dim = min(left.shape[1], right.shape[1])
    query_ids = queries["vec_id"].to_numpy()
    floors = queries["floor"].to_numpy()
    ids = candidates["vec_id"].to_numpy()
    batch_size = max(1, _SCORE_BATCH_SIZE // max(len(ids), _NUM_BINS))
    for batch in (
        slice(start, start + batch_size) for start in range(0, len(queries), batch_size)
    ):
        scores = (left[batch, :dim] @ right[:, :dim].T).astype(np.int64)
        scores[query_ids[batch, np.newaxis] == ids] = _NO_SCORE
        yield query_ids[batch], floors[batch, np.newaxis], ids, scores


def _to_matrix(table: pa.Table, dtype: type) -> np.ndarray:
    lengths = pc.list_value_length(table["vector"]).to_numpy()
    matrix = np.zeros((len(table), lengths.max()), dtype)
    has_value = np.arange(matrix.shape[1]) < lengths[:, np.newaxis]
    matrix[has_value] = pc.list_flatten(table["vector"]).to_numpy()
    return matrix


def _build_histograms(query_ids, floors, _, scores, shift: int, k: int) -> np.ndarray:
    """Return each query's non-empty bins with fewer than k of this tile's scores above them."""
    indices = np.clip((scores - floors) >> shift, -1, _NUM_BINS - 1) + 1
    indices += np.arange(len(scores))[:, np.newaxis] * (_NUM_BINS + 1)
    counts = np.bincount(indices.ravel(), minlength=len(scores) * (_NUM_BINS + 1))
    counts = counts.reshape(len(scores), _NUM_BINS + 1)[:, 1:]
    counts_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
    rows, bins = np.nonzero((counts > 0) & (counts_above < k))
    return np.array([query_ids[rows], bins, counts[rows, bins]])


def _select_top_candidates(query_ids, floors, ids, scores, k: int) -> np.ndarray:
    """Select the candidates above the k-th score, plus up to k ties with the smallest ids."""
    ties = scores == floors
    rows, columns = np.nonzero((scores > floors) | (ties & (ties.cumsum(axis=1) <= k)))
    return np.array([query_ids[rows], ids[columns], scores[rows, columns]])
