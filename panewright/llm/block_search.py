"""Exact top-k search by integer inner product, using block-max pruning.

See Mallia et al., "Faster Learned Sparse Retrieval with Block-Max Pruning" (SIGIR 2024). Vector
components are treated as terms. Consecutive ids are grouped into blocks, each with a forward index
and the maximum and minimum weight of every term. Summing each query term's maximum contribution
gives an upper bound on the scores in a block. Blocks are scored in descending order of this bound
until it drops below the current k-th score.

Results are always exact. Pruning is effective when vectors are sparse or neighbouring ids have
similar vectors, and negligible when vectors are dense and randomly ordered.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, explode, lit, pmod, sequence

from panewright.llm.frames import materialize
from panewright.llm.vectors import (
    as_matrix,
    top_k_across_shards,
    get_count_and_dimension,
    estimate_rows_per_shard,
    select_valid_vectors,
)

# Ids are assigned to shards in contiguous runs of this many blocks.
_BLOCKS_PER_RUN = 8
_MAX_BLOCKS_PER_BATCH = 64


class BlockIndex:
    """Block-max index for one shard. `weights` must be integers in a dtype that fits all scores."""

    def __init__(self, ids: np.ndarray, weights: np.ndarray, block_size: int):
        order = np.argsort(ids)
        order = np.pad(order, (0, -len(ids) % block_size), "edge").reshape(
            -1, block_size
        )
        self._real = np.arange(order.size).reshape(order.shape) < len(ids)
        self._ids = ids[order]
        self._forward = weights[order].transpose(0, 2, 1).copy()
        self._maxima, self._minima = self._forward.max(2), self._forward.min(2)
        self.blocks_scored = 0

    def search(
        self, query: np.ndarray, own_id: int, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` ids and scores in descending score order, excluding `own_id`."""
        upper_bounds = self._maxima @ np.maximum(query, 0) + self._minima @ np.minimum(
            query, 0
        )
        pending_blocks = np.argsort(-upper_bounds, kind="stable")
        batch_size = 1
        ids = np.empty(0, np.int64)
        scores = np.empty(0, query.dtype)
        while len(pending_blocks):
            blocks = pending_blocks[:batch_size]
            pending_blocks = pending_blocks[batch_size:]
            new_ids = self._ids[blocks]
            new_scores = query @ self._forward[blocks]
            self.blocks_scored += len(blocks)
            mask = self._real[blocks] & (new_ids != own_id)
            if len(scores) == k:
                mask &= new_scores >= scores[-1]
            ids = np.append(ids, new_ids[mask])
            scores = np.append(scores, new_scores[mask])
            top_indices = np.lexsort((ids, -scores))[:k]
            ids = ids[top_indices]
            scores = scores[top_indices]
            if len(scores) == k:
                # A block whose bound equals the k-th score may still contain a smaller id.
                pending_blocks = pending_blocks[
                    upper_bounds[pending_blocks] >= scores[-1]
                ]
            batch_size = min(2 * batch_size, _MAX_BLOCKS_PER_BATCH)
        return ids, scores


def exact_top_k(
    df: DataFrame,
    queries: DataFrame,
    *,
    k: int = 10,
    scale: float = 1024,
    block_size: int = 32,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return the `k` highest-scoring rows per query as `query_id`, `rank`, `vec_id` and `score`.

    Each component x is quantized to floor(`scale` * x). Ties go to the smaller id, and the row
    matching the query's id is excluded. Fails if a score to be returned overflows 64 bits.

    Rows with a null id, a null vector, or null or non-finite components are ignored. Ids are
    deduplicated. Shorter vectors, including empty ones, are padded with trailing zeros.
    """
    if k < 1 or block_size < 1:
        raise ValueError("k and block_size must be positive")
    vectors = materialize(select_valid_vectors(df, id_col, vector_col))
    queries = select_valid_vectors(queries, id_col, vector_col)
    count, width = get_count_and_dimension(vectors)
    n_shards = max(
        math.ceil(count / estimate_rows_per_shard(df.sparkSession, count, width)), 1
    )
    id_range = call_function("div", col("id"), lit(block_size * _BLOCKS_PER_RUN))
    entries = vectors.withColumn("shard", pmod(F.hash(id_range), lit(n_shards)))
    probes = queries.withColumn("shard", explode(sequence(lit(0), lit(n_shards - 1))))
    search = partial(_search_shard, width, scale, block_size, k)
    return top_k_across_shards(
        entries, probes, queries.count() * width, search, "long", k
    )


def _search_shard(
    width: int,
    scale: float,
    block_size: int,
    k: int,
    entries: pa.Table,
    probes: pa.Table,
) -> pa.Table:
    weights, queries = (
        np.floor(scale * as_matrix(t["vector"], width)) for t in (entries, probes)
    )
    # Doubles represent integers exactly below 2**53; fall back to Python ints for larger scores.
    if np.abs(weights).max(0) @ np.abs(queries).max(0) >= 2**52:
        weights, queries = map(np.frompyfunc(int, 1, 1), (weights, queries))
    index = BlockIndex(entries["id"].to_numpy(), weights, block_size)
    query_ids = probes["id"].to_numpy()
    ids, scores = zip(
        *(index.search(query, qid, k) for query, qid in zip(queries, query_ids))
    )
    return pa.table(
        {
            "query_id": np.repeat(query_ids, list(map(len, ids))),
            "vec_id": np.concatenate(ids),
            "score": np.concatenate(scores).astype(np.int64),
        }
    )
