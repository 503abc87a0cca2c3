"""Approximate nearest neighbour search by inner product, using an inverted multi-index.

See Babenko and Lempitsky, "The Inverted Multi-Index" (CVPR 2012). Each half of a vector is assigned
to the nearest centroid in its own codebook, and the centroid pair identifies the vector's cell. A
query uses a heap to traverse the cells in order of summed distance, and the candidates in those
cells are reranked using their original vectors.

Cells are concatenated and split into equal-sized shards, so a large cell spans several shards.
Each query is routed only to the shards that contain a cell it probes.
"""

import heapq
import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    exists,
    floor,
    pmod,
    xxhash64,
)

from panewright.llm.batches import lengths_to_offsets
from panewright.llm.frames import Workspace, bounded_sample, materialize, spread
from panewright.llm.vectors import (
    as_matrix,
    top_k_across_shards,
    get_count_and_dimension,
    estimate_rows_per_shard,
    select_valid_vectors,
)

CELL_ROWS = 16

_TRAINING_STEPS = 12
_CALIBRATION_QUERIES = 512
_SCORES_PER_BATCH = 2**21
_PROBES_PER_BATCH = 2**12


class Codebooks(NamedTuple):
    """Centroids for each vector half. Cell i * len(second) + j pairs centroids i and j."""

    first: np.ndarray
    second: np.ndarray

    @property
    def width(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        left, right = np.hsplit(vectors, [self.first.shape[1]])
        return _find_nearest_centroids(left, self.first) * len(
            self.second
        ) + _find_nearest_centroids(right, self.second)

    def distances(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the negative inner products between each half of `query` and its centroids."""
        left, right = np.split(query, [self.first.shape[1]])
        return -(self.first * left).sum(1), -(self.second * right).sum(1)

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cells by ascending summed distance, using the multi-sequence algorithm."""
        left, right = (
            sorted(zip(d.tolist(), range(len(d)))) for d in self.distances(query)
        )
        frontier = [(left[0][0] + right[0][0], 0, 0)]
        while frontier:
            _, i, j = heapq.heappop(frontier)
            yield left[i][1] * len(right) + right[j][1]
            if j + 1 < len(right):
                heapq.heappush(frontier, (left[i][0] + right[j + 1][0], i, j + 1))
            if j == 0 and i + 1 < len(left):
                heapq.heappush(frontier, (left[i + 1][0] + right[0][0], i + 1, 0))


class MultiIndex(NamedTuple):
    """An index of materialized `entries` (id, vector, cell) and the number of cells to probe."""

    entries: DataFrame
    codebooks: Codebooks
    cell_sizes: np.ndarray
    probes: int


def build_index(
    df: DataFrame,
    *,
    k: int = 20,
    target_recall: float = 0.96,
    sample_size: int = 16_384,
    max_centroids: int = 1024,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> MultiIndex:
    """Build an inverted multi-index over the valid vectors in `df`.

    Each codebook has at most `max_centroids` centroids and is fitted on `sample_size` vectors. A
    brute-force search of that sample calibrates the probe count to reach `target_recall` at `k`.

    Rows with a null id are ignored, as are null vectors, zero vectors and vectors with null or
    non-finite components. Rows are deduplicated by id, and shorter vectors are zero-padded.
    """
    with Workspace(df.sparkSession) as workspace:
        vectors = workspace.save(_select_nonzero_vectors(df, id_col, vector_col))
        count, width = get_count_and_dimension(vectors)
        sample_table = (
            bounded_sample(vectors, "id", sample_size).toArrow().sort_by("id")
        )
        sample = as_matrix(sample_table["vector"], width)
        n_centroids = min(max_centroids, math.isqrt(count // CELL_ROWS) + 1)
        codebooks = Codebooks(
            *(_k_means(h, n_centroids) for h in np.hsplit(sample, [width // 2]))
        )

        @arrow_udf("long")
        def assign_cells(batch: pa.Array) -> pa.Array:
            return pa.array(codebooks.cells(as_matrix(batch, width)))

        entries = materialize(vectors.withColumn("cell", assign_cells("vector")))
    counts = entries.groupBy("cell").count().toArrow()
    sizes = np.zeros(len(codebooks.first) * len(codebooks.second), np.int64)
    sizes[counts["cell"].to_numpy()] = counts["count"].to_numpy()
    return MultiIndex(
        entries,
        codebooks,
        sizes,
        _estimate_probe_count(codebooks, sample, k, target_recall),
    )


def find_nearest_neighbours(
    index: MultiIndex,
    queries: DataFrame,
    *,
    k: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each valid query's approximate top `k` as `query_id`, `rank`, `vec_id` and `score`.

    The score is the exact inner product, with ties broken by the smaller id. The entry with the
    query's own id is excluded. Additional cells are probed until `k` other entries are found or
    the index is exhausted.
    """
    spark = queries.sparkSession
    codebooks = index.codebooks
    starts = lengths_to_offsets(index.cell_sizes)
    shard_size = estimate_rows_per_shard(spark, int(starts[-1]), codebooks.width)
    shard_starts = np.arange(0, starts[-1], shard_size)
    shard_cells = np.column_stack(
        [
            np.searchsorted(starts, shard_starts, "right") - 1,
            np.searchsorted(starts[:-1], shard_starts + shard_size),
        ]
    )

    nonempty = np.flatnonzero(index.cell_sizes)
    layout = pa.table(
        {
            "cell": nonempty,
            "start": starts[nonempty],
            "size": index.cell_sizes[nonempty],
        }
    )
    position = col("start") + pmod(xxhash64("id"), col("size"))
    entries = index.entries.join(broadcast(spark.createDataFrame(layout)), "cell")
    entries = entries.select(
        "id", "vector", "cell", floor(position / shard_size).alias("shard")
    )

    queries = _select_nonzero_vectors(queries, id_col, vector_col)
    route = partial(
        _route_queries, codebooks, index.cell_sizes, shard_cells, index.probes, k
    )
    probes = spread(queries, F.hash("id")).mapInArrow(
        route, "id long, vector array<double>, shard long, cells binary"
    )
    rerank = partial(_rerank, codebooks.width, shard_cells, k)
    return top_k_across_shards(
        entries, probes, queries.count() * codebooks.width, rerank, "double", k
    )


def _select_nonzero_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    is_nonzero = exists(vector_col, lambda component: component != 0)
    return select_valid_vectors(df.where(is_nonzero), id_col, vector_col)


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (points @ centroids.T - (centroids**2).sum(1) / 2).argmax(1)


def _k_means(points: np.ndarray, n_centroids: int) -> np.ndarray:
    """Run Lloyd's algorithm on deduplicated points, so duplicates share a single centroid."""
    points = (
        np.unique(points, axis=0) if len(points) else np.zeros((1, points.shape[1]))
    )
    centroids = np.random.default_rng(0).permutation(points)[:n_centroids].copy()
    for _ in range(_TRAINING_STEPS):
        labels = _find_nearest_centroids(points, centroids)
        sizes = np.bincount(labels, minlength=len(centroids))[:, None]
        sums = np.column_stack(
            [np.bincount(labels, axis, len(centroids)) for axis in points.T]
        )
        np.divide(sums, sizes, out=centroids, where=sizes > 0)
    return centroids


def _estimate_probe_count(
    codebooks: Codebooks, sample: np.ndarray, k: int, recall: float
) -> int:
    """Estimate how many cells a query must probe to reach `recall` at `k` on `sample`."""
    cells, probe_counts = codebooks.cells(sample), [1]
    for query_idx in np.random.default_rng(0).permutation(len(sample))[
        :_CALIBRATION_QUERIES
    ]:
        nearest = np.argpartition(
            -(sample @ sample[query_idx]), min(k, len(sample) - 1)
        )[: k + 1]
        distances = np.add.outer(*codebooks.distances(sample[query_idx])).ravel()
        neighbour_distances = distances[cells[nearest[nearest != query_idx]]]
        probe_counts.extend(
            np.searchsorted(np.sort(distances), neighbour_distances, "right")
        )
    return int(np.quantile(probe_counts, recall, method="higher"))


def _route_queries(
    codebooks: Codebooks,
    cell_sizes: np.ndarray,
    shard_cells: np.ndarray,
    probes: int,
    k: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit one row per query and target shard, with a bitmap of the shard's cells to probe."""
    sizes = cell_sizes.tolist()
    step = max(_PROBES_PER_BATCH // (len(shard_cells) + 1), 1)

    def build_probe_mask(query: np.ndarray) -> np.ndarray:
        cells, n_candidates = [], 0
        for cell in codebooks.traverse(query):
            cells.append(cell)
            n_candidates += sizes[cell]
            if len(cells) >= probes and n_candidates > k:
                break
        return np.bincount(cells, minlength=len(sizes)) * cell_sizes > 0

    for queries in (
        batch[n : n + step] for batch in batches for n in range(0, len(batch), step)
    ):
        rows, shards, bitmaps = [], [], []
        for row, query in enumerate(as_matrix(queries["vector"], codebooks.width)):
            probe_mask = build_probe_mask(query)
            for shard in np.flatnonzero(
                np.diff(lengths_to_offsets(probe_mask)[shard_cells])
            ):
                rows.append(row)
                shards.append(shard)
                bitmaps.append(
                    np.packbits(probe_mask[slice(*shard_cells[shard])]).tobytes()
                )
        routed = queries.take(pa.array(rows, pa.int64()))
        routed = routed.append_column("shard", pa.array(shards, pa.int64()))
        yield routed.append_column("cells", pa.array(bitmaps, pa.binary()))


def _rerank(
    width: int, shard_cells: np.ndarray, k: int, entries: pa.Table, probes: pa.Table
) -> pa.Table:
    """Return each query's top `k` entries from the cells it probes in one shard."""
    entries = entries.sort_by("cell")
    ids = entries["id"].to_numpy()
    vectors = as_matrix(entries["vector"], width)
    cells, starts = np.unique(entries["cell"].to_numpy(), return_index=True)
    cells -= shard_cells[entries["shard"][0].as_py(), 0]
    step = max(_SCORES_PER_BATCH // len(ids), 1)
    max_abs = np.abs(vectors).max(0)
    results = []
    for block in (
        probes[start : start + step] for start in range(0, len(probes), step)
    ):
        query_ids, queries = block["id"].to_numpy(), as_matrix(block["vector"], width)
        bitmaps = np.frombuffer(b"".join(block["cells"].to_pylist()), np.uint8)
        probe_mask = np.unpackbits(bitmaps.reshape(len(block), -1), axis=1)
        scores = np.full((len(block), len(ids)), -np.inf)
        for cell, (start, end) in zip(cells, pairwise([*starts, len(ids)])):
            query_rows = np.flatnonzero(probe_mask[:, cell])
            scores[query_rows, start:end] = queries[query_rows] @ vectors[start:end].T
        scores[query_ids[:, None] == ids] = -np.inf

        # Rounding in a matrix product depends on position. Rescore candidates down to the k-th
        # score minus a tolerance, one component at a time, so identical vectors tie exactly.
        kth = max(len(ids) - k, 0)
        tolerance = width * 2**-50 * (abs(queries) @ max_abs)
        cutoff = np.partition(scores, kth, axis=1)[:, kth] - tolerance
        rows, columns = np.nonzero((scores >= cutoff[:, None]) & (scores > -np.inf))
        exact_scores = sum(
            queries[rows, axis] * vectors[columns, axis] for axis in range(width)
        )
        order = np.lexsort((ids[columns], -exact_scores, rows))
        top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
        results.append(
            [query_ids[rows[top_k]], ids[columns[top_k]], exact_scores[top_k]]
        )
    return pa.table(
        [*map(np.concatenate, zip(*results))], ["query_id", "vec_id", "score"]
    )
