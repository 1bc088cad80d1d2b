"""Approximate k-nearest-neighbour search by Euclidean distance, without a full cross join.

This is an inverted file (IVF) index. A hash-based sample of the candidates serves as *pivots*, and each candidate is
assigned to the *cell* of its nearest pivot. Dense regions get more pivots, so cell sizes are roughly balanced. A query
probes only the cells of its nearest pivots. The number of cells to probe is estimated by running an exact search for a
bounded sample of queries and taking the smallest number that reaches the target recall. A query's nearest cell is
searched first, and the resulting distance bound prunes the candidates in the other cells.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from notchwork.operators.groups import top_n_per_key
from notchwork.operators.joins import lookup_join
from notchwork.sources.folders import create_local_df, materialize

# These two limits bound the amount of data collected to the driver and broadcast.
MAX_PIVOTS = 2**16
N_TRIAL_POINTS = 500
# Larger cells are split into blocks of roughly this many queries and candidates.
BLOCK_ROWS = 20_000

_DISTANCES_AT_ONCE = 2**18
_ROUNDING = 1e-12
_FOUND = "place array<double>, neighbour string, distance double, cell int"


def find_nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, n: int, recall: float = 0.99
) -> DataFrame:
    """Return ``rank``, ``neighbour`` and ``distance`` of up to ``n`` nearest other candidates for each query ``id``.

    Both inputs must have a unique string ``id`` and a finite vector in ``place``. Distances are exact, ties are broken
    by the smaller id, and roughly a ``recall`` fraction of the results are true neighbours. Query vectors are
    deduplicated and at most ``n + 1`` candidates are kept per vector, so duplicate vectors add little cost.
    """
    spark, k = queries.sparkSession, n + 1
    query_vectors = materialize(queries.select("place").distinct())
    candidates = materialize(
        top_n_per_key(candidates.select("id", "place"), "place", ["id"], k).drop("rank")
    )
    pivots = _sample_vectors(
        candidates, min(math.ceil(4 * math.sqrt(candidates.count())), MAX_PIVOTS)
    )
    if not len(pivots) or query_vectors.isEmpty():
        return create_local_df(
            spark, [], "id string, rank int, neighbour string, distance double"
        )

    index_df = materialize(
        candidates.withColumn("cell", _nearest_cells(spark, pivots, 1)[0])
    )
    # Each cell contains at least its pivot, so probing k or more cells yields enough candidates.
    n_probes = max(
        _estimate_cells_to_probe(
            _sample_vectors(query_vectors, N_TRIAL_POINTS), index_df, pivots, k, recall
        ),
        k,
    )
    probes = materialize(
        query_vectors.withColumn("cells", _nearest_cells(spark, pivots, n_probes))
    )
    first_cell_matches = _search_cells(
        probes.select("place", F.col("cells")[0].alias("cell")), index_df, k
    )
    search_radius = (
        F.when(F.count("*") == k, F.max("distance")).otherwise(math.inf).alias("reach")
    )
    probes = materialize(
        probes.join(
            first_cell_matches.groupBy("place").agg(search_radius), "place", "left"
        )
    )
    matches = _search_cells(
        probes.select("place", "reach", F.explode("cells").alias("cell")), index_df, k
    )

    hit = F.struct("distance", "neighbour")
    hits_by_vector = (
        _keep_top_neighbours(matches, k)
        .groupBy("place")
        .agg(F.sort_array(F.collect_list(hit)).alias("hits"))
    )
    hits_excluding_self = F.slice(
        F.filter("hits", lambda x: x["neighbour"] != F.col("id")), 1, n
    )
    ranked = lookup_join(queries, hits_by_vector, "place").select(
        "id", F.posexplode(hits_excluding_self).alias("nth", "hit")
    )
    return ranked.select(
        "id", (F.col("nth") + 1).alias("rank"), "hit.neighbour", "hit.distance"
    )


def _sample_vectors(rows: DataFrame, n: int) -> pa.Table:
    return (
        rows.select("place")
        .distinct()
        .orderBy(F.xxhash64("place"), "place")
        .limit(n)
        .toArrow()
    )


def _keep_top_neighbours(matches: DataFrame, n: int) -> DataFrame:
    return top_n_per_key(matches, "place", ["distance", "neighbour"], n)


def _nearest_cells(spark: SparkSession, pivots: pa.Table, n: int) -> Column:
    broadcast_pivots = spark.sparkContext.broadcast(_to_matrix(pivots["place"]))

    def assign_cells(places: pa.Array) -> pa.Array:
        cells, _ = _brute_force_knn(_to_matrix(places), broadcast_pivots.value, n)
        return pa.FixedSizeListArray.from_arrays(cells.ravel(), cells.shape[1]).cast(
            pa.list_(pa.int32())
        )

    return F.arrow_udf(assign_cells, "array<int>")("place")


def _estimate_cells_to_probe(
    trial: pa.Table, candidates: DataFrame, pivots: pa.Table, n: int, recall: float
) -> int:
    """Estimate how many cells to probe, nearest first, to reach ``recall`` on the sample queries in ``trial``."""

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _search_block(trial, pa.table(batch), n).to_batches()

    ground_truth = (
        _keep_top_neighbours(candidates.mapInArrow(search_batches, _FOUND), n)
        .groupBy("place")
        .agg(F.collect_list("cell"))
    )
    pivot_matrix = _to_matrix(pivots["place"])
    probe_ranks = []
    for vector, cells in ground_truth.collect():
        (probe_order,), _ = _brute_force_knn(
            np.array([vector]), pivot_matrix, len(pivot_matrix)
        )
        probe_ranks.extend(np.argsort(probe_order)[cells] + 1)
    return int(np.quantile(probe_ranks, recall, method="higher"))


def _search_cells(probes: DataFrame, candidates: DataFrame, n: int) -> DataFrame:
    """Search each cell by pairing every block of its queries with every block of its candidates."""

    def count_blocks(rows: DataFrame, count_col: str) -> DataFrame:
        return rows.groupBy("cell").agg(
            F.ceil(F.count("*") / BLOCK_ROWS).alias(count_col)
        )

    # Small enough to broadcast: at most one row per pivot.
    block_counts = F.broadcast(
        materialize(
            count_blocks(probes, "across").join(
                count_blocks(candidates, "down"), "cell"
            )
        )
    )

    def group_by_tile(rows: DataFrame, salt_col: str, replica_col: str) -> GroupedData:
        salted = rows.join(block_counts, "cell").withColumn(
            salt_col, F.pmod(F.xxhash64("place"), F.col(salt_col))
        )
        replicated = salted.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.col(replica_col) - 1))
        )
        return replicated.groupBy("cell", "across", "down")

    tiles = group_by_tile(probes, "across", "down").cogroup(
        group_by_tile(candidates, "down", "across")
    )
    return tiles.applyInArrow(
        lambda query_block, candidate_block: _search_block(
            query_block, candidate_block, n
        ),
        _FOUND,
    )


def _search_block(queries: pa.Table, candidates: pa.Table, n: int) -> pa.Table:
    """Return each query's ``n`` nearest candidates, limited to its search radius (``reach``) if it has one."""
    candidates = candidates.sort_by("id")
    query_idx = np.empty(0, int)
    candidate_idx = np.empty(0, int)
    distances = np.empty(0)
    if len(queries) and len(candidates):
        reach = (
            queries["reach"].fill_null(math.inf).to_numpy()
            if "reach" in queries.column_names
            else math.inf
        )
        query_idx, candidate_idx, distances = _find_near_pairs(
            _to_matrix(queries["place"]), _to_matrix(candidates["place"]), n, reach
        )
    hits = candidates.take(candidate_idx)
    query_vectors = queries["place"].take(query_idx)
    return pa.table(
        {
            "place": query_vectors,
            "neighbour": hits["id"],
            "distance": distances,
            "cell": hits["cell"],
        }
    )


def _brute_force_knn(
    queries: np.ndarray, candidates: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each query's ``n`` nearest candidates, breaking ties by lower index."""
    _, indices, distances = _find_near_pairs(queries, candidates, n, math.inf)
    return indices.reshape(len(queries), -1), distances.reshape(len(queries), -1)


def _find_near_pairs(
    queries: np.ndarray, candidates: np.ndarray, n: int, reach: np.ndarray | float
) -> list[np.ndarray]:
    """Return query indices, candidate indices and distances for up to ``n`` neighbours per query within ``reach``.

    A matrix product prunes the pairs that exceed the distance threshold by more than its rounding error. Exact
    distances are computed only for the remaining pairs.
    """
    results = []
    reach = np.broadcast_to(reach, len(queries))
    n = min(n, len(candidates))
    scaled_candidates = np.ascontiguousarray(-2 * candidates.T)
    candidate_sq_norms = np.square(candidates).sum(axis=1)
    batch_size = max(_DISTANCES_AT_ONCE // len(candidates), 1)
    for start in range(0, len(queries), batch_size):
        batch = queries[start : start + batch_size]
        query_sq_norms = np.square(batch).sum(axis=1)
        partial_sq_dists = batch @ scaled_candidates
        partial_sq_dists += candidate_sq_norms
        threshold = np.square(reach[start : start + batch_size]) - query_sq_norms
        unbounded = ~np.isfinite(threshold)
        threshold[unbounded] = np.partition(partial_sq_dists[unbounded], n - 1, axis=1)[
            :, n - 1
        ]
        threshold += _ROUNDING * (query_sq_norms + candidate_sq_norms.max())
        query_idx, candidate_idx = np.divmod(
            np.flatnonzero(~(partial_sq_dists > threshold[:, None])), len(candidates)
        )
        distances = np.sqrt(
            sum(np.square(batch[query_idx] - candidates[candidate_idx]).T)
        )
        selected = np.lexsort((distances, query_idx))[
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < n
        ]
        selected = selected[distances[selected] <= reach[start + query_idx[selected]]]
        results.append(
            (start + query_idx[selected], candidate_idx[selected], distances[selected])
        )
    return list(map(np.concatenate, zip(*results, strict=True)))


def _to_matrix(places: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(places).to_numpy().reshape(len(places), -1)
