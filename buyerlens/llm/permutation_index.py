"""Approximate cosine nearest-neighbour search with a permutation index (Amato and Savino, 2008).

Each vector is represented by a ranked list of its nearest pivots. Each index shard has one inverted
file per pivot, holding the rows that list the pivot and its rank in each. A query scans the files
of its own pivots to rank rows by Spearman's footrule, then reranks the top candidates exactly.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrow_udf,
    avg,
    col,
    desc,
    exists,
    explode,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    xxhash64,
    zeroifnull,
)

from buyerlens.llm.batches import lengths_to_offsets, concat_ranges
from buyerlens.operators.arrow import to_lists, to_matrix
from buyerlens.operators.ranking import top_per_group
from buyerlens.session import shuffle_partitions
from buyerlens.sources.workspace import checkpoint

# Rows within this fraction of the maximum footrule distance are too similar to rank by footrule.
_SIMILARITY_THRESHOLD = 0.25
_ROWS_PER_PRODUCT = 2048
_TILE_KEYS = ("route", "shard", "block")


@dataclass(frozen=True)
class PermutationIndex:
    """An index of L2-normalised pivots and ``n_rows`` checkpointed rows.

    ``rows`` has the columns ``row``, ``id``, ``vector`` and ``permutation``.

    A row is excluded, both as a query and as a neighbour, if its id is null or its vector is null,
    is all zeros, contains a null or non-finite value, or does not have the most common dimension
    (ties go to the larger dimension). Other input columns are ignored.
    """

    pivots: np.ndarray
    n_nearest: int
    rows: DataFrame
    n_rows: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        n_pivots: int = 512,
        n_nearest: int = 64,
        sample_rows: int = 4096,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> PermutationIndex:
        """Index all valid rows, selecting pivots from a hash sample of up to ``sample_rows``."""
        valid = _filter_valid_vectors(vectors, id_column, vector_column)
        dim_counts = valid.groupBy(size("vector").alias("n_dims")).count()
        n_dims, n_rows = dim_counts.orderBy(desc("count"), desc("n_dims")).first() or (
            1,
            0,
        )
        valid = valid.filter(size("vector") == n_dims)

        key = pmod(xxhash64("id", "vector"), lit(1 << 53)) / (1 << 53)
        sampled = (
            valid.filter(key * n_rows <= 4 * sample_rows)
            .orderBy(key)
            .limit(sample_rows)
        )
        sample_vectors = [row.vector for row in sampled.collect()] or np.ones(
            (1, n_dims)
        )
        pivots = _select_pivots(_l2_normalise(np.array(sample_vectors)), n_pivots)
        n_nearest = min(n_nearest, len(pivots))
        return cls(
            pivots, n_nearest, _with_permutations(valid, pivots, n_nearest), n_rows
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        rerank_share: float = 0.1,
        min_candidates: int = 256,
        shard_rows: int = 8192,
        block_rows: int = 4096,
        probes: int | None = None,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> DataFrame:
        """Find the approximate ``k`` nearest neighbours of each query.

        Returns ``query_id``, ``rank``, ``vec_id`` and ``score``, the cosine similarity in double
        precision.

        Each block of about ``block_rows`` queries is searched against each shard of about
        ``shard_rows`` rows. Within a shard, a query reranks the closest ``rerank_share`` of rows by
        footrule distance (at least ``min_candidates``), plus any ties and any rows with a nearly
        identical permutation. A ``rerank_share`` of 1 makes the search of each shard exact.

        With ``probes``, rows are sharded by their nearest pivot, and a query searches only the
        shards of its ``probes`` nearest pivots. This skips most of the work on clustered vectors
        but misses neighbours on unclustered ones; use ``recall`` to check. Skew is handled by
        giving frequent pivots more shards and blocks.

        Ties go to the smaller id. Rows with the same id as the query are excluded. Otherwise,
        neither queries nor neighbours are deduplicated. The index or the queries may be empty.
        """
        query_df = _filter_valid_vectors(queries, id_column, vector_column)
        query_df = query_df.filter(size("vector") == self.pivots.shape[1])
        query_df = _with_permutations(query_df, self.pivots, self.n_nearest)
        n_pivots = len(self.pivots)
        index_df, n_shards = _assign_routes(
            self.rows, probes and 1, n_pivots, shard_rows
        )
        query_df, n_blocks = _assign_routes(query_df, probes, n_pivots, block_rows)
        n_partitions = min(
            4 * int(n_shards @ n_blocks), shuffle_partitions(queries.sparkSession)
        )

        def group_by_tile(df: DataFrame, shard: Column, block: Column):
            tiled = df.withColumn("shard", shard).withColumn("block", block)
            return tiled.repartition(n_partitions, *_TILE_KEYS).groupBy(*_TILE_KEYS)

        def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
            n_candidates = max(math.ceil(rerank_share * len(shard)), min_candidates, k)
            return _search_shard(shard, block, n_pivots, n_candidates, k)

        candidates = (
            group_by_tile(
                index_df, _hash_partition_id(n_shards), _explode_partition_ids(n_blocks)
            )
            .cogroup(
                group_by_tile(
                    query_df,
                    _explode_partition_ids(n_shards),
                    _hash_partition_id(n_blocks),
                )
            )
            .applyInArrow(
                search_tile, "row long, query_id long, vec_id long, score double"
            )
        )
        ranked = top_per_group(candidates, ["row"], [desc("score"), "vec_id"], k)
        return ranked.select("query_id", "rank", "vec_id", "score")

    def recall(self, queries: DataFrame, k: int, **options) -> float | None:
        """Compute recall@k of ``search`` with the given options against an exact search."""
        keys = ["query_id", "vec_id"]
        approx = (
            self.search(queries, k, **options)
            .select(*keys, lit(1).alias("hit"))
            .distinct()
        )
        exact = self.search(queries, k, **options | {"rerank_share": 1, "probes": None})
        return exact.join(approx, keys, "left").agg(avg(zeroifnull("hit"))).first()[0]


def _assign_routes(
    df: DataFrame, probes: int | None, n_pivots: int, rows_per_partition: int
) -> tuple[DataFrame, np.ndarray]:
    """Explode each row into one ``route`` for each of its ``probes`` nearest pivots.

    Returns the routed rows and the partition count of each route. Without ``probes``, all rows
    get route 0.
    """
    route = explode(F.slice("permutation", 1, probes)) if probes else lit(0)
    routed = df.withColumn("route", route)
    n_parts = np.ones(n_pivots if probes else 1, np.int64)
    for route_id, n_rows in routed.groupBy("route").count().collect():
        n_parts[route_id] = math.ceil(n_rows / rows_per_partition)
    return routed, n_parts


def _hash_partition_id(n_parts: np.ndarray) -> Column:
    return pmod(F.hash("row"), get(lit(n_parts), "route"))


def _explode_partition_ids(n_parts: np.ndarray) -> Column:
    return explode(sequence(lit(0), get(lit(n_parts), "route") - 1))


def _filter_valid_vectors(
    vectors: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    df = vectors.select(
        col(id_column).cast("long").alias("id"),
        col(vector_column).cast("array<double>").alias("vector"),
    )
    # Spark orders NaN above infinity, so the upper bound on max_abs also rejects NaN.
    max_abs = greatest(array_max("vector"), -array_min("vector"))
    has_no_nulls = ~exists("vector", lambda value: value.isNull())
    return df.filter(
        col("id").isNotNull() & has_no_nulls & (max_abs > 0) & (max_abs < math.inf)
    )


def _rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two, which is exact, to avoid over- or underflow in its norm."""
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalise(matrix: np.ndarray) -> np.ndarray:
    matrix = _rescale_rows(matrix)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _select_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Select pivots by farthest-first traversal, so duplicate vectors yield a single pivot."""
    selected = []
    max_similarity = np.full(len(sample), -np.inf)
    for _ in range(min(n_pivots, len(sample))):
        selected.append(max_similarity.argmin())
        max_similarity = np.maximum(
            max_similarity, np.einsum("ij,j->i", sample, sample[selected[-1]])
        )
    return sample[selected]


def _with_permutations(df: DataFrame, pivots: np.ndarray, n_nearest: int) -> DataFrame:
    """Add each row's ranked nearest pivots and a unique row id, then checkpoint the result."""

    @arrow_udf("array<short>")
    def rank_pivots(vectors: pa.Array) -> pa.Array:
        matrix = _rescale_rows(to_matrix(vectors))
        parts = np.array_split(matrix, math.ceil(len(matrix) / _ROWS_PER_PRODUCT))
        nearest = [
            np.argsort(-part @ pivots.T)[:, :n_nearest].astype(np.int16)
            for part in parts
        ]
        return to_lists(
            np.concatenate(nearest).ravel(), np.full(len(matrix), n_nearest)
        )

    indexed = df.withColumn("permutation", rank_pivots("vector"))
    return checkpoint(indexed.withColumn("row", monotonically_increasing_id()))


class InvertedFiles:
    """Per-pivot posting lists of the rows that list the pivot and its rank counted from the end."""

    def __init__(self, permutations: np.ndarray, n_pivots: int) -> None:
        self._n_rows, n_nearest = permutations.shape
        self._bounds = lengths_to_offsets(
            np.bincount(permutations.ravel(), minlength=n_pivots)
        )
        self._rows, ranks = np.divmod(
            np.argsort(permutations.ravel(), kind="stable"), n_nearest
        )
        self._from_end = (n_nearest - ranks).astype(np.int16)
        self.farthest = n_nearest * (n_nearest + 1)

    def footrule(self, permutation: np.ndarray) -> np.ndarray:
        """Return the footrule distance to each row; missing pivots rank just after the last."""
        starts = self._bounds[permutation]
        lengths = self._bounds[permutation + 1] - starts
        postings = concat_ranges(starts, lengths)
        query_from_end = np.repeat(
            np.arange(len(permutation), 0, -1, dtype=np.int16), lengths
        )
        overlap = np.minimum(query_from_end, self._from_end[postings])
        return self.farthest - 2 * np.bincount(
            self._rows[postings], overlap, self._n_rows
        )


def _search_shard(
    shard: pa.Table, block: pa.Table, n_pivots: int, n_candidates: int, k: int
) -> pa.Table:
    query_indices, neighbours, scores = [], [], []
    if len(shard) and len(block):
        ids, vectors, norms, permutations = _unpack(shard)
        inverted_files = InvertedFiles(permutations, n_pivots)
        for query_index, (query_id, vector, norm, permutation) in enumerate(
            zip(*_unpack(block))
        ):
            rows = np.flatnonzero(ids != query_id)
            distances = inverted_files.footrule(permutation)[rows]
            if len(rows) > n_candidates:
                cutoff = np.partition(distances, n_candidates - 1)[n_candidates - 1]
                rows = rows[
                    distances
                    <= max(cutoff, _SIMILARITY_THRESHOLD * inverted_files.farthest)
                ]
            # Sum row by row, since a matrix product may round identical rows differently.
            cosines = (vectors[rows] * vector).sum(axis=1) / (norms[rows] * norm)
            top_k = np.lexsort((ids[rows], -cosines))[:k]
            query_indices += [query_index] * len(top_k)
            neighbours += ids[rows[top_k]].tolist()
            scores += cosines[top_k].tolist()
    queries = block.select(["row", "id"]).take(pa.array(query_indices, pa.int64()))
    columns = [
        *queries.columns,
        pa.array(neighbours, pa.int64()),
        pa.array(scores, pa.float64()),
    ]
    return pa.table(columns, names=["row", "query_id", "vec_id", "score"])


def _unpack(table: pa.Table) -> tuple[np.ndarray, ...]:
    vectors = _rescale_rows(to_matrix(table["vector"].combine_chunks()))
    permutations = to_matrix(table["permutation"].combine_chunks())
    return (
        table["id"].to_numpy(),
        vectors,
        np.sqrt((vectors * vectors).sum(axis=1)),
        permutations,
    )
