"""Exact nearest-neighbour search among customers, for low-dimensional vectors.

Customers are partitioned into cells of bounded size, and each is first queried against its own
cell. The farthest neighbour found there bounds the search radius, so only the cells within that
radius are searched next. Cells are large, which limits tree depth and cross-cell queries, and each
task applies the same pruning to a k-d tree over its cell.

``residents`` are the indexed points and ``searchers`` are the query points.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrays_zip,
    ceil,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    get,
    inline,
    least,
    lit,
    pmod,
    sequence,
    split,
    xxhash64,
    zeroifnull,
)

from buyerlens.operators.arrow import split_by_key, to_lists, to_matrix
from buyerlens.operators.cell_search import TOLERANCE, KDTreeNode
from buyerlens.operators.cells import (
    cell_number,
    find_cells_within_radius,
    partition_into_cells,
)
from buyerlens.operators.joins import lookup_join
from buyerlens.operators.ranking import top_per_group
from buyerlens.session import shuffle_partitions
from buyerlens.sources.workspace import checkpoint, checkpoint_with_aggregates

_QUERY_COLUMNS = ["cell", "customer_id", "vector", "radius"]
_SMALL_CELL_SIZE = 4096
_MIN_INDEXED_POINTS_PER_TASK = 1000
# A cell with more queries than this multiple of the cell size is replicated to spread the load.
_VISITORS_PER_PLACE = 2


def nearest_neighbours(
    points: DataFrame, dims: int, n: int = 5, cell_size: int = 100_000
) -> DataFrame:
    """Find each customer's ``n`` nearest neighbours by ``vector``, breaking ties by their ID."""
    if cell_size <= n:
        raise ValueError("cell_size must be greater than n")
    points = points.select("customer_id", "vector")
    # Indexing only the first n + 1 customers per vector gives the same results as indexing all.
    residents, stats = checkpoint_with_aggregates(
        top_per_group(points, ["vector"], ["customer_id"], n + 1),
        size=count("*"),
        most=F.max("rank"),
    )
    candidates = _search_indexed_points(
        residents.drop("rank"), stats["size"], dims, n, cell_size
    )
    if stats["most"] == n + 1:
        candidates = candidates.unionByName(
            _duplicate_point_neighbours(points, residents, n)
        )
    order_cols = ["distance", "neighbour_id"]
    ranked = top_per_group(candidates, ["customer_id"], order_cols, n, "neighbour_rank")
    return ranked.select("customer_id", "neighbour_rank", "neighbour_id", "distance")


def _search_indexed_points(
    residents: DataFrame, size: int, dims: int, n: int, cell_size: int
) -> DataFrame:
    """Find each point's ``n`` nearest neighbours in its own cell and in each cell in its radius."""
    # An explicit count keeps Spark from coalescing partitions that are small but compute-heavy.
    max_tasks = math.ceil((size + 1) / _MIN_INDEXED_POINTS_PER_TASK)
    n_tasks = min(shuffle_partitions(residents.sparkSession), max_tasks)
    # Reduce the cell size if full-size cells would leave tasks idle.
    cell_size = min(cell_size, max(size // n_tasks, _SMALL_CELL_SIZE, n + 1))
    partitioned, levels = partition_into_cells(residents, size, dims, cell_size)
    results = _search(partitioned, partitioned, n, n_tasks)
    if levels:
        results = checkpoint(results)
        radius = least("radius", get("distances", n - 1)) * (1 + TOLERANCE)
        searchers = results.select(
            "customer_id", "vector", radius.alias("radius"), col("cell").alias("home")
        )
        queries = find_cells_within_radius(searchers, levels, dims).filter(
            "cell <> home"
        )
        replicated, queries = _salt_hot_cells(
            partitioned, queries, _VISITORS_PER_PLACE * cell_size
        )
        results = results.unionByName(_search(replicated, queries, n, n_tasks))
    neighbours = inline(arrays_zip("neighbour_ids", "distances"))
    return results.select("customer_id", neighbours.alias("neighbour_id", "distance"))


def _salt_hot_cells(
    residents: DataFrame, queries: DataFrame, limit: int
) -> tuple[DataFrame, DataFrame]:
    """Replicate each cell once per ``limit`` queries, and spread its queries over the replicas."""
    hot_cells = queries.groupBy("cell").agg(ceil(count("*") / limit).alias("n_copies"))
    hot_cells = checkpoint(hot_cells.filter(col("n_copies") > 1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = lookup_join(df, hot_cells, ["cell"], "left").fillna({"n_copies": 1})
        return joined.withColumn("copy", salt).withColumn(
            "cell", concat_ws("/", "cell", "copy")
        )

    all_salts = explode(sequence(lit(0), col("n_copies") - 1))
    query_salt = pmod(xxhash64("customer_id"), "n_copies")
    return with_salt(residents, all_salts), with_salt(queries, query_salt)


def _duplicate_point_neighbours(
    points: DataFrame, residents: DataFrame, n: int
) -> DataFrame:
    """Pair each unindexed customer with its vector's ``n + 1`` indexed customers, at distance 0."""
    groups = residents.groupBy("vector").agg(
        collect_list("customer_id").alias("resident_ids")
    )
    return (
        lookup_join(points, groups.filter(F.size("resident_ids") > n), ["vector"])
        .filter(~array_contains("resident_ids", col("customer_id")))
        .select("customer_id", explode("resident_ids").alias("neighbour_id"))
        .withColumn("distance", lit(0.0))
    )


def _search(
    residents: DataFrame, searchers: DataFrame, n: int, n_tasks: int
) -> DataFrame:
    """Add each query's nearest neighbours within its ``cell`` and radius, sorted by distance."""
    schema = residents.select(*_QUERY_COLUMNS).schema.toNullable().toDDL()
    id_type = residents.schema["customer_id"].dataType.simpleString()
    # Assign partitions explicitly, since hash partitioning a few large cells would cause skew.
    cell_name, salt = (get(split("cell", "/"), part) for part in range(2))
    partition_id = cell_number(cell_name) + zeroifnull(salt.cast("int"))
    return (
        residents.select(*_QUERY_COLUMNS, lit(False).alias("searching"))
        .unionByName(searchers.select(*_QUERY_COLUMNS, lit(True).alias("searching")))
        .repartitionById(n_tasks, partition_id)
        .sortWithinPartitions("cell", "searching")
        .mapInArrow(
            partial(_search_cells, n=n),
            f"{schema}, neighbour_ids array<{id_type}>, distances array<double>",
        )
    )


def _search_cells(
    batches: Iterator[pa.RecordBatch], n: int
) -> Iterator[pa.RecordBatch]:
    """Build a k-d tree from each cell's points, which arrive first, then stream its queries."""
    groups = groupby(split_by_key(batches, ["cell", "searching"]), itemgetter(0))
    for (_, is_query), chunks in groups:
        if not is_query:
            residents = pa.concat_batches([chunk for _, chunk in chunks]).sort_by(
                "customer_id"
            )
            tree = KDTreeNode(to_matrix(residents["vector"]))
            continue
        for _, chunk in chunks:
            yield _nearest(
                residents["customer_id"], tree, chunk.select(_QUERY_COLUMNS), n
            )


def _nearest(
    ids: pa.Array, tree: KDTreeNode, searchers: pa.RecordBatch, n: int
) -> pa.RecordBatch:
    query_vectors = to_matrix(searchers["vector"])
    # Request one extra candidate, since a query point can match itself.
    query_idx, point_idx = tree.shortlist(
        query_vectors, searchers["radius"].to_numpy(), n + 1
    )
    self_idx = pc.index_in(searchers["customer_id"], ids).fill_null(-1)
    is_not_self = point_idx != self_idx.to_numpy()[query_idx]
    query_idx = query_idx[is_not_self]
    point_idx = point_idx[is_not_self]

    distances = np.linalg.norm(
        tree.points[point_idx] - query_vectors[query_idx], axis=1
    )
    order = np.lexsort((point_idx, distances, query_idx))
    lengths = np.bincount(query_idx, minlength=len(query_vectors))
    rank = np.arange(len(order)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    top_idx = order[rank < n]
    lengths = np.minimum(lengths, n)
    neighbour_ids = to_lists(ids.take(point_idx[top_idx]), lengths)
    return searchers.append_column("neighbour_ids", neighbour_ids).append_column(
        "distances", to_lists(distances[top_idx], lengths)
    )
