"""Market basket analysis: the product pairs that each segment orders together most often.

Enumerating a basket's pairs is quadratic in its size. Two properties avoid that cost while keeping
the counts exact. First, a pair cannot be more frequent than either of its products, so the best
sellers establish a threshold below which products are pruned. Second, the remaining pair counts
are a matrix product, which each task computes over its own baskets.

Products are ranked by descending *support* (basket count) and split into *blocks*. A *tile* holds
one basket's items from two blocks, so row size is bounded regardless of basket size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    expr,
    greatest,
    least,
    lit,
    size,
    when,
)

from buyerlens.operators.arrow import split_by_key
from buyerlens.operators.joins import lookup_join
from buyerlens.operators.products import rank_products
from buyerlens.operators.ranking import top_per_group
from buyerlens.operators.segments import with_segment_balanced
from buyerlens.sources.workspace import checkpoint

_BASKET_KEY = ["segment", "customer_id", "invoice_no"]
_PRODUCT_KEY = ["segment", "stock_code"]
_TILE_KEY = ["segment", "block_a", "block_b"]
_SIDE_A = ["block AS block_a", "leading AS held_a"]
_SIDE_B = ["block AS block_b", "held AS held_b"]
# Factor by which the number of searched products grows in each iteration.
_GROWTH_FACTOR = 8
_BLOCKS_PER_SHARD = 16


def product_pairs(
    sales: DataFrame,
    segments: DataFrame,
    n: int = 50,
    min_baskets: int = 2,
    block_size: int = 256,
) -> DataFrame:
    """Return each segment's top ``n`` pairs by basket count (min. ``min_baskets``), with lift."""
    distinct_items = sales.select("customer_id", "invoice_no", "stock_code").distinct()
    items = checkpoint(with_segment_balanced(distinct_items, segments))
    basket_counts = (
        items.select(*_BASKET_KEY)
        .distinct()
        .groupBy("segment")
        .agg(count("*").alias("n_all"))
    )
    lift = col("n_baskets") / col("support_a") * col("n_all") / col("support_b")
    return (
        _find_top_pairs(items, n, min_baskets, block_size)
        .join(basket_counts, "segment")
        .select(
            "segment", "code_a", "code_b", "pair_rank", "n_baskets", lift.alias("lift")
        )
    )


def _find_top_pairs(
    items: DataFrame, n: int, min_baskets: int, block_size: int
) -> DataFrame:
    """Search the best sellers first, then expand until no other pair can enter the top ``n``."""
    products = rank_products(items, "support", at_least=min_baskets)

    def find_frequent_pairs(tiles: DataFrame) -> DataFrame:
        counts = _count_pairs(tiles, block_size).filter(col("n_baskets") >= min_baskets)
        return _with_product_codes(counts, products)

    def select_top_pairs(pairs: DataFrame) -> DataFrame:
        order = [desc("n_baskets"), "code_a", "code_b"]
        return checkpoint(top_per_group(pairs, ["segment"], order, n, "pair_rank"))

    n_searched = block_size
    best_sellers = products.filter(col("place") < n_searched).withColumn(
        "leads", lit(True)
    )
    blocks = _basket_blocks(items, best_sellers, block_size)
    top_pairs = select_top_pairs(
        find_frequent_pairs(blocks.selectExpr("segment", *_SIDE_A, *_SIDE_B))
    )
    while True:
        candidates = _prune_candidates(
            products, top_pairs.filter(col("pair_rank") == n)
        )
        if candidates.filter(col("place") >= n_searched).isEmpty():
            return top_pairs
        next_candidates = candidates.filter(col("place") < n_searched * _GROWTH_FACTOR)
        tiles = _build_tiles(
            _basket_blocks(items, next_candidates, block_size), n_searched // block_size
        )
        top_pairs = select_top_pairs(
            find_frequent_pairs(tiles).unionByName(top_pairs.drop("pair_rank"))
        )
        n_searched *= _GROWTH_FACTOR


def _prune_candidates(products: DataFrame, cutoff_pairs: DataFrame) -> DataFrame:
    """Keep products that could still form a pair outranking their segment's current nth pair.

    Such a pair also needs a product flagged as ``leads``: one whose support exceeds the nth pair's
    basket count, or whose stock code would win the tie-break.
    """
    thresholds = cutoff_pairs.selectExpr(
        "segment", "n_baskets AS bar", "code_a AS bar_code"
    )
    return (
        lookup_join(products, thresholds, ["segment"], "left", stored=True)
        .filter("bar IS NULL OR support >= bar")
        .withColumn(
            "leads", expr("bar IS NULL OR support > bar OR stock_code <= bar_code")
        )
    )


def _basket_blocks(items: DataFrame, products: DataFrame, block_size: int) -> DataFrame:
    """Collect the in-block offsets of ``products`` per basket and block.

    ``held`` lists all of them, and ``leading`` only those flagged as ``leads``.
    """
    offset = (col("place") % block_size).cast("int")
    return (
        lookup_join(
            items,
            products.select(*_PRODUCT_KEY, "place", "leads"),
            _PRODUCT_KEY,
            stored=True,
        )
        .groupBy(*_BASKET_KEY, expr(f"place DIV {block_size}").alias("block"))
        .agg(
            collect_list(offset).alias("held"),
            collect_list(when(col("leads"), offset)).alias("leading"),
        )
    )


def _build_tiles(blocks: DataFrame, first_new_block: int) -> DataFrame:
    """Build the tiles that include a new block, salting the self-join to shard large baskets."""
    n_shards = ceil(
        count("*").over(Window.partitionBy(*_BASKET_KEY)) / _BLOCKS_PER_SHARD
    )
    blocks = blocks.withColumn("n_lanes", n_shards)
    left = blocks.filter(size("leading") > 0).selectExpr(
        *_BASKET_KEY, *_SIDE_A, "pmod(xxhash64(block), n_lanes) AS lane"
    )
    right = blocks.filter(col("block") >= first_new_block).selectExpr(
        *_BASKET_KEY, *_SIDE_B, "explode(sequence(0, n_lanes - 1)) AS lane"
    )
    return left.join(right.hint("merge"), [*_BASKET_KEY, "lane"]).filter(
        "block_a <= block_b"
    )


def _count_pairs(tiles: DataFrame, block_size: int) -> DataFrame:
    return (
        tiles.select(*_TILE_KEY, "held_a", "held_b")
        .sortWithinPartitions(*_TILE_KEY)
        .mapInArrow(
            partial(_multiply_tiles, block_size=block_size),
            "segment int, place_a bigint, place_b bigint, n_baskets bigint",
        )
        .groupBy("segment", "place_a", "place_b")
        .agg(F.sum("n_baskets").alias("n_baskets"))
    )


def _multiply_tiles(
    batches: Iterator[pa.RecordBatch], block_size: int
) -> Iterator[pa.RecordBatch]:
    """Count pairs within a partition by multiplying two basket-by-product indicator matrices."""

    def to_indicator_matrix(offsets: pa.ListArray) -> np.ndarray:
        matrix = np.zeros((len(offsets), block_size), dtype=np.float32)
        basket_indices = np.repeat(
            np.arange(len(offsets)), offsets.value_lengths().to_numpy()
        )
        matrix[basket_indices, offsets.flatten().to_numpy()] = 1
        return matrix

    for tile_key, chunks in groupby(
        split_by_key(batches, _TILE_KEY), key=lambda chunk: chunk[0]
    ):
        segment, block_a, block_b = tile_key
        counts = sum(
            (
                to_indicator_matrix(chunk["held_a"]).T
                @ to_indicator_matrix(chunk["held_b"])
            ).astype(np.int64)
            for _, chunk in chunks
        )
        a, b = np.nonzero(np.triu(counts, 1) if block_a == block_b else counts)
        yield pa.record_batch(
            {
                "segment": np.full(len(a), segment, dtype=np.int32),
                "place_a": a + block_a * block_size,
                "place_b": b + block_b * block_size,
                "n_baskets": counts[a, b],
            }
        )


def _with_product_codes(pairs: DataFrame, products: DataFrame) -> DataFrame:
    """Replace each pair's product ranks with sorted stock codes and add both products' support."""
    for side in "ab":
        side_products = products.withColumnsRenamed(
            {name: f"{name}_{side}" for name in ("stock_code", "support", "place")}
        )
        pairs = pairs.join(side_products, ["segment", f"place_{side}"])
    codes = ("stock_code_a", "stock_code_b")
    ordered_pairs = pairs.withColumns(
        {"code_a": least(*codes), "code_b": greatest(*codes)}
    )
    return ordered_pairs.drop("place_a", "place_b", *codes)
