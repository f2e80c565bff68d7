"""Recommend the most popular products in each customer's segment that they have not purchased.

The offers are the first popularity ranks missing from a customer's purchases. They are read from a
bitmap of purchased ranks, stored as one row per 64-bit *word*, which avoids a cross join with the
catalogue. The first word is enough for most customers. The full ranking is searched only if that
word is nearly full, which keeps the result exact even for a customer who bought every product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_count, bit_or, col, explode, expr, lit, zeroifnull

from buyerlens.operators.joins import lookup_join
from buyerlens.operators.products import rank_products
from buyerlens.operators.ranking import top_per_group
from buyerlens.operators.segments import with_segment_balanced
from buyerlens.sources.workspace import checkpoint

_WORD_BITS = 64
_CUSTOMER_KEY = ["customer_id", "segment"]
_PRODUCT_KEY = ["segment", "stock_code"]


def product_offers(sales: DataFrame, segments: DataFrame, n: int = 3) -> DataFrame:
    """Return each customer's ``n`` offers by ``offer_rank``, with their in-segment buyer counts."""
    if not 0 < n <= _WORD_BITS:
        raise ValueError(f"n must be between 1 and {_WORD_BITS}")
    pairs = sales.select("customer_id", "stock_code").distinct()
    purchases = checkpoint(with_segment_balanced(pairs, segments))
    ranked_products = rank_products(purchases, "n_buyers")
    ranks = ranked_products.select(*_PRODUCT_KEY, "place")

    first_words = checkpoint(_best_seller_bitmasks(purchases, ranks))
    has_n_unset = bit_count("bits") <= _WORD_BITS - n
    heavy_buyers = first_words.filter(~has_n_unset).select("customer_id")
    heavy_buyer_purchases = lookup_join(
        purchases, heavy_buyers, ["customer_id"], "left_semi", stored=True
    )
    words = first_words.filter(has_n_unset).unionByName(
        _non_full_bitmasks(heavy_buyer_purchases, ranks, n)
    )

    offers = checkpoint(_top_unpurchased_ranks(words, n))
    join_keys = ["segment", "place"]
    offered_products = ranked_products.join(
        offers.select(*join_keys).distinct(), join_keys
    )
    return lookup_join(offers, offered_products, join_keys, stored=True).select(
        "customer_id", "offer_rank", *_PRODUCT_KEY, "n_buyers"
    )


def _purchase_bitmask() -> Column:
    bitmask = expr(f"bit_or(shiftleft(1L, int(place % {_WORD_BITS})))")
    return zeroifnull(bitmask).alias("bits")


def _best_seller_bitmasks(purchases: DataFrame, ranks: DataFrame) -> DataFrame:
    """Build a bitmask of the segment best sellers that each customer has purchased."""
    best_sellers = ranks.filter(col("place") < _WORD_BITS)
    return (
        lookup_join(purchases, best_sellers, _PRODUCT_KEY, "left", stored=True)
        .groupBy(*_CUSTOMER_KEY)
        .agg(lit(0).alias("word"), _purchase_bitmask())
    )


def _non_full_bitmasks(purchases: DataFrame, ranks: DataFrame, n: int) -> DataFrame:
    """Return the first ``n`` words with an unset bit, for customers who bought a best seller."""
    words = (
        lookup_join(purchases, ranks, _PRODUCT_KEY)
        .groupBy(*_CUSTOMER_KEY, expr(f"place DIV {_WORD_BITS}").alias("word"))
        .agg(_purchase_bitmask())
    )
    # All-zero words have no row. The first one directly follows a word that has a row, and it has
    # enough unset bits on its own.
    non_full_words = (
        words.selectExpr(
            *_CUSTOMER_KEY, "stack(2, word, bits, word + 1, 0L) AS (word, bits)"
        )
        .groupBy(*_CUSTOMER_KEY, "word")
        .agg(bit_or("bits").alias("bits"))
        .filter(bit_count("bits") < _WORD_BITS)
    )
    return top_per_group(non_full_words, _CUSTOMER_KEY, ["word"], n).drop("rank")


def _top_unpurchased_ranks(words: DataFrame, n: int) -> DataFrame:
    unset_bits = expr(
        f"slice(filter(sequence(0, {_WORD_BITS - 1}), bit -> getbit(bits, bit) = 0), 1, {n})"
    )
    unpurchased = words.withColumn("bit", explode(unset_bits)).select(
        *_CUSTOMER_KEY, (col("word") * _WORD_BITS + col("bit")).alias("place")
    )
    return top_per_group(unpurchased, _CUSTOMER_KEY, ["place"], n, "offer_rank")
