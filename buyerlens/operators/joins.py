"""Joins that check a table's size before broadcasting it, and handle skew when it is too large."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from buyerlens.session import shuffle_partitions
from buyerlens.sources.workspace import checkpoint, checkpoint_with_aggregates

# Session settings: the largest table to broadcast, and the fraction of rows sampled for hot keys.
BROADCAST_BYTES_CONF = "spark.buyerlens.join.broadcastBytes"
SAMPLE_FRACTION_CONF = "spark.buyerlens.join.probedShare"

_DEFAULTS = {BROADCAST_BYTES_CONF: 32 << 20, SAMPLE_FRACTION_CONF: 0.01}
_SALT_BUCKETS_PER_TASK = 8
_MIN_SAMPLES_PER_BUCKET = 10
_SIEVE_SLOTS = 1 << 21
_VARIABLE_WIDTH = (StringType, BinaryType, ArrayType, MapType, StructType)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    stored: bool = False,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup_df`` with few rows per key.

    The lookup table is checkpointed, then broadcast if it is small enough or joined with
    ``salted_join`` otherwise. Set ``stored`` if ``df`` comes from files or a checkpoint with no
    shuffle in between, which avoids checkpointing it for the salted join.
    """
    lookup_df = checkpoint(lookup_df)
    if _is_broadcastable(lookup_df):
        return df.join(broadcast(lookup_df), list(keys), how)
    return salted_join(df if stored else checkpoint(df), lookup_df, keys, how)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join, salting each hot key to spread its rows over as many tasks as needed.

    Only the lookup rows of hot keys are replicated. Salts are based on row position, so exact
    duplicates are spread too. ``df`` must therefore come from files or a checkpoint, where a
    retried task reads rows in the same order. ``how`` is ``inner``, ``left`` or ``left_semi``.
    """
    hot_keys = _find_hot_keys(df, keys)
    if hot_keys is None:
        return df.join(lookup_df, list(keys), how)

    def with_salt_count(frame: DataFrame) -> DataFrame:
        typed_keys = [col(key).cast(df.schema[key].dataType) for key in keys]
        hashed = frame.withColumn("_key", xxhash64(*typed_keys))
        return hashed.join(broadcast(hot_keys), "_key", "left").fillna({"_salts": 1})

    numbered = df.withColumn("_row", monotonically_increasing_id())
    row_salt = pmod(xxhash64("_row"), "_salts")
    all_salts = explode(sequence(lit(0), col("_salts") - 1))
    salted = with_salt_count(numbered).select(*df.columns, row_salt.alias("_salt"))
    replicated = with_salt_count(lookup_df).select(
        *lookup_df.columns, all_salts.alias("_salt")
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def bloom_prefilter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep the rows whose key is in ``keys_df``, plus false positives, without shuffling ``df``.

    A Bloom filter of at most ``_SIEVE_SLOTS`` words is broadcast, regardless of the number of keys.
    The false positive rate is about 1% at ten million keys and rises gradually beyond that.
    """
    return _probe_bloom_filter(df, keys_df, keys).filter("_likely").drop("_likely")


def sparse_join(df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a left ``lookup_join`` for wide rows that rarely match, shuffling only likely matches.

    If the lookup table is too large to broadcast, ``df`` is scanned twice.
    """
    lookup_df = checkpoint(lookup_df)
    if _is_broadcastable(lookup_df):
        return df.join(broadcast(lookup_df), list(keys), "left")
    joined = salted_join(
        checkpoint(bloom_prefilter(df, lookup_df, keys)), lookup_df, keys, "left"
    )
    unmatched = (
        _probe_bloom_filter(df, lookup_df, keys).filter("NOT _likely").drop("_likely")
    )
    return joined.unionByName(unmatched, allowMissingColumns=True)


def find_matching_rows(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the checkpointed ``batch`` and the stored rows that match one of its keys.

    Both sides have few rows per key. A small batch leaves the stored table unshuffled, and a large
    one shuffles only the stored rows that pass ``bloom_prefilter``.
    """
    batch = checkpoint(batch)
    batch_keys = batch.select(*keys)
    if _is_broadcastable(batch_keys):
        return batch, stored.join(broadcast(batch_keys), list(keys), "left_semi")
    # Use an inner join because Spark would push a semi-join below the Bloom filter.
    return batch, bloom_prefilter(stored, batch_keys, keys).join(
        batch_keys.distinct(), list(keys)
    )


def unseen(
    batch: DataFrame, stored: DataFrame, keys: Sequence[str], *, wide: bool = False
) -> DataFrame:
    """Anti-join a checkpointed ``batch`` against ``stored`` to return the rows with new keys.

    Keys are unique on both sides. A small batch leaves the stored table unshuffled, and the
    matching keys are a subset of the batch, hence small too. A large one shuffles only the stored
    keys that pass ``bloom_prefilter``. Set ``wide`` if the rows are much larger than their keys:
    the keys are then joined on their own, and nearly all new rows avoid the shuffle.
    """
    batch_keys = batch.select(*keys)
    stored_keys = stored.select(*keys)
    if _is_broadcastable(batch_keys):
        stored_keys = stored_keys.join(broadcast(batch_keys), list(keys), "left_semi")
        return batch.join(broadcast(stored_keys), list(keys), "left_anti")
    stored_keys = bloom_prefilter(stored_keys, batch_keys, keys)
    if not wide:
        return batch.join(stored_keys, list(keys), "left_anti")
    stored_keys = checkpoint(stored_keys.join(batch_keys, list(keys)))
    if _is_broadcastable(stored_keys):
        return batch.join(broadcast(stored_keys), list(keys), "left_anti")
    false_positives = bloom_prefilter(batch, stored_keys, keys).join(
        stored_keys, list(keys), "left_anti"
    )
    return false_positives.unionByName(
        _probe_bloom_filter(batch, stored_keys, keys)
        .filter("NOT _likely")
        .drop("_likely")
    )


def _probe_bloom_filter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Flag possible matches in ``_likely``, using a Bloom filter of three bits per key.

    All three bits of a key are in the same word.
    """
    key_hash = xxhash64(*[col(key).cast(df.schema[key].dataType) for key in keys])

    def hash_bit(index: int) -> Column:
        position = shiftright(key_hash, 6 * index).bitwiseAND(63).cast("int")
        return call_function("shiftleft", lit(1).cast("bigint"), position)

    slot = shiftright(key_hash, 18).bitwiseAND(_SIEVE_SLOTS - 1).alias("_slot")
    mask = hash_bit(0).bitwiseOR(hash_bit(1)).bitwiseOR(hash_bit(2))
    bloom_filter = keys_df.groupBy(slot).agg(bit_or(mask).alias("_word"))
    probed = df.select("*", slot).join(broadcast(bloom_filter), "_slot", "left")
    might_contain = col("_word").bitwiseAND(mask).eqNullSafe(mask)
    return probed.withColumn("_likely", might_contain).drop("_slot", "_word")


def _get_setting(frame: DataFrame, key: str) -> float:
    return float(frame.sparkSession.conf.get(key, str(_DEFAULTS[key])))


def _is_broadcastable(df: DataFrame) -> bool:
    """Check whether the measured size of a checkpointed table is within the broadcast threshold."""
    size_exprs = [f"{16 + 8 * len(df.columns)}L"] + [
        f"coalesce(octet_length(string(`{field.name}`)), 0)"
        for field in df.schema
        if isinstance(field.dataType, _VARIABLE_WIDTH)
    ]
    [[n_bytes]] = df.selectExpr(f"coalesce(sum({' + '.join(size_exprs)}), 0)").collect()
    return n_bytes <= _get_setting(df, BROADCAST_BYTES_CONF)


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the hash and salt count of each hot key, or ``None`` if there are no hot keys.

    Sampling affects only how rows are distributed, never the join result. A key is hot if it
    exceeds one salt bucket, so there are at most ``_SALT_BUCKETS_PER_TASK`` hot keys per task.
    """
    sampled_keys = df.select(xxhash64(*keys).alias("_key")).sample(
        _get_setting(df, SAMPLE_FRACTION_CONF), 0
    )
    counts, stats = checkpoint_with_aggregates(
        sampled_keys.groupBy("_key").count(),
        total=zeroifnull(F.sum("count")),
        largest=zeroifnull(F.max("count")),
    )
    n_buckets = _SALT_BUCKETS_PER_TASK * shuffle_partitions(df.sparkSession)
    bucket_size = max(stats["total"] / n_buckets, _MIN_SAMPLES_PER_BUCKET)
    if stats["largest"] <= bucket_size:
        return None
    salt_counts = counts.select(
        "_key", ceil(col("count") / bucket_size).alias("_salts")
    )
    return salt_counts.filter(col("_salts") > 1)
