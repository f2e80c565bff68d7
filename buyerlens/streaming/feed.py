"""Shared streaming helpers for reading the feed, deduplicating and starting checkpointed queries."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from buyerlens.schemas import FEED
from buyerlens.session import is_local

# Use RocksDB because the state outgrows the heap. Changelog checkpointing keeps commit cost
# proportional to a batch's changes, and disabling row count tracking saves a lookup per write.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_feed(spark: SparkSession, path: str, files_per_batch: int = 1000) -> DataFrame:
    """Stream feed messages from the Parquet files that arrive under ``path``."""
    options = {"recursiveFileLookup": True, "maxFilesPerTrigger": files_per_batch}
    return spark.readStream.schema(FEED).options(**options).parquet(path)


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by ``keys``, regardless of how late a duplicate arrives.

    No watermark is used, since it would drop late rows and let late duplicates through. The state
    stores only keys, and each micro-batch accesses only its own. Spark's streaming deduplication
    has no map-side step, so each Arrow batch is deduplicated before the shuffle. This prevents a
    burst of redeliveries from skewing a single partition.
    """
    keys = list(keys)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "row", [np.arange(len(batch))]
            )
            first_rows = indexed.group_by(keys, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_rows["row_min"].combine_chunks())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(keys)


def start(
    spark: SparkSession, writer: DataStreamWriter, output: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query that stores its progress and state in ``<output>/checkpoint``.

    With an ``interval`` such as ``"1 minute"``, it runs indefinitely on a processing-time trigger.
    Otherwise it processes all available data and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with _state_defaults(spark):
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{output}/checkpoint"
        )


@contextmanager
def _state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs, which a query copies at startup."""
    defaults = dict(_STATE_DEFAULTS)
    if is_local(spark):
        # Each partition has its own state store, and the default of 200 would overload one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
