"""Shared streaming utilities for starting checkpointed queries and exact deduplication."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from riskloom import storage

# Process all available data in bounded micro-batches, then stop. Pass {"processingTime": "1 minute"}
# to a job to keep it running instead.
AVAILABLE_NOW_TRIGGER = {"availableNow": True}

_STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
# A query copies the session configuration on startup, so only one may start at a time.
_QUERY_START_LOCK = Lock()


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    output_dir: str,
    trigger: Mapping,
    large_state: bool = False,
) -> StreamingQuery:
    """Start a streaming query, resuming from the checkpoint in ``output_dir`` if one exists.

    Set ``large_state`` when state grows with the data. It is then kept in RocksDB instead of on the
    executor heap, unless the session configures another state store provider.
    """
    writer = writer.option(
        "checkpointLocation", storage.join(output_dir, "checkpoint")
    ).trigger(**trigger)
    with _QUERY_START_LOCK:
        if not large_state or spark.conf.get(_STATE_PROVIDER_KEY, None) is not None:
            return writer.start()
        spark.conf.set(_STATE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
        try:
            return writer.start()
        finally:
            spark.conf.unset(_STATE_PROVIDER_KEY)


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Keep the first row per key, however late duplicates arrive. The state store holds only the keys.

    Streaming ``dropDuplicates`` shuffles every row for a key to one task, so each Arrow batch is
    deduplicated map-side first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key_codes = (
                batch.column(key)
                .dictionary_encode(null_encoding="encode")
                .indices.to_numpy()
            )
            yield batch.take(np.unique(key_codes, return_index=True)[1])

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )


def ensure_parallelism(batch: DataFrame) -> DataFrame:
    """Repartition a micro-batch that has too few partitions to use the cluster's cores."""
    parallelism = batch.sparkSession.sparkContext.defaultParallelism
    return (
        batch.repartition(parallelism)
        if batch.rdd.getNumPartitions() <= parallelism / 2
        else batch
    )


@contextmanager
def cached(batch: DataFrame) -> Iterator[None]:
    """Temporarily cache a micro-batch for multiple outputs. Lost blocks are recomputed from the source files."""
    batch.persist()
    try:
        yield
    finally:
        batch.unpersist()
