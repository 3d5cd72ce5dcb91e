"""Increase parallelism for expensive per-row work when the input is a few unsplittable files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.functions.sql import ident


def spread(
    frame: DataFrame, keys: Sequence[str] = (), source: DataFrame | None = None
) -> DataFrame:
    """Repartition by ``keys``, or round-robin, if the input scan would leave at least half the cores idle.

    ``source`` is the scan to inspect and defaults to ``frame``. Inputs with many files, as large
    datasets have, are returned unchanged without a shuffle.
    """
    parallelism = frame.sparkSession.sparkContext.defaultParallelism
    if frame.isStreaming or not _is_underpartitioned(
        frame if source is None else source, parallelism
    ):
        return frame
    return frame.repartition(parallelism, *map(ident, keys))


def _is_underpartitioned(source: DataFrame, parallelism: int) -> bool:
    # Use _jdf to avoid copying the file paths to Python; Spark already holds them in the JVM.
    if not 0 < len(source._jdf.inputFiles()) <= parallelism / 2:
        return False
    splits = source.selectExpr("spark_partition_id() AS split")
    # A Parquet split is empty unless it contains a row group. Counting non-empty splits reads no column data.
    return (
        splits.rdd.getNumPartitions() <= parallelism / 2
        or splits.distinct().count() <= parallelism / 2
    )
