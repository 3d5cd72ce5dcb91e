"""Save and load a fitted model's arrays on any file system that Spark can write to."""

import io

import numpy as np
from pyspark.sql import SparkSession

from riskloom import storage
from riskloom.functions.frames import create_local_dataframe
from riskloom.sources.sinks import read_table, write_table

_TABLE = "arrays.parquet"
_ROW_BYTES = 1 << 19


def save_arrays(spark: SparkSession, directory: str, **arrays: np.ndarray) -> None:
    """Write named arrays of bounded size as a NumPy archive, chunked across the rows of a table."""
    archive = io.BytesIO()
    np.savez_compressed(archive, **arrays)
    content = archive.getvalue()
    rows = [
        (start, content[start : start + _ROW_BYTES])
        for start in range(0, len(content), _ROW_BYTES)
    ]
    write_table(
        create_local_dataframe(spark, rows, "start bigint, content binary"),
        storage.join(directory, _TABLE),
    )


def load_arrays(spark: SparkSession, directory: str) -> dict[str, np.ndarray]:
    """Load the arrays written by :func:`save_arrays`, without using pickle."""
    rows = read_table(spark, storage.join(directory, _TABLE)).toArrow().sort_by("start")
    with np.load(io.BytesIO(b"".join(rows["content"].to_pylist()))) as archive:
        return dict(archive)
