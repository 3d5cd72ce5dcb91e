"""A persistent Parquet table with exactly-once appends of streaming micro-batches."""

import re

from pyspark.sql import DataFrame, SparkSession

from riskloom import storage
from riskloom.functions.frames import create_local_dataframe
from riskloom.sources.sinks import is_write_complete, write_table

BATCHES_PER_MERGE = 32


class BatchTable:
    """A table stored as one directory per micro-batch or per compacted range of batches.

    Readers skip incomplete writes and directories superseded by a compaction. A writer compacts
    only the batches it wrote itself, and defers deleting them until the next compaction so that
    in-flight reads can finish.
    """

    def __init__(self, spark: SparkSession, output_dir: str, name: str) -> None:
        self.spark = spark
        self.folder = storage.join(output_dir, name)
        self._single, self._merged = [], []

    def append(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch idempotently: a replayed batch overwrites its previous output."""
        committed_ids = [
            written_id for written_id in self._single if written_id < batch_id
        ]
        if len(committed_ids) >= BATCHES_PER_MERGE:
            combined_df = self.spark.read.schema(batch_df.schema).parquet(
                *map(self._path, committed_ids)
            )
            write_table(
                combined_df.hint("rebalance"),
                self._path(committed_ids[0], committed_ids[-1]),
            )
            for compacted_id in self._merged:
                storage.remove_owned_folder(self.spark, self._path(compacted_id))
            self._merged, committed_ids = committed_ids, []
        write_table(batch_df, self._path(batch_id))
        self._single = [*committed_ids, batch_id]

    def read(self, schema: str) -> DataFrame:
        """Read all fully written batches."""
        batch_ranges = [
            tuple(map(int, re.findall(r"\d+", name)))
            for name in storage.children(self.spark, self.folder)
        ]
        paths, last_batch_id = [], -1
        for batch_range in sorted(
            filter(None, batch_ranges), key=lambda bounds: (bounds[0], -bounds[-1])
        ):
            if batch_range[0] > last_batch_id and is_write_complete(
                self.spark, self._path(*batch_range)
            ):
                paths.append(self._path(*batch_range))
                last_batch_id = batch_range[-1]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_local_dataframe(self.spark, [], schema)
        )

    def _path(self, *batch_range: int) -> str:
        return storage.join(
            self.folder,
            f"batch-{'-'.join(f'{batch_id:012d}' for batch_id in batch_range)}.parquet",
        )
