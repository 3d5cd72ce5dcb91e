"""Test that the corpus pipeline stages keep memory usage bounded."""

import numpy as np
import pyarrow.parquet as pq

from riskloom import storage
from riskloom.llm.corpus import map_batches
from riskloom.llm.sharded_counts import (
    ShardedCounts,
    _merge_pieces,
    encode_count_pieces,
)
from tests.support import column


def test_large_shard_round_trips_with_small_rows_and_row_groups(spark):
    rng = np.random.default_rng(0)
    keys = np.unique(rng.integers(-(2**63), 2**63, 500_000))
    counts = [keys, rng.integers(0, 4, len(keys)), rng.integers(1, 9, len(keys))]
    stored = ShardedCounts.store(
        [spark.createDataFrame(encode_count_pieces(counts, 1))], 1
    )

    assert np.array_equal(_merge_pieces(stored.pieces.toArrow()), counts)
    (footer,) = (
        pq.read_metadata(path.removeprefix("file://"))
        for path in stored.pieces.inputFiles()
    )
    assert (
        max(footer.row_group(i).total_byte_size for i in range(footer.num_row_groups))
        < 512 << 10
    )


def test_small_batches_limits_arrow_batch_size_and_restores_config(spark):
    texts_df = spark.range(0, 200, 1, 1).selectExpr(
        "rpad(string(id), 100000, ' x') AS text"
    )
    original_value = spark.conf.get(
        conf_key := "spark.sql.execution.arrow.maxBytesPerBatch"
    )
    with storage.small_batches(spark):
        batch_sizes = column(
            map_batches(
                texts_df,
                lambda batches: ({"n": [len(batch)]} for batch in batches),
                "n int",
            ),
            "n",
        )
    assert sum(batch_sizes) == 200 and max(batch_sizes) < 50
    assert spark.conf.get(conf_key) == original_value
