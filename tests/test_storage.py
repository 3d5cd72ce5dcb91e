"""Tests for the shared checkpoint directory, table output and upserts."""

import csv
import json
from types import SimpleNamespace

import pytest

from riskloom import storage

EDGE_CASE_STRINGS = [
    'say "hi"',
    "a,b;c",
    "back\\",
    " padded\t",
    "two\nlines",
    "cr\r\nlf",
    "cr\r",
    "#é😀",
    "null",
]


def read_part_files(table_dir) -> str:
    return "".join(
        part.read_bytes().decode() for part in sorted(table_dir.glob("part-*"))
    )


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_new_folder_uses_configured_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: "hdfs:///shared/1"
    )
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert storage.new_folder(session, "job").startswith("hdfs:///shared/job-")
