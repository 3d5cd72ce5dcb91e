"""Checkpointing and staging on shared storage, and small-file I/O on any Hadoop file system."""

import json
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from datetime import UTC, datetime
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from riskloom.session import configured

# Spark and most other readers skip directories whose names begin with an underscore.
REPLACED_FOLDER = "_replaced"

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Spark's default batch and row group sizes assume small rows. With text or packed arrays, each uses tens of
# megabytes several times over, and executors retain heap and direct buffers once they are allocated.
_SMALL_BATCHES = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.columnarReaderBatchSize": "128",
}
_SMALL_ROW_GROUPS = {
    "parquet.block.size": 256 << 10,
    "parquet.page.size.row.check.min": 1,
}
_BUCKET_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session that names none gets a temporary folder. On a cluster that would put
    data on machines that can vanish, so it is an error.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="riskloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return join(get_checkpoint_dir(spark), f"{purpose}-{uuid.uuid4().hex}")


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage so the result survives executor loss."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def stage_parquet(frame: DataFrame, purpose: str) -> DataFrame:
    """Like :func:`materialize`, but write Parquet, for large tables whose readers need only a subset.

    Uses a new staging directory, which is deleted when the application exits.
    """
    spark = frame.sparkSession
    staging_dir = new_folder(spark, purpose)
    frame.write.parquet(staging_dir)
    fs, hadoop_path = _resolve_hadoop_path(spark, staging_dir)
    fs.deleteOnExit(hadoop_path)
    return spark.read.schema(frame.schema).parquet(staging_dir)


@contextmanager
def staged_briefly(frame: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like :func:`stage_parquet`, but tuned for large rows. The staging directory is deleted on context exit."""
    spark = frame.sparkSession
    staging_dir = new_folder(spark, purpose)
    try:
        frame.write.options(**_SMALL_ROW_GROUPS).parquet(staging_dir)
        yield spark.read.schema(frame.schema).parquet(staging_dir)
    finally:
        remove_owned_folder(spark, staging_dir)


def stage_buckets(
    frames: Iterable[DataFrame], purpose: str, key: str, num_buckets: int
) -> DataFrame:
    """Stage DataFrames with large rows in turn into one bucketed table, so grouping by ``key`` needs no shuffle."""
    frames = list(frames)
    spark = frames[0].sparkSession
    table_name = f"riskloom_{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, new_folder(spark, purpose))
    staging_dir = fs.makeQualified(hadoop_path).toString()
    try:
        for frame in frames:
            frame.write.bucketBy(num_buckets, key).saveAsTable(
                table_name, "parquet", "append", path=staging_dir, **_SMALL_ROW_GROUPS
            )
        _BUCKET_FOLDERS[staged_df := spark.table(table_name)] = staging_dir
        return staged_df
    finally:
        # The table is external, so its files and the returned DataFrame remain usable after the drop.
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
        fs.deleteOnExit(hadoop_path)


def release_buckets(staged_df: DataFrame) -> None:
    """Delete the files behind a DataFrame from :func:`stage_buckets`. It cannot be read afterwards."""
    remove_owned_folder(staged_df.sparkSession, _BUCKET_FOLDERS.pop(staged_df))


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily make Spark delete shuffle files when a query ends instead of waiting for garbage collection."""
    return configured(spark, {_SHUFFLE_CLEANUP: "true"})


def small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily reduce the Parquet reader and Arrow batch sizes for large rows."""
    return configured(spark, _SMALL_BATCHES)


def join(folder: str, *names: str) -> str:
    """Append path segments to a directory path or URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def walk_files(spark: SparkSession, path: str) -> Iterator[tuple[str, str, int]]:
    """Recursively yield the URI, relative path and size of every file at or under a path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    root = fs.makeQualified(hadoop_path).toUri().getRawPath()
    files = fs.listFiles(hadoop_path, True)
    while files.hasNext():
        status = files.next()
        uri = status.getPath().toUri().toString()
        yield uri, uri.partition(root)[2] or uri[uri.rindex("/") :], status.getLen()


def write_folder(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Call ``write`` to create a directory at the path, backing up and replacing any existing one.

    The existing directory stays in place until the new one is complete, so ``write`` may read it and a
    failed write leaves it usable. It is then moved under the sibling :data:`REPLACED_FOLDER` directory.
    """
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        write(str(path))
        return
    parent = fs.makeQualified(hadoop_path).getParent().toString()
    attempt_dir = join(
        parent,
        REPLACED_FOLDER,
        f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}",
    )
    backup_dir = join(attempt_dir, hadoop_path.getName())
    write(staging_dir := f"{backup_dir}.incoming")
    _rename(spark, path, backup_dir)
    _rename(spark, staging_dir, path)


def _rename(spark: SparkSession, source: str, target: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, source)
    if not fs.rename(hadoop_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"Could not move {source} to {target}")


def remove_owned_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a directory that the caller wrote during this run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.delete(hadoop_path, True)


def save_bytes(spark: SparkSession, path: str, content: bytes) -> str:
    """Write a small file and return its fully qualified URI."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()
    return fs.makeQualified(hadoop_path).toUri().toString()


def save_json(spark: SparkSession, path: str, document: object) -> None:
    """Write fitted parameters or a run report as a single JSON file."""
    save_bytes(spark, path, json.dumps(document, ensure_ascii=False, indent=2).encode())


def load_json(spark: SparkSession, path: str):
    """Read a JSON file written by :func:`save_json`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def try_load_json(spark: SparkSession, path: str):
    """Like :func:`load_json`, but return ``None`` if the file is missing or malformed (e.g. partially written)."""
    try:
        return load_json(spark, path)
    except (FileNotFoundError, ValueError):
        return None
