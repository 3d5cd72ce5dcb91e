"""A persistent Parquet table with upserts, for clusters that have no table format installed."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from riskloom import storage
from riskloom.functions.frames import aggregate, project, create_local_dataframe
from riskloom.functions.sql import ident, literal
from riskloom.schema import to_ddl
from riskloom.sources.sinks import is_write_complete, write_table

CHANGES_PER_SNAPSHOT = 32


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table stored as numbered versions, each holding changed rows or a full snapshot.

    An upsert writes only the changed rows. Readers merge the latest snapshot with subsequent changes
    and ignore incomplete versions, so an interrupted write leaves the table usable and rewriting a
    version is idempotent. By default the merge keeps the latest row per key; ``combine`` overrides
    the aggregate expression per column. Versions before the latest snapshot are no longer read.
    A writer deletes its own superseded versions one snapshot later, when their readers have finished.
    """

    spark: SparkSession
    folder: str
    schema: Mapping[str, str]
    keys: Sequence[str]
    combine: Mapping[str, str] | None = None
    _live: list[str] = field(default_factory=list, init=False, repr=False)
    _superseded: list[str] = field(default_factory=list, init=False, repr=False)

    def version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        version_dirs = self._live_names()
        return int(version_dirs[-1].partition("-")[0]) if version_dirs else -1

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        version_dirs = self._live_names()
        df = self._scan(version_dirs)
        if len(version_dirs) > 1:
            agg_exprs = {
                name: f"max_by({ident(name)}, _version)"
                for name in self.schema
                if name not in self.keys
            }
            df = aggregate(df, self.keys, agg_exprs | dict(self.combine or {}))
        return project(df, self.schema)

    def unmerged(self) -> DataFrame:
        """Return the stored rows without merging by key, which is enough to find a column's min or max."""
        return project(self._scan(self._live_names()), self.schema)

    def upsert(self, df: DataFrame, version: int) -> None:
        """Write one row per changed key, and compact into a snapshot once enough versions accumulate."""
        self._live.append(self._write(df, version, "change"))
        if len(self._live_names()) > CHANGES_PER_SNAPSHOT:
            self.replace(self.read(), version)

    def replace(self, df: DataFrame, version: int) -> None:
        """Overwrite the table with a new snapshot."""
        snapshot_path = self._write(df, version, "snapshot")
        for path in self._superseded:
            storage.remove_owned_folder(self.spark, path)
        self._superseded[:], self._live[:] = set(self._live) - {snapshot_path}, [
            snapshot_path
        ]

    def _write(self, df: DataFrame, version: int, version_type: str) -> str:
        cast_exprs = {
            name: f"cast({ident(name)} AS {column_type})"
            for name, column_type in self.schema.items()
        }
        versioned_df = project(df, [], cast_exprs | {"_version": literal(version)})
        path = storage.join(self.folder, f"{version:012d}-{version_type}.parquet")
        write_table(versioned_df, path)
        return path

    def _live_names(self) -> list[str]:
        """List the latest snapshot and subsequent changes. A version's snapshot sorts after its change."""
        version_dirs = []
        for name in reversed(storage.children(self.spark, self.folder)):
            if is_write_complete(self.spark, storage.join(self.folder, name)):
                version_dirs.append(name)
                if name.endswith("snapshot.parquet"):
                    break
        return version_dirs[::-1]

    def _scan(self, version_dirs: Sequence[str]) -> DataFrame:
        schema = to_ddl({**self.schema, "_version": "bigint"})
        if not version_dirs:
            return create_local_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(
            *(storage.join(self.folder, name) for name in version_dirs)
        )
