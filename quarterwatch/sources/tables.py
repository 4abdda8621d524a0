"""Parquet tables with atomic commits.

Overwriting a directory in place leaves partial data if the job fails. Instead, each snapshot is written
to a new directory and committed by swapping a small pointer file. A table supports one writer at
a time. Old snapshots are retained, so active readers are unaffected.
"""

import json
import uuid
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quarterwatch.sources import catalog
from quarterwatch.sources.filesystem import Location

_POINTER_FILE = "_current.json"
_FOLDER_PREFIX = "data-"
# Zstandard compresses each page separately. Parquet's default 20,000-row page is too small for measures to repeat.
_COMPRESSION_OPTIONS = {
    "parquet.page.row.count.limit": str(2**18),
    "parquet.compression.codec.zstd.level": "6",
}
# Directories written by this process, which are the only ones it may delete.
_own_folders: set[str] = set()


@dataclass(frozen=True)
class Version:
    """Snapshot metadata stored in the pointer file. ``number`` increments each time the table is published."""

    number: int = 0
    folder: str | None = None
    schema: dict | None = None
    bucketing: dict | None = None
    run_id: str | None = None
    sql_name: str | None = None


class SnapshotTable:
    """A table written as full snapshots. Once written with a ``sql_name``, that view tracks the latest snapshot."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        sql_name: str | None = None,
        comment: str = "",
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self._sql_name = sql_name
        self._comment = comment

    def version(self) -> Version:
        """Return the current version, or version 0 if nothing has been published."""
        pointer = self._pointer()
        return (
            Version(**json.loads(pointer.read_text()))
            if pointer.exists()
            else Version()
        )

    def exists(self) -> bool:
        return self._pointer().exists()

    def run_id(self) -> str | None:
        """Return the ID of the run that wrote the current snapshot."""
        return self.version().run_id

    def bucketing(self) -> catalog.Bucketing | None:
        return self.contents().bucketing

    def contents(self) -> catalog.ParquetFolder:
        version = self.version()
        if not version.number:
            raise FileNotFoundError(f"No table has been published at {self.path}")
        return self._contents_of(version)

    def read(self) -> DataFrame:
        return catalog.read_folder(self.spark, self.contents())

    def create(self, schema: StructType) -> None:
        """Create an empty table with the given schema if it does not exist."""
        if not self.exists():
            initial_version = Version(1, _folder_name(1), schema.jsonValue())
            Location(self.spark, self._contents_of(initial_version).path).make_folder()
            _own_folders.add(self._contents_of(initial_version).path)
            self._pointer().replace_text(json.dumps(asdict(initial_version)))

    def replace(
        self,
        df: DataFrame,
        bucketing: catalog.Bucketing | None = None,
        run_id: str | None = None,
        verify: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Publish a new snapshot. ``bucketing`` lets readers group and join on the bucket column without a shuffle.

        ``verify`` is called with the written data and can raise to abort the commit.
        """
        old = self.version()
        layout = df.schema.jsonValue(), bucketing and asdict(bucketing)
        new = Version(
            old.number + 1,
            _folder_name(old.number + 1),
            *layout,
            run_id,
            self._sql_name or old.sql_name,
        )
        snapshot = self._contents_of(new)
        if bucketing:
            catalog.write_bucketed(df, snapshot.path, bucketing, _COMPRESSION_OPTIONS)
        else:
            df.write.parquet(snapshot.path)
        _own_folders.add(snapshot.path)
        if verify:
            verify(catalog.read_folder(self.spark, snapshot))
        # Update the view before the pointer. A failure in between leaves the table uncommitted, so it is rebuilt.
        if new.sql_name:
            catalog.create_view(self.spark, new.sql_name, snapshot, self._comment)
        self._pointer().replace_text(json.dumps(asdict(new)))

    def unused_folders(self) -> list[str]:
        """Return the directories of superseded snapshots and uncommitted writes."""
        current = self.version().folder
        names = Location(self.spark, self.path).child_names()
        return [
            f"{self.path}/{name}"
            for name in names
            if name.startswith(_FOLDER_PREFIX) and name != current
        ]

    def expire(self) -> None:
        """Delete unused directories written by this process. Call only when they have no active readers.

        Directories from other runs are left to the storage retention policy.
        """
        for folder in _own_folders.intersection(self.unused_folders()):
            Location(self.spark, folder).remove()
            _own_folders.remove(folder)

    def _pointer(self) -> Location:
        return Location(self.spark, f"{self.path}/{_POINTER_FILE}")

    def _contents_of(self, version: Version) -> catalog.ParquetFolder:
        return catalog.ParquetFolder(
            f"{self.path}/{version.folder}",
            StructType.fromJson(version.schema).toNullable(),
            version.bucketing and catalog.Bucketing(**version.bucketing),
        )


def publish(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` and read back the new snapshot."""
    table = SnapshotTable(df.sparkSession, path)
    table.replace(df)
    return table.read()


def append_atomically(df: DataFrame, folder: str, name: str) -> None:
    """Append rows as a new subdirectory that becomes visible to readers and streams only when complete."""
    staging_path = f"{folder}/_{name}-{uuid.uuid4().hex}"
    df.write.parquet(staging_path)
    Location(df.sparkSession, staging_path).move_to_unused(
        Location(df.sparkSession, f"{folder}/{name}")
    )


def discover_tables(
    spark: SparkSession, folder: str, depth: int = 2
) -> Iterator[SnapshotTable]:
    """Yield the table at ``folder`` if there is one, otherwise search up to ``depth`` levels below it."""
    if (table := SnapshotTable(spark, folder)).exists():
        yield table
    elif depth:
        for name in Location(spark, folder).child_names():
            yield from discover_tables(spark, f"{table.path}/{name}", depth - 1)


def _folder_name(version_number: int) -> str:
    return f"{_FOLDER_PREFIX}{version_number:06d}-{uuid.uuid4().hex[:12]}"
