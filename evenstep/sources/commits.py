"""Atomic, idempotent writes that are safe to retry after a failure.

Rows are written to a hidden staging folder, which is then renamed into place. Like Spark's own
checkpoints, this requires a file system with atomic renames.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from evenstep.settings import MAX_UNMERGED_CHANGES
from evenstep.sources.files import FileSystem
from evenstep.sources.tables import (
    FILE_FORMATS,
    read_table,
    validate_format,
    write_table,
)


class _NumberedFolders:
    """Base class for tables stored as one ``<label>=<number>`` subfolder per commit."""

    label: str

    def __init__(
        self, spark: SparkSession, path: str, schema: str, table_format: str = "parquet"
    ) -> None:
        if table_format not in FILE_FORMATS:
            raise ValueError(
                f"{path} is kept as folders of files, so it cannot be {table_format}"
            )
        self._spark = spark
        self._format = table_format
        self._path = path.rstrip("/")
        self._schema = schema
        self._files = FileSystem(spark, path)

    def numbers(self) -> list[int]:
        """Return the existing commit numbers in ascending order."""
        parts = (name.partition("=") for name in self._files.names(self._path))
        return sorted(int(number) for label, _, number in parts if label == self.label)

    def prune(self, below: int) -> None:
        """Delete this instance's commits older than ``below``. Commits from other runs are kept."""
        for number in self.numbers():
            if number < below and self._files.made(self._folder(number)):
                self._files.discard(self._folder(number))

    def _folder(self, number: int) -> str:
        return f"{self._path}/{self.label}={number}"

    def _scan(self, numbers: list[int]) -> DataFrame:
        folders = list(map(self._folder, numbers))
        options = FILE_FORMATS[self._format]
        return self._spark.read.load(folders, self._format, self._schema, **options)

    def _commit(self, rows: DataFrame, number: int) -> bool:
        """Write the commit folder unless it already exists, and return whether it was written."""
        if self._files.exists(self._folder(number)):
            return False
        staging_path = f"{self._path}/_staging-{uuid.uuid4().hex}"
        self._files.make_folder(staging_path)
        try:
            rows.write.save(
                staging_path, self._format, "append", **FILE_FORMATS[self._format]
            )
        except Exception:
            self._files.discard(staging_path)
            raise
        self._files.rename(staging_path, self._folder(number))
        return True


class AppendTable(_NumberedFolders):
    """An append-only table with idempotent, numbered appends."""

    label = "append"

    def append(self, rows: DataFrame, number: int) -> bool:
        """Append the rows and return True, or return False if ``number`` is already committed."""
        return self._commit(rows, number)

    def read(self, appends: Sequence[int] | None = None) -> DataFrame:
        """Read the given appends, or all of them by default."""
        return self._scan(self.numbers() if appends is None else list(appends))


class VersionedTable(_NumberedFolders):
    """A table in which each numbered version is a full snapshot.

    Each instance keeps the latest ``retained`` versions it published so slow readers can finish.
    """

    label = "version"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        table_format: str = "parquet",
        retained: int = 10,
    ) -> None:
        if retained < 2:
            raise ValueError("a repeated step needs the version before its own")
        super().__init__(spark, path, schema, table_format)
        self._retained = retained

    def publish(self, rows: DataFrame, number: int) -> DataFrame:
        """Write a version unless it already exists, and return a DataFrame that reads it."""
        if self._commit(rows, number):
            self.prune(below=min(number, *self.numbers()[-self._retained :]))
        return self._scan([number])

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest version, below ``before`` if given; return no rows if there is none."""
        return self._scan(
            [n for n in self.numbers() if before is None or n < before][-1:]
        )


class MergeOnReadTable:
    """A table that merges changes on read, so write cost depends on the size of the change.

    Each change is an append. After ``MAX_UNMERGED_CHANGES`` appends, they are compacted into a
    snapshot, which bounds the number of folders a reader has to open.

    :param merge: associative function that reduces rows of the schema to one row per key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
        table_format: str = "parquet",
    ) -> None:
        self._changes = AppendTable(spark, f"{path}/changes", schema, table_format)
        self._snapshots = VersionedTable(spark, path, schema, table_format, retained=2)
        self._merge = merge
        self._compact_every = MAX_UNMERGED_CHANGES.get(spark)

    def add(self, rows: DataFrame, number: int) -> bool:
        """Upsert the rows and return True, or return False if ``number`` is already committed.

        Commit numbers must increase monotonically.
        """
        snapshot_version = self._folded_through()
        if number <= snapshot_version or not self._changes.append(
            self._merge(rows), number
        ):
            return False
        if number - snapshot_version >= self._compact_every:
            self._snapshots.publish(self.read(), number)
            self._changes.prune(below=snapshot_version + 1)
        return True

    def read(self) -> DataFrame:
        """Return the latest snapshot merged with all subsequent changes."""
        snapshot_version = self._folded_through()
        changes = self._changes.read(
            [n for n in self._changes.numbers() if n > snapshot_version]
        )
        return self._merge(
            self._snapshots.read(before=snapshot_version + 1).unionByName(changes)
        )

    def _folded_through(self) -> int:
        return max(self._snapshots.numbers(), default=-1)


@contextmanager
def staged(
    rows: DataFrame,
    path: str,
    table_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> Iterator[DataFrame]:
    """Write rows to a staging table, yield it, and swap it into ``path`` if the block succeeds.

    With ``partition_by``, only partitions that have new rows are overwritten, one at a time.
    ``rows`` may read from the existing table. Replaced data is backed up under
    ``<path>.before-<token>``. A swap takes two renames and is rolled back if the second fails. The
    backup must be restored manually only if the process crashes between them.
    """
    validate_format(rows, table_format)
    path, token = path.rstrip("/"), uuid.uuid4().hex
    fs = FileSystem(rows.sparkSession, path)
    staging_path = f"{path}.staging-{token}"
    source = f"{staging_path}/table"
    backup = f"{path}.before-{token}"
    fs.make_folder(staging_path)
    try:
        yield write_table(rows, source, list(partition_by), table_format)
        subpaths = [""]
        for _ in partition_by:
            subpaths = [
                f"{subpath}/{name}"
                for subpath in subpaths
                for name in fs.names(source + subpath)
            ]
        for subpath in subpaths:
            _replace_with_rollback(
                fs, source + subpath, path + subpath, backup + subpath
            )
    finally:
        fs.discard(staging_path)


def replace_table(
    rows: DataFrame,
    path: str,
    check: Callable[[DataFrame], None] | None = None,
    table_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Stage the rows, validate them with ``check``, swap them in and return the updated table."""
    with staged(rows, path, table_format, partition_by) as staged_df:
        if check:
            check(staged_df)
    return read_table(rows.sparkSession, path, rows.schema.toDDL(), table_format)


def _replace_with_rollback(
    fs: FileSystem, source: str, target: str, backup: str
) -> None:
    target_exists = fs.exists(target)
    fs.make_parents(backup if target_exists else target)
    if target_exists:
        fs.rename(target, backup)
    try:
        fs.rename(source, target)
    except Exception:
        if target_exists:
            fs.rename(backup, target)
        raise
