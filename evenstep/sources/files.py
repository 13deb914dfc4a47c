"""File utilities for any file system that Spark supports."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from evenstep.session import configured, is_local
from evenstep.sources.tables import write_table

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_WORK_FOLDER_SETTING = "spark.evenstep.workFolder"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())
        self._own_folders: set[str] = set()

    @property
    def is_local(self) -> bool:
        return self._fs.getUri().getScheme() == "file"

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, with scheme and authority, for use outside Hadoop."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """List a folder's entries, excluding those that Spark treats as hidden."""
        if not self.exists(folder):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._path(folder))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make_folder(self, path: str) -> None:
        """Create a folder, raising ``FileExistsError`` if the path already exists."""
        if self.exists(path):
            raise FileExistsError(path)
        self._fs.mkdirs(self._path(path))
        self._own_folders.add(path)

    def made(self, path: str) -> bool:
        """Return whether this instance created the folder and is therefore allowed to delete it."""
        return path in self._own_folders

    def make_parents(self, path: str) -> None:
        self._fs.mkdirs(self._path(path).getParent())

    def discard(self, path: str) -> None:
        """Delete a folder created by this instance; raise ``PermissionError`` for other paths."""
        if path not in self._own_folders:
            raise PermissionError(f"{path} was not made by this run")
        self._own_folders.remove(path)
        self._fs.delete(self._path(path), True)

    def rename(self, source: str, target: str) -> None:
        if self.exists(target):
            raise FileExistsError(target)
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")
        if source in self._own_folders:
            self._own_folders.remove(source)
            self._own_folders.add(target)

    def write_text(self, path: str, text: str) -> None:
        """Write text to a new file, failing if it already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def set_modified(self, path: str, epoch_ms: int) -> None:
        self._fs.setTimes(self._path(path), epoch_ms, -1)


def work_folder(spark: SparkSession, prefix: str) -> str:
    """A fresh path under the shared folder that ``spark.checkpoint.dir`` names.

    Only a local session may leave that setting out; it then gets a temporary folder.
    """
    root = spark.conf.get(_WORK_FOLDER_SETTING, None) or _get_shared_folder(spark)
    if not root:
        if not is_local(spark):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="evenstep-")
        spark.conf.set(_WORK_FOLDER_SETTING, root)
    return f"{root}/{prefix}-{uuid.uuid4().hex}"


def _get_shared_folder(spark: SparkSession) -> str | None:
    root = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    return root and f"{root.rstrip('/')}/evenstep"


@contextmanager
def work_scope(spark: SparkSession) -> Iterator[None]:
    """Place a ``with`` block's work folders under a new parent folder that is deleted on exit.

    Results may depend on intermediate tables, so they must be written inside the block.
    """
    if not (_get_shared_folder(spark) or is_local(spark)):
        yield
        return
    folder = work_folder(spark, "run")
    fs = FileSystem(spark, folder)
    fs.make_folder(folder)
    try:
        with configured(spark, {_WORK_FOLDER_SETTING: folder}):
            yield
    finally:
        fs.discard(folder)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Truncate lineage by writing a table to the shared folder, which survives executor loss."""
    return write_table(df, work_folder(df.sparkSession, prefix))


class WorkTables:
    """Manages a job's intermediate tables in the shared folder.

    As a context manager, it deletes any remaining tables on exit. Shuffle files are cleaned up as
    soon as each table is written, so disk usage does not accumulate across the job's steps.
    """

    def __init__(self, spark: SparkSession, prefix: str) -> None:
        self._spark = spark
        self._purpose = prefix
        self._files = FileSystem(spark, work_folder(spark, prefix))
        self._paths: dict[DataFrame, str] = {}

    def store(self, df: DataFrame) -> DataFrame:
        """Write an intermediate table and return a DataFrame that reads it."""
        path = work_folder(self._spark, self._purpose)
        self._files.make_folder(path)
        try:
            with configured(self._spark, _SHUFFLE_CLEANUP_CONF):
                table = write_table(df, f"{path}/rows")
        except Exception:
            self._files.discard(path)
            raise
        self._paths[table] = path
        return table

    def keep(self, table: DataFrame) -> DataFrame:
        """Exclude a stored table from cleanup so that the job's result can still read it."""
        del self._paths[table]
        return table

    def release(self, table: DataFrame) -> None:
        """Delete a stored table that is no longer needed."""
        self._files.discard(self._paths.pop(table))

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        for table in list(self._paths):
            self.release(table)
