"""Replay a recorded table as a stream, one delivery per micro-batch."""

from __future__ import annotations

import time
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_millis

from evenstep.functions.epoch import quotient
from evenstep.session import configured, parallelism, scoped_partition_sizing
from evenstep.sources.files import FileSystem, work_folder

_MIN_ROWS_PER_FILE = 50_000

# With one open writer per batch, a task can write its rows without sorting them. This matters when
# the input is not splittable, such as a single large row group.
_WRITER_OPTIONS = {"spark.sql.maxConcurrentOutputFileWriters": 16}


class Replay:
    """Replays ``df`` as a file stream, batched by an integer column (``batch_no`` by default).

    Spark's file source reads a fixed number of files per micro-batch, oldest first. Batches
    (deliveries) therefore get increasing modification times and are padded with empty files to the
    same file count. Each can still span multiple files, and is written and read in parallel without
    a shuffle.

    Use it as a context manager so that the temporary copy of the data is deleted on exit.
    """

    def __init__(self, df: DataFrame, batch_col: Column | None = None) -> None:
        self._spark = df.sparkSession
        self._schema = df.schema
        self._folder = work_folder(self._spark, "replay")
        self._files = FileSystem(self._spark, self._folder)
        self._files.make_folder(self._folder)
        self._files.make_folder(f"{self._folder}/inbox")
        batch_number = col("batch_no") if batch_col is None else batch_col
        batched_df = df.withColumn("delivery", batch_number.cast("bigint"))
        batch_sizes = batched_df.groupBy("delivery").count()
        max_batch_rows, total_rows = batch_sizes.agg(
            F.max("count"), F.sum("count")
        ).first()
        self.largest_delivery = max_batch_rows or 0
        # A task with more batches than the open writer limit falls back to sorting its remaining rows.
        with scoped_partition_sizing(self._spark, total_rows or 0), configured(
            self._spark, _WRITER_OPTIONS
        ):
            self._waiting = self._record(batched_df)
        self._files_per_delivery = max(map(len, self._waiting.values()), default=1)
        self._stamp_ms = int(time.time() * 1000)
        self.delivery_count = len(self._waiting)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._files.discard(self._folder)

    def stream(self) -> DataFrame:
        """Return a stream of the released batches, including those released while it runs."""
        return (
            self._spark.readStream.schema(self._schema)
            .option("maxFilesPerTrigger", self._files_per_delivery)
            .option("maxCachedFiles", 0)
            .option("recursiveFileLookup", True)
            .parquet(f"{self._folder}/inbox")
        )

    def release(self, count: int | None = None) -> Self:
        """Release the next ``count`` batches to the stream, or all remaining ones by default."""
        for batch in list(self._waiting)[:count]:
            folder, data_files = f"{self._folder}/waiting/{batch}", self._waiting.pop(
                batch
            )
            padding = [
                f"padding-{n}"
                for n in range(self._files_per_delivery - len(data_files))
            ]
            for name in padding:
                self._files.write_text(f"{folder}/{name}", "")
            self._stamp_ms += 1000
            for name in data_files + padding:
                self._files.set_modified(f"{folder}/{name}", self._stamp_ms)
            self._files.rename(folder, f"{self._folder}/inbox/{batch}")
        return self

    def release_half(self) -> Self:
        """Release the first half of the batches, rounding up."""
        return self.release((self.delivery_count + 1) // 2)

    def _record(self, batched_df: DataFrame) -> dict[str, list[str]]:
        """Write one partition folder per batch and return each folder's files, in batch order."""
        staging_path = f"{self._folder}/waiting"
        rows_per_file = max(
            _MIN_ROWS_PER_FILE, self.largest_delivery // parallelism(self._spark)
        )
        writer = batched_df.write.option("maxRecordsPerFile", rows_per_file)
        writer.parquet(staging_path, partitionBy="delivery")
        folders = sorted(
            self._files.names(staging_path),
            key=lambda name: int(name.partition("=")[2]),
        )
        return {
            folder: self._files.names(f"{staging_path}/{folder}") for folder in folders
        }


def by_time(df: DataFrame, timestamp_col: str, batch_count: int) -> Column:
    """Return a batch number column that splits ``df`` into ``batch_count`` equal time ranges."""
    millis = unix_millis(timestamp_col)
    first_ms, last_ms = (
        bound or 0 for bound in df.agg(F.min(millis), F.max(millis)).first()
    )
    return quotient(millis - first_ms, (last_ms - first_ms) // batch_count + 1)
