"""Append-only Parquet tables with one ``batch=N`` partition per write.

The schema file is written last and acts as the commit marker, so partial writes are invisible to readers and rerunning
a batch is idempotent. A table supports one writer at a time; compaction may run concurrently with it.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelfit.functions.columns import named, union_all
from panelfit.operators.bloom import bloom_anti_join
from panelfit.sources.folders import Folder, new_data_folder

_SNAPSHOT_SUFFIX = "-whole"
_SCHEMA_FILE = "_schema.json"


@dataclass(frozen=True)
class BatchStore:
    """A batch-partitioned table with optional merge-on-read upserts.

    Without a ``key``, reads return the rows of all batches. With one, they return all rows from the latest batch that
    contains each key. Key columns must not be null.

    New batches are written with the Parquet codec ``compression``, which defaults to the session's.
    """

    spark: SparkSession
    location: str
    key: Sequence[str] = ()
    compression: str | None = None

    def last(self) -> int:
        """Return the latest committed batch number, or -1 if there is none."""
        return next((batch for batch, _ in self._newest_first()), -1)

    def exists(self) -> bool:
        return self.last() >= 0

    def write(
        self, df: DataFrame, batch: int | None = None, whole: bool = False
    ) -> int:
        """Write ``df`` as ``batch`` (the next one by default), unless that batch is already committed.

        If ``whole`` is true, the batch is a full snapshot that supersedes all earlier batches.
        """
        batch = self.last() + 1 if batch is None else batch
        if not self._written(batch):
            self._save(df, batch, whole)
        return batch

    def read(self, through: int | None = None, wide: bool = False) -> DataFrame:
        """Read the current table, or the table as of batch ``through``.

        Set ``wide`` when rows are large enough to justify an extra pass over the keys. This avoids shuffling the newest
        batch and the rows of the oldest batch that a Bloom filter shows have not been superseded.
        """
        folders = [folder for _, folder in self._newest_first(through)]
        if not folders:
            raise FileNotFoundError(f"no table is stored at {self.location}")
        df = self._reader(folders[0]).parquet(*folders)
        if not self.key or len(folders) == 1:
            return df
        reader = self._reader(folders[0]).option("basePath", Folder(self.location).uri)
        updates_df, columns, parts = (
            reader.parquet(*folders[:-1]),
            list(map(named, df.columns)),
            [],
        )
        if wide:
            newest, *folders, oldest = folders
            parts += [
                reader.parquet(newest),
                bloom_anti_join(reader.parquet(oldest), updates_df.select(*self.key)),
            ]
        if folders:
            latest_batch_df = updates_df.groupBy(*self.key).agg(
                F.max("batch").alias("_latest")
            )
            joined_df = reader.parquet(*folders).join(
                latest_batch_df, list(self.key), "left"
            )
            parts.append(
                joined_df.where(F.col("batch") == F.coalesce("_latest", "batch"))
            )
        return union_all(part.select(*columns) for part in parts)

    def read_batch(self, batch: int) -> DataFrame:
        return self._reader(folder := self.folder_of(batch)).parquet(folder)

    def folder_of(self, batch: int) -> str:
        return self._written(batch)[0]

    def compact(self) -> None:
        """Rewrite the table as a single snapshot so that readers can skip earlier batches."""
        batch = self.last()
        self._save(self.read(batch).hint("rebalance"), batch, whole=True)

    def _reader(self, folder: str) -> DataFrameReader:
        return self.spark.read.schema(
            StructType.fromJson(json.loads(Folder(folder).read_text(_SCHEMA_FILE)))
        )

    def _save(self, df: DataFrame, batch: int, whole: bool) -> None:
        folder = Folder(
            f"{self.location}/batch={batch}/{new_data_folder()}{_SNAPSHOT_SUFFIX * whole}"
        )
        df.write.parquet(folder.uri, compression=self.compression)
        folder.write_text(_SCHEMA_FILE, df.schema.json())

    def _newest_first(self, through: int | None = None) -> Iterator[tuple[int, str]]:
        partitions = [
            name.partition("=") for name in Folder(self.location).subfolders()
        ]
        for batch in sorted(
            (int(value) for column, _, value in partitions if column == "batch"),
            reverse=True,
        ):
            if (through is None or batch <= through) and (
                committed_paths := self._written(batch)
            ):
                yield batch, committed_paths[-1]
                if committed_paths[-1].endswith(_SNAPSHOT_SUFFIX):
                    return

    def _written(self, batch: int) -> list[str]:
        """Return the committed paths of a batch: the original write first, then any compacted snapshot."""
        folder = Folder(f"{self.location}/batch={batch}")
        names = [
            name
            for name in folder.subfolders()
            if folder.exists(f"{name}/{_SCHEMA_FILE}")
        ]
        return [
            f"{folder.uri}/{name}"
            for name in sorted(names, key=lambda name: name.endswith(_SNAPSHOT_SUFFIX))
        ]
