"""Output tables with atomic overwrites.

Each write goes to a new ``write=...`` subfolder and is committed by swapping the ``_current.json`` pointer. Readers
never see a partial write, and a job that fails midway leaves the table unchanged. Nothing is ever deleted: old
subfolders can be left to the storage's retention policy.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelfit.functions.columns import named
from panelfit.sources.folders import Folder, new_data_folder

POINTER_FILE = "_current.json"

# RFC 4180 quoting, with whitespace and line breaks preserved.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


@dataclass(frozen=True)
class StoredTable:
    """A Parquet or CSV table at ``location``.

    With ``by_category``, the table is partitioned by ``category_column`` into ``category=...`` folders.
    """

    spark: SparkSession
    location: str
    by_category: bool = False
    file_format: str = "parquet"
    category_column: str = "thg_category"

    def exists(self) -> bool:
        return Folder(self.location).exists(POINTER_FILE)

    def read(self, category: str | None = None) -> DataFrame:
        """Read the current version of the table, optionally filtered to one category."""
        if not self.exists():
            raise FileNotFoundError(f"no table is stored at {self.location}")
        metadata = json.loads((folder := Folder(self.location)).read_text(POINTER_FILE))
        schema = StructType.fromJson(metadata["schema"])
        columns = list(map(named, schema.names))
        if metadata["by_category"]:
            schema.add("category", "string")
        reader = (
            self.spark.read.format(metadata["format"])
            .options(**_get_format_options(metadata["format"]))
            .schema(schema)
        )
        df = reader.load(f"{folder.uri}/{metadata['folder']}")
        if category is not None:
            filter_column = (
                "category"
                if metadata["by_category"] and category
                else self.category_column
            )
            df = df.where(F.col(filter_column) == category)
        return df.select(*columns)

    def replace(self, rows: DataFrame) -> StoredTable:
        """Atomically overwrite the table with ``rows``."""
        folder = Folder(self.location)
        data_folder = new_data_folder()
        writer = rows.write
        if self.by_category:
            writer = rows.withColumn(
                "category", F.col(self.category_column)
            ).write.partitionBy("category")
        writer.format(self.file_format).options(
            **_get_format_options(self.file_format)
        ).save(f"{folder.uri}/{data_folder}")
        metadata = {
            "by_category": self.by_category,
            "format": self.file_format,
            "schema": rows.schema.jsonValue(),
        }
        folder.write_text(
            POINTER_FILE, json.dumps({"folder": data_folder, **metadata}, indent=1)
        )
        return self


def _get_format_options(file_format: str) -> dict[str, str]:
    return CSV_OPTIONS if file_format == "csv" else {}
