"""List, read and write UTF-8 files of any size in parallel, preserving their exact names."""

from __future__ import annotations

import shutil
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import suppress
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelfit.functions.arrays import BATCH_BYTES, to_record_batches
from panelfit.functions.paths import strip_study_prefix
from panelfit.operators.skew import (
    HeavyGroups,
    broadcast_if_small,
    range_partitioned_running_totals,
    semi_join,
)
from panelfit.session import CHUNK_BYTES, GROUP_ROWS, checkpoint, get_task_count
from panelfit.sources.folders import FileEntry, Folder, MultiStudyFolder

FILE_SCHEMA = "path string, size bigint, modified bigint"

_ENTRY_SCHEMA = pa.schema(
    {"path": pa.string(), "size": pa.int64(), "modified": pa.int64()}
)
_READ_AHEAD_BYTES = 1 << 16
_MAX_FILENAME_BYTES = 255


def list_files(spark: SparkSession, location: str, subfolder: str = "") -> DataFrame:
    """Return a snapshot of all files under a folder, or under one ``subfolder``, as ``FILE_SCHEMA`` rows.

    Nested folders are listed on the executors.
    """
    folder = Folder(location)
    if not folder.exists():
        raise FileNotFoundError(f"folder {location} does not exist")
    return checkpoint(
        _expand_folders(
            spark.createDataFrame(
                pa.table(_to_record_batch(folder.entries(subfolder)))
            ),
            folder,
        )
    )


def list_study_files(prefixes: DataFrame, folder: Folder) -> DataFrame:
    """Like :func:`list_files`, for every study whose path prefix is in ``prefixes``."""
    roots = prefixes.selectExpr(
        "prefix AS path", "bigint(NULL) AS size", "bigint(NULL) AS modified"
    )
    return checkpoint(
        _expand_folders(_expand_folders(roots, folder, recursive=False), folder)
    )


def find_files(paths: DataFrame, location: str | Folder) -> DataFrame:
    """Return ``FILE_SCHEMA`` rows for the ``paths`` that exist as files under a folder, without listing it."""
    folder = Folder.of(location)

    def stat_path(path: str) -> FileEntry:
        # Arrow raises on invalid file names; treat those files as missing.
        with suppress(pa.ArrowInvalid):
            return folder.entry(path)
        return FileEntry(path)

    def stat_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _to_record_batch(map(stat_path, batch["path"].to_pylist()))

    parts = F.split(
        strip_study_prefix("path") if isinstance(folder, MultiStudyFolder) else "path",
        "/",
    )
    is_valid_path = F.forall(
        parts,
        lambda part: ~part.isin("", ".", "..")
        & (F.octet_length(part) <= _MAX_FILENAME_BYTES),
    )
    valid_paths = (
        paths.where(is_valid_path)
        .select("path")
        .repartition(get_task_count(paths.sparkSession), "path")
    )
    return checkpoint(valid_paths.mapInArrow(stat_batches, FILE_SCHEMA).dropna())


def read_chunks(files: DataFrame, location: str | Folder, separator: str) -> DataFrame:
    """Read the listed files as ``path, chunk, text`` plus the file's ``size``, splitting only after a ``separator``.

    A chunk holds the records that start in its byte range, so it is empty if a long record spans it.
    """
    spark = files.sparkSession
    folder = Folder.of(location)
    chunk_bytes = CHUNK_BYTES.of(spark)
    separator_bytes = separator.encode()
    schema = pa.schema(
        {
            "path": pa.string(),
            "chunk": pa.int32(),
            "text": pa.string(),
            "size": pa.int64(),
        }
    )

    def read_chunk(row: dict) -> dict:
        with folder.open(row["path"]) as source:
            start, end = (
                _find_record_start(
                    source,
                    (row["chunk"] + i) * chunk_bytes,
                    row["size"],
                    separator_bytes,
                )
                for i in (0, 1)
            )
            return {
                **row,
                "text": source.read_at(end - start, start).decode(errors="replace"),
            }

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (read_chunk(row) for batch in batches for row in batch.to_pylist())
        yield from to_record_batches(rows, schema, lambda row: len(row["text"]))

    last_chunk = F.greatest(F.ceil(F.col("size") / chunk_bytes) - 1, F.lit(0)).cast(
        "int"
    )
    return (
        files.select(
            "path", "size", F.explode(F.sequence(F.lit(0), last_chunk)).alias("chunk")
        )
        .repartition(get_task_count(spark), "path", "chunk")
        .mapInArrow(read_partition, "path string, chunk int, text string, size bigint")
    )


def read_line_chunks(files: DataFrame, location: str | Folder) -> DataFrame:
    """Read non-empty, line-aligned chunks without checkpointing them. ``is_whole`` flags single-chunk files."""
    is_whole = F.col("size") <= CHUNK_BYTES.of(files.sparkSession)
    return (
        read_chunks(files, location, "\n")
        .where(F.col("text") != "")
        .withColumn("is_whole", is_whole)
    )


def read_lines(files: DataFrame, location: str | Folder) -> DataFrame:
    """Read the listed files as ``path, line_no, line``. Lines are split on line feeds and are not trimmed.

    Each file is read once, eagerly, and checkpointed to shared storage. Later passes need no Python workers, and all
    see the same snapshot even if the file is replaced in the meantime.
    """
    newline_count = F.octet_length("text") - F.octet_length(
        F.replace("text", F.lit("\n"))
    )
    lines = F.split("text", "\n")
    lines = F.when(
        F.col("text").endswith("\n"), F.slice(lines, 1, newline_count)
    ).otherwise(lines)
    chunks = checkpoint(read_chunks(files, location, "\n").where(F.col("text") != ""))

    large_files = files.where(
        F.col("size") > CHUNK_BYTES.of(files.sparkSession)
    ).select("path")
    if large_files.isEmpty():
        chunks = chunks.withColumn("lines_before", F.lit(0))
    else:
        preceding_window = (
            Window.partitionBy("path")
            .orderBy("chunk")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        line_counts = semi_join(chunks, large_files).select(
            "path", "chunk", newline_count.alias("breaks")
        )
        offsets = checkpoint(
            line_counts.select(
                "path",
                "chunk",
                F.sum("breaks").over(preceding_window).alias("lines_before"),
            )
        )
        chunks = chunks.join(broadcast_if_small(offsets), ["path", "chunk"], "left")

    line_no = (F.coalesce("lines_before", F.lit(0)) + F.col("index") + 1).cast("int")
    indexed_lines = chunks.select(
        "path", "lines_before", F.posexplode(lines).alias("index", "line")
    )
    return indexed_lines.select("path", line_no.alias("line_no"), "line")


def write_files(
    fragments: DataFrame, location: str | Folder, order: Sequence[str]
) -> None:
    """Write one file per ``path``, concatenating its rows' ``text`` sorted by ``segment`` and then by ``order``.

    ``segment`` is null for all rows of a file that one task can write. A large file is split into numbered
    segments, which are sorted and written in parallel and then concatenated. In both cases the file is
    written atomically and overwrites any existing one, so tasks and jobs are safe to retry.
    """
    folder = Folder.of(location)
    with folder.workspace() as workspace:
        segment_path = F.concat_ws(
            "-", F.lit(f"{workspace}/segment"), F.sha2("path", 256), "segment"
        )
        target = F.when(F.col("segment").isNull(), F.col("path")).otherwise(
            segment_path
        )
        segments = checkpoint(
            _partition_and_sort_by_file(
                fragments.withColumn("segment", F.col("segment").cast("bigint")),
                ["path", "segment"],
                order,
            )
            .select("path", "segment", target.alias("target"), "text", "is_last")
            .mapInArrow(
                partial(_write_texts, folder, workspace),
                "path string, segment bigint, target string",
            )
        )
        if segments.count():
            sorted_segments = _partition_and_sort_by_file(
                segments, ["path"], ["segment"]
            )
            sorted_segments.mapInArrow(
                partial(_concat_segments, folder, workspace), "path string"
            ).count()


def write_lines(lines: DataFrame, location: str | Folder, order: Sequence[str]) -> None:
    """Like :func:`write_files`, for short rows without a ``segment``. Large files are segmented automatically."""
    lines = checkpoint(lines)
    heavy_groups = HeavyGroups.find(lines, "path")
    fragments = heavy_groups.drop(lines).withColumn("segment", F.lit(None))
    if heavy_groups:
        numbered_lines = range_partitioned_running_totals(
            heavy_groups.keep(lines), ["path"], order, {"segment": F.lit(1)}
        )
        segment = F.expr(f"segment div {GROUP_ROWS.of(lines.sparkSession)}")
        fragments = fragments.unionByName(numbered_lines.withColumn("segment", segment))
    write_files(fragments, location, order)


def write_list_files(
    spark: SparkSession, location: str, lines_by_path: Mapping[str, DataFrame]
) -> None:
    """Write one text file per path, with one line per row. An empty DataFrame produces an empty file.

    Each DataFrame must have a ``line`` column. Rows are sorted by ``place``, if present, and then by the line.
    """
    lines = spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(lines_by_path))).alias("path")
    )
    lines = lines.withColumns({"place": F.lit(None).cast("bigint"), "text": F.lit("")})
    for path, df in lines_by_path.items():
        df = df.withColumns(
            {"path": F.lit(path), "text": F.concat("line", F.lit("\n"))}
        )
        lines = lines.unionByName(df, allowMissingColumns=True).select(*lines.columns)
    write_lines(lines, location, ["place", "text"])


def _expand_folders(
    entries: DataFrame, folder: Folder, recursive: bool = True
) -> DataFrame:
    """Replace each folder entry with its direct children or, if ``recursive``, with all files under it."""

    def expand_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(batch["size"].is_valid()).cast(_ENTRY_SCHEMA)
            for path in batch.filter(batch["size"].is_null())["path"].to_pylist():
                yield _to_record_batch(folder.entries(path, recursive))

    expanded = entries.repartition(
        get_task_count(entries.sparkSession), "path"
    ).mapInArrow(expand_partition, FILE_SCHEMA)
    return expanded.dropna() if recursive else expanded


def _to_record_batch(entries: Iterable[FileEntry]) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(
        pa.array(list(entries), pa.struct(_ENTRY_SCHEMA))
    )


def _find_record_start(
    source: pa.NativeFile, offset: int, size: int, separator: bytes
) -> int:
    """Return the byte position of the first record starting at or after ``offset``, or ``size`` if there is none."""
    if offset == 0 or offset >= size:
        return min(offset, size)
    for position in range(offset - 1, size, _READ_AHEAD_BYTES):
        separator_index = source.read_at(
            min(_READ_AHEAD_BYTES, size - position), position
        ).find(separator)
        if separator_index >= 0:
            return position + separator_index + 1
    return size


def _partition_and_sort_by_file(
    df: DataFrame, file_keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Repartition by ``file_keys``, sort within partitions and flag each file's last row with ``is_last``."""
    next_path = F.lead("path").over(
        Window.partitionBy(*file_keys).orderBy(*order or ["path"])
    )
    partitioned = df.repartition(get_task_count(df.sparkSession), *file_keys)
    return partitioned.withColumn("is_last", next_path.isNull()).sortWithinPartitions(
        *file_keys, *order
    )


def _write_texts(
    folder: Folder, workspace: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each ``target`` file, and yield one row for each target that is a segment."""
    for target, target_batches in groupby(
        _split_batches_by_key(batches, "target"), itemgetter(0)
    ):
        with folder.create(target, workspace) as sink:
            for _, batch in target_batches:
                sink.write(_get_text_buffer(batch["text"]))
        if batch["segment"][0].is_valid:
            yield batch.select(["path", "segment", "target"]).take([0])


def _concat_segments(
    folder: Folder, workspace: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for path, file_batches in groupby(
        _split_batches_by_key(batches, "path"), itemgetter(0)
    ):
        with folder.create(path, workspace) as sink:
            for segment in (
                segment
                for _, batch in file_batches
                for segment in batch["target"].to_pylist()
            ):
                with folder.open(segment) as source:
                    shutil.copyfileobj(source, sink, BATCH_BYTES)
        yield pa.record_batch({"path": [path]})


def _split_batches_by_key(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Split batches from :func:`_partition_and_sort_by_file` wherever ``key`` changes.

    When an executor dies, its Python worker may see a normal end of input. Raise ``EOFError`` if that happens
    mid-file, so that a truncated file is never committed.
    """
    is_file_complete = True
    for batch in batches:
        runs, start = pc.run_end_encode(batch[key]), 0
        for value, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
            yield value, batch.slice(start, end - start)
            start = end
            is_file_complete = batch["is_last"][end - 1].as_py()
    if not is_file_complete:
        raise EOFError("the rows ended in the middle of a file")


def _get_text_buffer(texts: pa.Array) -> pa.Buffer:
    """Return the array's concatenated strings as a zero-copy slice of its Arrow data buffer."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(
        offsets, np.int64 if pa.types.is_large_string(texts.type) else np.int32
    )
    return data[int(offsets[texts.offset]) : int(offsets[texts.offset + len(texts)])]
