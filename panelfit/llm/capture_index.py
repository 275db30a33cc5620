"""A two-level index of the captures in a web archive.

Each capture is a line of text that starts with its URL key. The key reverses the host so that a site and its subdomains
sort together. Spark range-partitions and sorts the lines into shards. Each shard is a sequence of independently
compressed blocks, with a sidecar sparse index holding the first and last line of each block. A lookup binary-searches
the shards, then their blocks, and reads only the matching byte ranges. Only the shard manifest, with one entry per
task, is collected to the driver.
"""

from __future__ import annotations

import json
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelfit.llm.text import ascii_lower, coalesce_empty
from panelfit.session import get_task_count
from panelfit.sources.folders import Folder

CAPTURE_SCHEMA = "key string, page_id long, file string, offset long, length long"

_URL_PARTS_PATTERN = r"^(?:[^/?#]*://(?:[^/?#]*@)?([^/?#:]*))?([^#]*)"
_MANIFEST_PATH = "index/shards.json"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BATCH_BYTES = 4 << 20
_MAX_BOUND_CHARS = 200
_MAX_KEY_SENTINEL = "\x7f"
_ARROW_TYPES = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}


class Capture(NamedTuple):
    key: str
    page_id: int | None
    file: str
    offset: int
    length: int


@dataclass(frozen=True)
class CaptureIndex:
    """A stored capture index. ``shards`` is a sorted list of (first line prefix, last line prefix, shard name)."""

    folder: Folder
    shards: list[Sequence[str]]

    @classmethod
    def open(cls, location: str) -> CaptureIndex:
        folder = Folder(location)
        return cls(folder, json.loads(folder.read_text(_MANIFEST_PATH)))

    def find_urls(self, urls_df: DataFrame, url_col: str = "url") -> DataFrame:
        """Return each capture whose key matches a given URL, exactly once. Null URLs are treated as empty."""
        return self._find(
            urls_df.select(
                F.concat(url_key(coalesce_empty(url_col)), F.lit(" ")).alias("prefix")
            )
        )

    def find_sites(self, hosts_df: DataFrame, host_col: str = "host") -> DataFrame:
        """Return the distinct captures for the given hosts and their subdomains."""
        prefixes = F.array(
            *(
                F.concat(_host_key(coalesce_empty(host_col)), F.lit(delimiter))
                for delimiter in "),"
            )
        )
        return self._find(
            hosts_df.select(F.explode(prefixes).alias("prefix"))
        ).distinct()

    def reader(self) -> IndexReader:
        return IndexReader(self)

    def _find(self, prefixes_df: DataFrame) -> DataFrame:
        """Look up captures by prefix, repartitioning by shard so that even a very broad prefix is read in parallel."""

        def route_to_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (
                (prefix, name)
                for (prefix,) in _iter_rows(batches)
                for _, _, name in _filter_entries_by_prefix(self.shards, prefix)
            )
            return to_record_batches(rows, "prefix string, shard string")

        def read_captures(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            reader = self.reader()
            return to_record_batches(
                (
                    capture
                    for row in _iter_rows(batches)
                    for capture in reader.in_shard(*row)
                ),
                CAPTURE_SCHEMA,
            )

        routed_df = prefixes_df.distinct().mapInArrow(
            route_to_shards, "prefix string, shard string"
        )
        sorted_df = routed_df.repartition(
            get_task_count(prefixes_df.sparkSession), "shard"
        ).sortWithinPartitions("shard", "prefix")
        return sorted_df.mapInArrow(read_captures, CAPTURE_SCHEMA)


class IndexReader:
    """Index reader for use within a single task, with LRU caches for block indexes and blocks."""

    def __init__(self, index: CaptureIndex) -> None:
        self._index = index
        self._directory = lru_cache(maxsize=64)(self._read_directory)
        self._block = lru_cache(maxsize=64)(self._read_block)

    def starting_with(self, prefix: str) -> Iterator[Capture]:
        for _, _, shard in _filter_entries_by_prefix(self._index.shards, prefix):
            yield from self.in_shard(prefix, shard)

    def in_shard(self, prefix: str, shard: str) -> Iterator[Capture]:
        for _, _, start, size in _filter_entries_by_prefix(
            self._directory(shard), prefix
        ):
            lines = self._block(shard, start, size)
            for line in lines[
                bisect_left(lines, prefix) : bisect_left(
                    lines, prefix + _MAX_KEY_SENTINEL
                )
            ]:
                key, page_id, file, offset, length = line.split(" ")
                yield Capture(
                    key,
                    int(page_id) if page_id else None,
                    file,
                    int(offset),
                    int(length),
                )

    def _read_directory(self, shard: str) -> list[list]:
        return json.loads(self._index.folder.read_text(f"index/{shard}.blocks.json"))

    def _read_block(self, shard: str, start: int, size: int) -> list[str]:
        with self._index.folder.open(f"index/{shard}.cdx.gz") as source:
            return (
                zlib.decompress(source.read_at(size, start), _GZIP_WBITS)
                .decode()
                .splitlines()
            )


def url_key(url: Column) -> Column:
    """Build a URL's index key, in printable ASCII without spaces.

    For example, ``https://www.Example.com/a?b#c`` becomes ``com,example,www)/a?b``.
    """
    host, path_and_query = (
        F.regexp_extract(url, _URL_PARTS_PATTERN, group) for group in (1, 2)
    )
    return F.concat(_host_key(host), F.lit(")"), _encode_non_printable(path_and_query))


def write_capture_index(
    captures_df: DataFrame, location: str, block_captures: int = 1000
) -> CaptureIndex:
    """Index stored captures (:data:`CAPTURE_SCHEMA`). An existing index is replaced only after the write completes."""
    folder = Folder(location)
    num_partitions = get_task_count(captures_df.sparkSession)
    line = F.concat_ws(
        " ", "key", coalesce_empty("page_id"), "file", "offset", "length"
    ).alias("line")
    sorted_df = (
        captures_df.select(line)
        .repartitionByRange(num_partitions, "line")
        .sortWithinPartitions("line")
    )
    write_partition = partial(
        _write_shard, folder=folder, block_captures=block_captures
    )
    shards = sorted(
        map(
            tuple,
            sorted_df.mapInArrow(
                write_partition, "first string, last string, name string"
            ).collect(),
        )
    )
    folder.write_text(_MANIFEST_PATH, json.dumps(shards))
    return CaptureIndex(folder, shards)


def to_record_batches(rows: Iterable[tuple], schema: str) -> Iterator[pa.RecordBatch]:
    """Convert rows of string, long and binary values to Arrow record batches of bounded size."""
    arrow_schema = pa.schema(
        [
            (name, _ARROW_TYPES[type_name])
            for name, type_name in map(str.split, schema.split(","))
        ]
    )
    var_width_indices = [
        i for i, field in enumerate(arrow_schema) if field.type != pa.int64()
    ]
    buffered_rows, buffered_bytes = [], 0
    for row in rows:
        buffered_rows.append(row)
        buffered_bytes += 64 + sum(len(row[i]) for i in var_width_indices)
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.record_batch(list(map(list, zip(*buffered_rows))), arrow_schema)
            buffered_rows, buffered_bytes = [], 0
    if buffered_rows:
        yield pa.record_batch(list(map(list, zip(*buffered_rows))), arrow_schema)


def _host_key(host: Column) -> Column:
    return _encode_non_printable(
        F.array_join(F.reverse(F.split(ascii_lower(host), r"\.")), ",")
    )


def _encode_non_printable(text: Column) -> Column:
    def encode_run(run: Column) -> Column:
        return F.when(run.rlike("^[!-~]"), run).otherwise(
            F.replace(F.url_encode(run), F.lit("+"), F.lit("%20"))
        )

    runs = F.regexp_extract_all(text, F.lit("[!-~]+|[^!-~]+"), 0)
    return F.when(
        text.rlike("[^!-~]"), F.array_join(F.transform(runs, encode_run), "")
    ).otherwise(text)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return (row for batch in batches for row in zip(*batch.to_pydict().values()))


def _filter_entries_by_prefix(
    entries: Sequence[Sequence], prefix: str
) -> Sequence[Sequence]:
    """Return the sorted ``(lower bound, upper bound, ...)`` entries that may contain a line with ``prefix``."""
    prefix = prefix[:_MAX_BOUND_CHARS]
    start = bisect_left(entries, prefix, key=itemgetter(1))
    return entries[
        start : bisect_right(entries, prefix + _MAX_KEY_SENTINEL, key=itemgetter(0))
    ]


def _write_shard(
    batches: Iterator[pa.RecordBatch], folder: Folder, block_captures: int
) -> Iterator[pa.RecordBatch]:
    lines = (line for (line,) in _iter_rows(batches))
    if not (block := list(islice(lines, block_captures))):
        return
    name = uuid.uuid4().hex
    block_index = []
    offset = 0
    with folder.create(f"index/{name}.cdx.gz") as sink:
        while block:
            size = sink.write(
                zlib.compress("\n".join([*block, ""]).encode(), wbits=_GZIP_WBITS)
            )
            block_index.append(
                (
                    block[0][:_MAX_BOUND_CHARS],
                    block[-1][:_MAX_BOUND_CHARS],
                    offset,
                    size,
                )
            )
            offset, block = offset + size, list(islice(lines, block_captures))
    folder.write_text(f"index/{name}.blocks.json", json.dumps(block_index))
    yield pa.record_batch(
        {"first": [block_index[0][0]], "last": [block_index[-1][1]], "name": [name]}
    )
