"""Joins and window operations that handle data skew.

A catch-all product, a private-label brand or one very long result file can hold a third of all rows.
Most steps avoid the problem by aggregating before they shuffle. Those that need a group's rows
colocated measure group sizes first and split the *heavy* (skewed) groups across tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from panelfit.functions.columns import named
from panelfit.session import BROADCAST_BYTES, GROUP_ROWS, checkpoint, get_task_count

MAX_LISTED_KEYS = 100

_FIELD_BYTES = 16


def estimate_size_bytes(rows: DataFrame) -> int:
    """Estimate the in-memory size of ``rows``. This triggers a job, so they should be materialized or cheap to compute."""
    row_bytes = F.lit(_FIELD_BYTES * (len(rows.columns) + 1)).cast("bigint")
    for field in rows.schema:
        if isinstance(
            field.dataType, (StringType, BinaryType, ArrayType, MapType, StructType)
        ):
            row_bytes += F.coalesce(
                F.octet_length(named(field.name).cast("string")), F.lit(0)
            )
    return rows.agg(F.sum(row_bytes)).first()[0] or 0


def fits_broadcast(rows: DataFrame) -> bool:
    return estimate_size_bytes(rows) <= BROADCAST_BYTES.of(rows.sparkSession)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``rows`` fit within the broadcast threshold; otherwise leave them to a shuffle join."""
    return F.broadcast(rows) if fits_broadcast(rows) else rows


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Left semi join on all columns of ``keys``. ``rows`` is not shuffled if ``keys`` is small enough to broadcast."""
    return rows.join(broadcast_if_small(keys), keys.columns, "left_semi")


def anti_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Left anti join on all columns of ``keys``, returning the rows that :func:`semi_join` excludes."""
    return (
        rows
        if keys.isEmpty()
        else rows.join(broadcast_if_small(keys), keys.columns, "left_anti")
    )


@dataclass(frozen=True)
class HeavyGroups:
    """The skewed values of the column ``key``, whose groups are too large for one task. Falsy if there are none.

    Up to ``MAX_LISTED_KEYS`` values are held in ``listed`` and used in filters that can be pushed down to the scan.
    Larger sets are stored in ``table`` and joined.
    """

    key: str
    listed: tuple = ()
    table: DataFrame | None = None

    @classmethod
    def find(
        cls,
        rows: DataFrame,
        key: str,
        weight: Column | None = None,
        limit: int | None = None,
    ) -> HeavyGroups:
        """Find the keys whose total ``weight`` (default 1 per row) exceeds ``limit``. Null keys are ignored.

        ``limit`` defaults to the session's ``GROUP_ROWS``.
        """
        group_sizes = rows.groupBy(key).agg(
            F.sum(F.lit(1) if weight is None else weight).alias("_size")
        )
        limit = GROUP_ROWS.of(rows.sparkSession) if limit is None else limit
        heavy_keys = group_sizes.where(
            F.isnotnull(key) & (F.col("_size") > limit)
        ).select(key)
        collected_keys = heavy_keys.orderBy(key).take(MAX_LISTED_KEYS + 1)
        if len(collected_keys) <= MAX_LISTED_KEYS:
            return cls(key, tuple(row[0] for row in collected_keys))
        return cls(key, table=broadcast_if_small(checkpoint(heavy_keys)))

    def __bool__(self) -> bool:
        return bool(self.listed) or self.table is not None

    def mark(self, rows: DataFrame, name: str) -> DataFrame:
        """Add a boolean column ``name`` that flags the rows of heavy groups."""
        if self.table is None:
            return rows.withColumn(
                name, F.isnotnull(self.key) & F.col(self.key).isin(*self.listed)
            )
        flagged = rows.join(self.table.withColumn(name, F.lit(True)), self.key, "left")
        return flagged.withColumn(name, F.isnotnull(name))

    def keep(self, rows: DataFrame) -> DataFrame:
        """Return only the rows of heavy groups."""
        return self.mark(rows, "_heavy").where("_heavy").drop("_heavy")

    def drop(self, rows: DataFrame) -> DataFrame:
        """Filter out the rows of heavy groups."""
        return (
            self.mark(rows, "_heavy").where(~F.col("_heavy")).drop("_heavy")
            if self
            else rows
        )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "inner",
    heavy: HeavyGroups | None = None,
) -> DataFrame:
    """Inner or left join ``rows`` to a ``lookup`` with one row per key, handling skew in the first join key.

    A small lookup is broadcast. Otherwise the join is salted: rows with a heavy or null key are distributed across
    all tasks by a hash of ``salt_columns``, and the lookup rows for heavy keys are replicated for each salt value.
    """
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), list(keys), how)
    heavy = HeavyGroups.find(rows, keys[0]) if heavy is None else heavy
    n_salts = get_task_count(rows.sparkSession)
    if not heavy and how == "inner":
        return rows.join(lookup.hint("merge"), list(keys))
    salt = F.when(
        F.col("_heavy") | F.isnull(keys[0]),
        F.pmod(F.hash(*salt_columns), F.lit(n_salts)),
    ).otherwise(0)
    exploded_salt = F.explode(
        F.sequence(F.lit(0), F.when(F.col("_heavy"), n_salts - 1).otherwise(0))
    )
    left = heavy.mark(rows, "_heavy").withColumn("_salt", salt).drop("_heavy")
    right = (
        heavy.mark(lookup, "_heavy").withColumn("_salt", exploded_salt).drop("_heavy")
    )
    return left.join(right.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    weights: Mapping[str, Column],
    heavy: HeavyGroups | None = None,
) -> DataFrame:
    """Add a per-group cumulative sum, including the current row, for each entry in ``weights``.

    ``order`` must be unique within a group. If ``keys`` is empty, all rows form one group. Skew is detected on
    the first key unless ``heavy`` is provided.
    """
    if not keys:
        return range_partitioned_running_totals(rows, keys, order, weights)
    heavy = HeavyGroups.find(rows, keys[0]) if heavy is None else heavy
    unskewed = heavy.drop(rows).withColumns(
        {
            name: F.sum(w).over(_cumulative_window(keys, order))
            for name, w in weights.items()
        }
    )
    return (
        unskewed.unionByName(
            range_partitioned_running_totals(heavy.keep(rows), keys, order, weights)
        )
        if heavy
        else unskewed
    )


def number_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    name: str,
    heavy: HeavyGroups | None = None,
) -> DataFrame:
    """Add a ``row_number`` column called ``name``, handling groups of any size."""
    return running_totals(rows, keys, order, {name: F.lit(1)}, heavy)


def range_partitioned_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    weights: Mapping[str, Column],
) -> DataFrame:
    """Compute running totals of heavy groups within range partitions, offset by the totals of preceding partitions."""
    n_partitions = get_task_count(rows.sparkSession)
    # Range boundaries are sampled, so checkpoint to ensure both uses below see the same partition assignment.
    partitioned = checkpoint(
        rows.repartitionByRange(n_partitions, *keys, *order).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    partition_totals = partitioned.groupBy(*keys, "_range").agg(
        *[F.sum(w).alias(name) for name, w in weights.items()]
    )
    preceding_window = (
        Window.partitionBy(*keys or [F.lit(0)])
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = partition_totals.withColumns(
        {name: F.sum(name).over(preceding_window) for name in weights}
    )
    # Only a partition's first group can start in an earlier partition, so at most one row per partition is broadcast.
    offsets = F.broadcast(offsets.dropna(how="all", subset=list(weights)))
    partition_window = _cumulative_window([*keys, "_range"], order)
    return (
        partitioned.join(offsets, [*keys, "_range"], "left")
        .withColumns(
            {
                name: F.coalesce(name, F.lit(0)) + F.sum(w).over(partition_window)
                for name, w in weights.items()
            }
        )
        .drop("_range")
    )


def split_at_multiples(parts: DataFrame, array_column: str, size: int) -> DataFrame:
    """Split parts of long vectors, each starting at ``offset``, into chunks that do not cross a multiple of ``size``.

    Adds ``stretch``, the chunk's offset rounded down to a multiple of ``size``. An empty part yields one empty chunk.
    """
    offset = F.col("offset")
    last_index = offset + F.greatest(F.size(array_column) - 1, F.lit(0))
    start = F.greatest("stretch", "offset")
    chunk = F.slice(array_column, start - offset + 1, F.col("stretch") + size - start)
    exploded = parts.withColumn(
        "stretch",
        F.explode(F.sequence(offset - offset % size, last_index, F.lit(size))),
    )
    return exploded.withColumns({array_column: chunk, "offset": start})


def _cumulative_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
