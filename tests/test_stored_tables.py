"""Check that table writes are atomic and each batch is committed exactly once."""

import pytest
from pyspark.sql import functions as F

from panelfit.sources.batches import BatchStore
from panelfit.sources.stored_tables import StoredTable
from tests.compare import assert_same_rows


@pytest.fixture
def rows(spark):
    return lambda *records: spark.createDataFrame(
        list(records), "name string, thg_category string, value int"
    )


def test_category_partition_values_round_trip(spark, tmp_path, rows):
    records = [("a", category, 1) for category in ("", None, "007", "TEA/É ", "x=y%")]
    table = StoredTable(spark, str(tmp_path / "with space"), by_category=True).replace(
        rows(*records)
    )
    assert_same_rows(table.read().collect(), records)
    assert [
        table.read(category).count() for category in ("", "007", "TEA/É ", "7")
    ] == [1, 1, 1, 0]


def test_replace_is_atomic_and_readers_keep_their_snapshot(spark, tmp_path, rows):
    table = StoredTable(spark, str(tmp_path)).replace(rows(("a", "A", 1)))
    snapshot = table.read()
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            rows(("b", "A", 2)).withColumn(
                "value", F.raise_error("stopped").cast("int")
            )
        )
    assert table.read().collect() == [("a", "A", 1)]
    assert table.replace(rows()).read().collect() == []
    assert snapshot.collect() == [("a", "A", 1)]


def test_batch_replaces_all_rows_with_matching_keys(spark, tmp_path, rows):
    table = BatchStore(spark, str(tmp_path / "with space"), ["name"])
    first_batch = [("a", "A", 1), ("a", "A", 2), ("b", "B", 3), ("c", "B", 4)]
    for batch in (
        first_batch,
        [("a", "A", 5), ("b", "B", 6)],
        [],
        [("b", "B", 7), ("b", "B", 7)],
    ):
        table.write(rows(*batch))
    assert_same_rows(
        table.read().collect(),
        [("a", "A", 5), ("b", "B", 7), ("b", "B", 7), ("c", "B", 4)],
    )
    assert_same_rows(table.read(through=0).collect(), first_batch)


def test_wide_read_matches_default_read(spark, tmp_path, rows, either_limits):
    table = BatchStore(spark, str(tmp_path / "with space"), ["name"])
    for batch_id, names in enumerate((range(60), range(20, 70), [], range(10, 30))):
        table.write(rows(*2 * [(str(name), None, batch_id) for name in names]))
        assert_same_rows(table.read(wide=True).collect(), table.read().collect())
    assert_same_rows(
        table.read(through=1, wide=True).collect(), table.read(through=1).collect()
    )


@pytest.mark.parametrize("key", [[], ["name"]])
def test_compaction_preserves_rows_and_reduces_files_scanned(
    spark, tmp_path, rows, key
):
    table = BatchStore(spark, str(tmp_path), key)
    for batch_id in range(11):
        table.write(rows((str(batch_id % 3), "A", batch_id)).coalesce(1))
    rows_before = table.read().collect()
    table.compact()
    table.write(rows(("new", "A", 0)).coalesce(1))
    assert_same_rows(table.read().collect(), [*rows_before, ("new", "A", 0)])
    assert (
        len(rows_before) == (3 if key else 11) and len(table.read().inputFiles()) == 2
    )
    assert table.read_batch(10).collect() == [("1", "A", 10)]


def test_replayed_batch_is_skipped_and_failed_batch_is_not_committed(
    spark, tmp_path, rows
):
    table = BatchStore(spark, str(tmp_path))
    with pytest.raises(Exception, match="stopped"):
        table.write(
            rows(("a", "A", 9)).withColumn(
                "value", F.raise_error("stopped").cast("int")
            ),
            0,
        )
    assert not table.exists()
    for batch_id in (0, 1, 1, 0):
        table.write(rows(("a", "A", batch_id)), batch_id)
    assert sorted(row.value for row in table.read().collect()) == [0, 1]


@pytest.mark.parametrize("kind", [StoredTable, BatchStore])
def test_reading_missing_table_raises(spark, tmp_path, kind):
    with pytest.raises(FileNotFoundError, match="no table"):
        kind(spark, str(tmp_path)).read()
