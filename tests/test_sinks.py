import shutil
import uuid
from datetime import date
from itertools import combinations

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from showtally.sinks import upkeep
from showtally.sinks.drift import SchemaDriftPolicy, SchemaDriftError
from showtally.sinks.partitioned import open_table
from showtally.sinks.upsert import BufferedUpsertTable, UpsertTable, hash_bucket_expr
from showtally.sinks.whole import replace_table
from showtally.sources.folders import Folder
from tests.support import Stopped, read_data_files, make_df, stop, tuples

MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)
INITIAL_ROWS = [("2024-01-01", 1), ("2024-01-02", 2), ("2024-01-02", 2)]


def rows(spark, *values):
    return make_df(spark, "day date, n bigint", values)


def read_stored_rows(table):
    return tuples(table.read(), "day", "n")


@pytest.fixture(params=["path", "name"])
def location(request, tmp_path):
    return (
        str(tmp_path / "table")
        if request.param == "path"
        else f"table_{uuid.uuid4().hex}"
    )


@pytest.fixture
def table(spark, location):
    table = open_table(spark, location, "day")
    table.overwrite_partitions(rows(spark, *INITIAL_ROWS))
    return table


def make_fragmented_table(spark, location):
    """Create two partitions of six files each, skewed so one value has a third of the rows."""
    table = open_table(spark, location, "day")
    values = [
        (day, 7 if n % 3 == 0 else n) for day in (MONDAY, TUESDAY) for n in range(300)
    ]
    table.append(rows(spark, *values, (MONDAY, None)).repartition(6))
    return table


def test_replace_partition_is_idempotent_and_keeps_other_partitions(spark, table):
    for _ in range(2):
        assert table.replace_partition(rows(spark, (TUESDAY, 5)), TUESDAY) == 1
        assert read_stored_rows(table) == [("2024-01-01", 1), ("2024-01-02", 5)]


def test_empty_replace_clears_partition_but_empty_overwrite_is_noop(spark, table):
    table.overwrite_partitions(rows(spark))
    assert read_stored_rows(table) == INITIAL_ROWS
    table.replace_partition(rows(spark), TUESDAY)
    assert read_stored_rows(table) == INITIAL_ROWS[:1] and table.stored_values() == [
        MONDAY
    ]


@pytest.mark.parametrize("stray", [MONDAY, None])
def test_rejects_rows_outside_target_partition(spark, table, stray):
    with pytest.raises(ValueError, match="do not belong"):
        table.replace_partition(rows(spark, (TUESDAY, 5), (stray, 6)), TUESDAY)
    assert read_stored_rows(table) == INITIAL_ROWS


def test_failed_write_leaves_table_unchanged(spark, table):
    failing_df = (
        rows(spark, (TUESDAY, 5))
        .repartition(2)
        .withColumn("n", F.expr("n div (n - 5)"))
    )
    with pytest.raises(PySparkException):
        table.replace_partition(failing_df, TUESDAY)
    assert read_stored_rows(table) == INITIAL_ROWS


def test_strict_policy_matches_columns_by_name_and_reports_schema_drift(spark, table):
    table.replace_partition(rows(spark, (MONDAY, 1)).select("n", "day"), MONDAY)
    drifted_df = rows(spark).select(
        "day", F.col("n").cast("string"), F.lit(1).alias("extra")
    )
    with pytest.raises(
        SchemaDriftError, match="n is string but must be bigint; extra is new"
    ):
        table.replace_partition(drifted_df, TUESDAY)
    with pytest.raises(SchemaDriftError, match="n is missing"):
        table.overwrite_partitions(rows(spark, (MONDAY, 1)).drop("n"))
    assert read_stored_rows(table) == INITIAL_ROWS and sorted(table.read().columns) == [
        "day",
        "n",
    ]


def test_merge_policy_adds_columns_but_rejects_type_changes(spark, table):
    table.overwrite_partitions(
        rows(spark, (TUESDAY, 5)).withColumn("m", F.lit(6)), SchemaDriftPolicy.MERGE
    )
    assert tuples(table.read(), "n", "m") == [(1, None), (5, 6)]
    table.overwrite_partitions(rows(spark, (MONDAY, 3)), SchemaDriftPolicy.MERGE)
    assert tuples(table.read(), "n", "m") == [(3, None), (5, 6)]
    with pytest.raises(SchemaDriftError):
        table.overwrite_partitions(
            rows(spark).withColumn("m", F.lit(5.7)), SchemaDriftPolicy.MERGE
        )


def test_does_not_rewrite_files_in_other_partitions(spark, tmp_path):
    table = make_fragmented_table(spark, str(tmp_path))
    files_before = read_data_files(tmp_path / "day=2024-01-01")
    upkeep.compact_partitions(table, [TUESDAY])
    upkeep.cluster_partitions(table, "n", [TUESDAY])
    table.overwrite_partitions(
        rows(spark, (TUESDAY, 5)).withColumn("m", F.lit(6)), SchemaDriftPolicy.MERGE
    )
    table.replace_partition(rows(spark), TUESDAY, SchemaDriftPolicy.MERGE)
    assert read_data_files(tmp_path / "day=2024-01-01") == files_before


def test_interoperates_with_plain_spark_parquet_tables(spark, tmp_path):
    path = str(tmp_path / "table")
    rows(spark, *INITIAL_ROWS).write.partitionBy("day").parquet(path)
    open_table(spark, path, "day").replace_partition(rows(spark, (TUESDAY, 5)), TUESDAY)
    assert tuples(spark.read.parquet(path), "n") == [(1,), (5,)]


def test_compaction_reduces_file_count_and_preserves_rows(spark, location):
    table = make_fragmented_table(spark, location)
    rows_before = read_stored_rows(table)
    assert upkeep.compact_partitions(table, [TUESDAY]) == [TUESDAY]
    assert upkeep.compact_partitions(table, [TUESDAY]) == []
    assert tuples(upkeep.get_partition_sizes(table), "files") == [(1,), (6,)]
    assert read_stored_rows(table) == rows_before


def test_compaction_recovers_from_interrupted_file_swap(spark, tmp_path, monkeypatch):
    table = make_fragmented_table(spark, str(tmp_path))
    rows_before = read_stored_rows(table)

    def delete_partition_and_fail(df):
        shutil.rmtree(tmp_path / "day=2024-01-02")
        raise Stopped

    monkeypatch.setattr(table, "_overwrite", delete_partition_and_fail)
    with pytest.raises(Stopped):
        upkeep.compact_partitions(table, [TUESDAY])

    table = open_table(spark, str(tmp_path), "day")
    upkeep.compact_partitions(table, [TUESDAY])
    assert read_stored_rows(table) == rows_before
    assert len(read_data_files(tmp_path / "day=2024-01-02")) == 1


def test_clustering_sorts_rows_without_key_overlaps_or_leftover_files(spark, tmp_path):
    table = make_fragmented_table(spark, str(tmp_path))
    rows_before = read_stored_rows(table)
    upkeep.cluster_partitions(table, "n", min_files=4)
    assert read_stored_rows(table) == rows_before
    for _, file_count, overlap_count in tuples(upkeep.count_key_overlaps(table, "n")):
        assert file_count >= 3 and overlap_count == 0
    for name in read_data_files(tmp_path):
        values = pq.ParquetFile(tmp_path / name).read()["n"].drop_null().to_pylist()
        assert values == sorted(values)
    assert len(list(tmp_path.rglob("*.parquet"))) == len(read_data_files(tmp_path))


def test_key_overlap_count_matches_pairwise_comparison(spark, tmp_path):
    ranges = [(1, 5), (5, 9), (5, 5), (5, 5), (3, 3), (0, 9), (1, 5), (8, 12)]
    table = open_table(spark, str(tmp_path), "day")
    for low, high in [*ranges, (None, None)]:
        table.append(rows(spark, (MONDAY, low), (MONDAY, high)).coalesce(1))
    expected = sum(a[0] < b[1] and b[0] < a[1] for a, b in combinations(ranges, 2))
    assert tuples(upkeep.count_key_overlaps(table, "n")) == [
        ("2024-01-01", 9, expected)
    ]


def test_replace_table_is_idempotent(spark, location):
    for _ in range(2):
        assert (
            tuples(replace_table(rows(spark, *INITIAL_ROWS), location)) == INITIAL_ROWS
        )


class TestUpsertTable:
    SCHEMA = "key int, n int"

    @pytest.fixture
    def keyed(self, spark, tmp_path):
        table = UpsertTable(spark, str(tmp_path), self.SCHEMA, "key")
        table.upsert(
            make_df(spark, self.SCHEMA, [(-1, 1), (2, 2)]), ["key"], {"load": 1}
        )
        return table

    def test_rewrites_only_affected_buckets(self, spark, keyed, tmp_path):
        files_before = read_data_files(tmp_path / "_slots")
        keyed.upsert(make_df(spark, self.SCHEMA, [(-1, 5)]), ["key"])
        assert tuples(keyed.read()) == [(-1, 5), (2, 2)]
        assert (
            len(read_data_files(tmp_path / "_slots").items() - files_before.items())
            == 1
        )

    def test_direct_parquet_read_cannot_return_stale_rows(self, spark, keyed, tmp_path):
        keyed.upsert(make_df(spark, self.SCHEMA, [(2, 3)]), ["key"])
        with pytest.raises(PySparkException, match="UNABLE_TO_INFER_SCHEMA"):
            spark.read.parquet(str(tmp_path))

    def test_writes_one_file_per_bucket_from_many_input_partitions(
        self, spark, tmp_path, cramped
    ):
        table = UpsertTable(
            spark, str(tmp_path), self.SCHEMA, hash_bucket_expr("key", 4)
        )
        repartitioned_df = make_df(
            spark, self.SCHEMA, [(n, n) for n in range(2000)]
        ).repartition(32, "n")
        table.upsert(repartitioned_df, ["key"])
        assert len(read_data_files(tmp_path / "_slots")) == 4

    def test_emptied_bucket_does_not_restore_stale_rows(self, spark, keyed):
        updates_df = make_df(spark, self.SCHEMA, [(2, 3)])
        keyed.upsert(updates_df, ["key"])
        keyed.merge(updates_df, lambda existing_df: existing_df.where("n < 0"))
        assert tuples(keyed.read()) == [(-1, 1)]
        keyed.upsert(updates_df, ["key"])
        assert tuples(keyed.read()) == [(-1, 1), (2, 3)]

    def test_merge_interrupted_before_commit_leaves_table_unchanged(
        self, spark, keyed, monkeypatch
    ):
        updates_df = make_df(spark, self.SCHEMA, [(2, 3), (4, 4)])
        with monkeypatch.context() as patch, pytest.raises(Stopped):
            patch.setattr(Folder, "add_note", stop)
            keyed.upsert(updates_df, ["key"], {"load": 2})
        assert (tuples(keyed.read()), keyed.properties()) == (
            [(-1, 1), (2, 2)],
            {"load": 1},
        )
        keyed.upsert(updates_df, ["key"], {"load": 2})
        assert tuples(keyed.read()) == [(-1, 1), (2, 3), (4, 4)]
        assert keyed.properties() == {"load": 2}

    def test_reopened_table_keeps_original_bucket_expression(
        self, spark, keyed, tmp_path
    ):
        reopened = UpsertTable(spark, str(tmp_path), self.SCHEMA, "0")
        reopened.upsert(make_df(spark, self.SCHEMA, [(2, 3)]), ["key"])
        assert tuples(reopened.read()) == [(-1, 1), (2, 3)]


def test_buffered_table_writes_only_new_batch_until_compaction(
    spark, tmp_path, monkeypatch
):
    schema = "key int, version int"
    table = BufferedUpsertTable(
        spark, str(tmp_path), schema, "key", ["version"], compact_every=2
    )
    table.add(make_df(spark, schema, [(key, 5) for key in range(40)]))
    table.add(make_df(spark, schema, [(0, 6), (1, 4)]))
    compacted_files = read_data_files(tmp_path / "_slots")
    table.add(make_df(spark, schema, [(2, 7), (3, 1), (40, 1)]))
    assert compacted_files and read_data_files(tmp_path / "_slots") == compacted_files

    expected = dict.fromkeys(range(40), 5) | {0: 6, 2: 7, 40: 1}
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Folder, "add_note", stop)
        table.add(make_df(spark, schema, [(4, 9)]))
    assert tuples(table.read()) == sorted(expected.items())
    for _ in range(2):
        table.add(make_df(spark, schema, [(4, 9)]))
        assert tuples(table.read()) == sorted((expected | {4: 9}).items())
