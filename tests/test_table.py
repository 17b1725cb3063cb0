import json
import random
import shutil
from dataclasses import asdict, replace
from datetime import timedelta
from itertools import pairwise
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rowferry.plans import stock, stock_sql
from rowferry.sinks.definition import TableDefinition
from rowferry.sinks.table import IncompatibleTableError, Table
from rowferry.workspace import configured, measure
from tests.support import START_TIME, assert_rows_equal, query, collect_sorted_rows

COLUMNS = [("k", "int"), ("v", "string"), ("msg_seq", "bigint"), ("row_pos", "int")]
KEYED_DEFINITION = TableDefinition(COLUMNS, primary_key=["k"], merge_key=["k"])


def changes(spark, *rows):
    """Build a DataFrame of changes from `(key, value, msg_seq)` tuples. A missing value marks a delete."""
    values = ", ".join(f"({key}, '{value or ''}', {seq}L)" for key, value, seq in rows)
    return spark.sql(
        f"SELECT *, 0 AS row_pos, v = '' AS _deleted FROM VALUES {values} AS t (k, v, msg_seq)"
    )


def content(table):
    return collect_sorted_rows(table.read().select("k", "v"))


@pytest.fixture
def table(spark, tmp_path):
    return Table.create(spark, str(tmp_path / "table"), KEYED_DEFINITION)


def test_new_table_is_empty_with_typed_nullable_columns(table):
    assert table.read().dtypes == COLUMNS
    assert all(field.nullable for field in table.read().schema)
    assert content(table) == []


def test_existing_table_is_reused_and_incompatible_schema_is_rejected(spark, table):
    table.merge(changes(spark, (1, "a", 1)))
    with pytest.raises(IncompatibleTableError, match="primary_key"):
        Table.create(
            spark, table.folder.path, replace(KEYED_DEFINITION, primary_key=["v"])
        )
    with pytest.raises(IncompatibleTableError):
        table.merge(changes(spark, (1.5, "a", 2)))
    assert content(Table.create(spark, table.folder.path, KEYED_DEFINITION)) == [
        (1, "a")
    ]


def test_create_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "theirs.parquet").touch()
    with pytest.raises(IncompatibleTableError):
        Table.create(spark, str(tmp_path), KEYED_DEFINITION)
    assert [path.name for path in tmp_path.iterdir()] == ["theirs.parquet"]


def test_interrupted_create_can_be_retried(spark, tmp_path):
    # The definition is intentionally truncated to simulate a crash mid-write.
    (tmp_path / "_draft-0").write_text('{"columns": [')
    assert Table.find(spark, str(tmp_path)) is None
    Table.create(spark, str(tmp_path), KEYED_DEFINITION)
    assert Table.open(spark, str(tmp_path)).definition.primary_key == ["k"]


@pytest.mark.parametrize("write", [Table.merge, Table.replace])
def test_failed_or_uncommitted_write_is_not_visible(spark, table, monkeypatch, write):
    table.merge(changes(spark, (1, "a", 1)))
    with pytest.raises(Exception, match="disk full"):
        write(
            table,
            changes(spark, (1, "b", 2)).withColumn(
                "v", F.expr("string(raise_error('disk full'))")
            ),
        )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Table, "_commit", Mock(side_effect=OSError))
        write(table, changes(spark, (1, "c", 3)))
    assert content(table) == [(1, "a")]
    table.merge(changes(spark, (2, "d", 4)))
    assert content(table) == [(1, "a"), (2, "d")]


def test_reader_keeps_snapshot_when_table_is_replaced(spark, table):
    table.merge(changes(spark, (1, "a", 5)))
    before_df = table.read()
    table.replace(changes(spark, (2, "b", 1)))
    assert collect_sorted_rows(before_df.select("k", "v")) == [(1, "a")]
    assert content(table) == [(2, "b")]
    assert len(table.obsolete_folders()) == 1


def test_reads_of_different_versions_are_isolated_within_one_query(spark, table):
    table.merge(changes(spark, (1, "a", 1)))
    before_df = table.read()
    table.merge(changes(spark, (1, "b", 2)))
    assert collect_sorted_rows(before_df.union(table.read()).select("v")) == [
        ("a",),
        ("b",),
    ]


def test_compaction_keeps_tombstones_and_first_change_on_tie(spark, table):
    table.merge(changes(spark, (1, None, 3), (2, "first", 4)))
    table.merge(changes(spark, (2, "second", 4)))
    table.compact()
    table.merge(changes(spark, (1, "late", 2), (2, "third", 4)))
    assert content(table) == [(2, "first")]


def test_result_is_independent_of_merge_and_compaction_order(spark, table):
    rng = random.Random(0)
    change_log = [
        (
            rng.choice([*range(20), "NULL"]),
            rng.choice([None, f"v{seq}", f"v{seq}"]),
            seq,
        )
        for seq in range(100)
    ]
    shuffled_changes = rng.sample(change_log * 2, 200)
    for start in range(0, 200, 25):
        table.merge(changes(spark, *shuffled_changes[start : start + 25]))
        if start in (50, 100):
            table.compact()
    latest_by_key = {
        None if key == "NULL" else key: value for key, value, _ in change_log
    }
    assert sorted(content(table), key=str) == sorted(
        (row for row in latest_by_key.items() if row[1]), key=str
    )


def test_max_staleness_controls_reads_and_compaction(spark, table):
    table.replace(changes(spark, (1, "old", 1)), START_TIME)
    table.merge(changes(spark, (1, "new", 2)))
    for delay, expected_value, pending_count in [
        (timedelta(minutes=15), "old", 1),
        (timedelta(minutes=15, milliseconds=1), "new", 0),
    ]:
        assert table.read(START_TIME + delay).first().v == expected_value
        table.tidy(START_TIME + delay)
        assert table.pending().count() == pending_count
    assert not Table.open(spark, table.folder.path).is_due(
        START_TIME + timedelta(minutes=30)
    )


def test_read_shuffles_log_but_not_snapshot(spark, table):
    def find_shuffled_scans(node, shuffled=False):
        if node.nodeName().startswith("Scan") and shuffled:
            yield node.relation().location().rootPaths().head().getName()
        for index in range(node.children().size()):
            yield from find_shuffled_scans(
                node.children().apply(index), shuffled or "Exchange" in node.nodeName()
            )

    table.replace(
        changes(spark, (1, "a", 5), (2, "b", 5), (3, "c", 5), (4, "d", 5)), buckets=3
    )
    table.merge(changes(spark, (1, "new", 6), (2, "old", 4), (3, None, 7), (5, "e", 8)))
    table.publish("plans.bucketed")
    with (
        configured(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        configured(spark, "spark.sql.adaptive.enabled", "false"),
    ):
        for df in (table.read(), spark.table("plans.bucketed")):
            assert set(
                find_shuffled_scans(df._jdf.queryExecution().executedPlan())
            ) in ({"log-1"}, {"_write=1"})
            assert collect_sorted_rows(df.select("k", "v")) == [
                (1, "new"),
                (2, "b"),
                (4, "d"),
                (5, "e"),
            ]


def test_key_lookup_reads_one_bucket(spark, table):
    table.replace(changes(spark, *((key, "a", 1) for key in range(200))), buckets=20)
    matched_df = table.state_of(measure(spark.sql("VALUES (7)")), "v")
    assert [row.k for row in matched_df.collect()] == [7]
    assert (len(matched_df.inputFiles()), len(table.stored().inputFiles())) == (1, 20)


def test_file_operations_per_write_do_not_grow_with_snapshot_count(
    spark, table, monkeypatch
):
    def count_file_operations():
        with monkeypatch.context() as patch:
            patch.setattr(
                table.folder, "_files", fs_spy := Mock(wraps=table.folder._files)
            )
            table.append(changes(spark, (1, "a", 1)))
            table.tidy()
        return len(fs_spy.method_calls)

    table.compact()
    baseline_count = count_file_operations()
    first_snapshot = table.snapshot
    for version in range(2, 300):
        table.folder.create_text(
            f"snapshot-{version}/_snapshot.json",
            json.dumps(asdict(first_snapshot) | {"number": version}),
        )
    assert table.snapshot.number == 299
    assert count_file_operations() <= baseline_count


def test_table_is_readable_without_obsolete_folders(spark, table, tmp_path):
    for seq in range(3):
        table.merge(changes(spark, (seq, "a", seq)))
        table.compact()
    obsolete_names = [Path(folder).name for folder in table.obsolete_folders()]
    assert obsolete_names == ["log-0", "log-1", "snapshot-1", "log-2", "snapshot-2"]
    copy_path = shutil.copytree(
        table.folder.path,
        tmp_path / "copy",
        ignore=shutil.ignore_patterns(*obsolete_names),
    )
    assert content(Table.open(spark, str(copy_path))) == [(0, "a"), (1, "a"), (2, "a")]


def test_message_is_appended_once_even_after_compaction(spark, tmp_path):
    table = Table.create(spark, str(tmp_path), TableDefinition(COLUMNS))
    for rows in (
        [(1, "a", 1), (1, "a", 1)],
        [(1, "a", 1), (2, "b", 2)],
        [(2, "b", 2), (3, "c", 0)],
    ):
        table.append(table.unseen(changes(spark, *rows), changes(spark, *rows)))
        table.compact()
    assert content(table) == [(1, "a"), (1, "a"), (2, "b"), (3, "c")]


@pytest.mark.parametrize("hot", [0, 60, 120])
def test_clustered_write_with_hot_key_produces_multiple_files(spark, tmp_path, hot):
    skewed_df = spark.range(1320).selectExpr(f"IF(id <= 120, id, {hot}) AS k")
    file_ranges = collect_sorted_rows(
        stock.write_clustered(skewed_df, ["k"], str(tmp_path), 8)
        .groupBy("file_no")
        .agg(F.min("k"), F.max("k"))
    )
    assert len(file_ranges) > 1 and [file_no for file_no, _, _ in file_ranges] == list(
        range(len(file_ranges))
    )
    assert all(previous[2] < current[1] for previous, current in pairwise(file_ranges))


def test_clustered_files_have_sorted_non_overlapping_ranges(spark, data_dir):
    clustered_df = stock.write_clustered_stock(spark, data_dir)
    assert_rows_equal(
        clustered_df.drop("file_no"), query(stock_sql.STORED_ROWS, data_dir)
    )
    columns = ["mandt", "warehouse", "storage_bin", "material"]
    rows_by_file = [
        pq.read_table(path, columns=columns).to_pylist()
        for path in sorted(clustered_df.inputFiles())
    ]
    keys_by_file = [
        [[(value is not None, value or "") for value in row.values()] for row in rows]
        for rows in rows_by_file
    ]
    assert len(keys_by_file) > 1
    assert all(keys == sorted(keys) for keys in keys_by_file)
    assert all(
        previous[-1] < current[0] for previous, current in pairwise(keys_by_file)
    )
    assert collect_sorted_rows(clustered_df.groupBy("file_no").count()) == list(
        enumerate(map(len, rows_by_file))
    )
