"""Tests for streaming jobs across micro-batches, restarts, and crashes injected after writes to each table."""

import os
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from rowferry import Options
from rowferry.operators.changes import flag_deletes
from rowferry.plans import units_sql
from rowferry.plans.export import RequestWriter, write_requests
from rowferry.plans.stock import initialize_table
from rowferry.sinks.quarantine import get_quarantine_table
from rowferry.sinks.table import IncompatibleTableError, Table
from rowferry.sources import datasets
from rowferry.sources.datasets import (
    APPEND_RESPONSES_SCHEMA,
    FEED_MESSAGES_SCHEMA,
    FEED_SETTINGS_SCHEMA,
    STOCK_KEY,
    STOCK_SCHEMA,
    get_dataset_source,
)
from rowferry.sources.replay import split_into_micro_batches
from rowferry.streaming import monitors, portions, replication, views
from tests.awkward import ORDER_FIELDS, UNIT_FIELDS
from tests.support import (
    KEYLESS_FIELDS,
    START_TIME,
    FileStreamSource,
    make_arrow_table,
    assert_rows_equal,
    message,
    query,
    collect_sorted_rows,
    make_feed_setting,
    stock,
)


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


@pytest.fixture
def log(tmp_path):
    return FileStreamSource(tmp_path / "log", FEED_MESSAGES_SCHEMA)


@pytest.fixture
def despite_crashes(monkeypatch):
    """Return a runner that completes a job, crashing and restarting it after the first commit to each table."""
    original_commit = Table._commit

    def run_with_crashes(start_query):
        crashed_paths = set()

        def commit_and_crash(table, *args, **kwargs):
            result = original_commit(table, *args, **kwargs)
            if table.folder.path not in crashed_paths:
                crashed_paths.add(table.folder.path)
                raise OSError("planned crash")
            return result

        monkeypatch.setattr(Table, "_commit", commit_and_crash)
        while True:
            try:
                start_query().awaitTermination()
                break
            except (OSError, StreamingQueryException) as exc:
                assert "planned crash" in str(exc)
        assert crashed_paths

    return run_with_crashes


def read(spark, target, *columns):
    return collect_sorted_rows(Table.open(spark, target).read().select(*columns))


def test_stored_log_is_fully_replayed_in_multiple_micro_batches(
    spark, awkward_dir, target
):
    stored_source = get_dataset_source(awkward_dir, "feed_messages")
    source = split_into_micro_batches(spark, stored_source)
    row_counts = []
    portions.start(
        source.stream(spark),
        target,
        lambda batch_df, _: row_counts.append(batch_df.count()),
    ).awaitTermination()
    assert len(row_counts) == 3 and all(row_counts)
    assert_rows_equal(source.read(spark), stored_source.read(spark))
    assert split_into_micro_batches(spark, source).path == source.path


def test_large_log_is_replayed_in_size_limited_micro_batches(
    spark, log, target, monkeypatch
):
    for seq in range(5):
        log.deliver(message(seq, "a"))
    monkeypatch.setattr(datasets, "PORTION_BYTES", 1)
    source = split_into_micro_batches(
        spark, replace(log.source, files_per_portion=None)
    )
    row_counts = []
    portions.start(
        source.stream(spark),
        target,
        lambda batch_df, _: row_counts.append(batch_df.count()),
    ).awaitTermination()
    assert row_counts == [1] * 5


def test_file_with_year_old_mtime_is_processed_after_restart(spark, log, target):
    replication.replicate_stream(
        spark, log.deliver(message(2, "a,1,I")), target
    ).awaitTermination()
    log.deliver(message(1, "b,2,I"))
    os.utime(
        log.folder / "1.parquet", ((START_TIME - timedelta(days=365)).timestamp(),) * 2
    )
    replication.replicate_stream(spark, log.source, target).awaitTermination()
    assert read(spark, target, "K") == [("a",), ("b",)]


def test_late_upsert_does_not_restore_deleted_key(spark, log, target, despite_crashes):
    first_message = message(1, "a,1,I\nb,1,I\nbad")
    log.deliver(first_message, message(3, "a,,D"))
    despite_crashes(lambda: replication.replicate_stream(spark, log.source, target))
    log.deliver(message(2, "a,late,U\nb,2,U"), first_message)
    resumed_batch_ids = []
    replication.replicate_stream(
        spark, log.source, target, after_write=resumed_batch_ids.append
    ).awaitTermination()
    assert resumed_batch_ids == [1]
    assert read(spark, target, "K", "V") == [("b", "2")]
    assert get_quarantine_table(spark, target).read().count() == 1


def test_restart_requires_same_options_but_not_processed_files(spark, log, target):
    replication.replicate_stream(
        spark, log.deliver(message(1, "a,1,I")), target
    ).awaitTermination()
    with pytest.raises(IncompatibleTableError):
        replication.replicate_stream(
            spark, log.source, target, Options(insert_timestamp=True)
        )
    log.deliver(message(2, "x,y", KEYLESS_FIELDS))
    (log.folder / "0.parquet").unlink()
    replication.replicate_stream(spark, log.source, target).awaitTermination()
    assert read(spark, f"{target}/_quarantine", "reason", "record") == [
        ("layout", "x,y")
    ]


def test_running_stream_ingests_new_files(spark, log, target):
    streaming_query = replication.replicate_stream(
        spark, log.deliver(message(1, "a,1,I")), target, every="50 milliseconds"
    )
    try:
        log.deliver(message(2, "a,2,U"))
        streaming_query.processAllAvailable()
    finally:
        streaming_query.stop()
    assert read(spark, target, "K", "V") == [("a", "2")]


def test_resumed_replication_matches_uninterrupted_run(spark, data_dir):
    resumed_df = replication.resume_unit_replication(spark, data_dir)
    assert_rows_equal(
        resumed_df.drop("insert_ts"), query(units_sql.CURRENT_UNITS, data_dir)
    )
    timestamps = collect_sorted_rows(
        resumed_df.select("msg_seq", "insert_ts").distinct()
    )
    assert len(timestamps) == len(dict(timestamps)) and all(
        insert_ts for _, insert_ts in timestamps
    )


def test_append_stream_deduplicates_resent_batch(spark, log, target, despite_crashes):
    unindexed = message(2, "b,2", KEYLESS_FIELDS)
    log.deliver(message(1, "a,1\na,1", KEYLESS_FIELDS, 0), unindexed)
    despite_crashes(lambda: replication.append_stream(spark, log.source, target))
    resent = message(3, "a,1\na,1", KEYLESS_FIELDS, 0)
    different_body = message(4, "c,3", KEYLESS_FIELDS, 0)
    log.deliver(resent, different_body, unindexed, message(5, "b,2", KEYLESS_FIELDS))
    despite_crashes(lambda: replication.append_stream(spark, log.source, target))
    assert read(spark, target, "K", "msg_seq") == [
        ("a", 1),
        ("a", 1),
        ("b", 2),
        ("b", 5),
        ("c", 4),
    ]


def test_micro_batch_compacted_before_crash_is_not_appended_again(
    spark, log, target, monkeypatch
):
    def compact_and_crash(table):
        table.compact()
        raise OSError("planned crash")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "tidy", compact_and_crash)
        replication.append_stream(
            spark, log.deliver(message(1, "a,1", KEYLESS_FIELDS, 0)), target
        ).awaitTermination()
    log.deliver(message(2, "a,1", KEYLESS_FIELDS, 0))
    replication.append_stream(spark, log.source, target).awaitTermination()
    assert read(spark, target, "K", "msg_seq") == [("a", 1)]


def test_transform_stream_handles_new_layouts_and_emits_each_message_once(
    spark, log, target, despite_crashes
):
    settings_df = spark.createDataFrame(
        make_arrow_table(
            [make_feed_setting(1, listed="K"), make_feed_setting(2)],
            FEED_SETTINGS_SCHEMA,
        )
    )
    first_message = message(1, "007,a,I\nbad")
    log.deliver(first_message)
    log.deliver(
        first_message, message(2, "08,b", KEYLESS_FIELDS), message(3, "bad", feed_id=2)
    )
    despite_crashes(
        lambda: replication.transform_stream(log.source, settings_df, target)
    )
    assert read(spark, target, "msg_seq", "body") == [
        (1, '"7","a","I"\n'),
        (2, '"8","b"\n'),
        (3, ""),
    ]
    assert read(spark, f"{target}/_quarantine", "msg_seq", "record") == [
        (1, "bad"),
        (3, "bad"),
    ]


def test_streaming_requests_match_batch_output(spark, log, target, despite_crashes):
    first_message = message(1, "a,1,I\nbad\nb,,D")
    log.deliver(first_message)
    log.deliver(first_message, message(2, "c,3,I"), message(3, "d,4", KEYLESS_FIELDS))
    source = log.source
    batch_table = write_requests(spark, source, f"{target}-batch")
    despite_crashes(
        lambda: replication.write_requests_stream(
            RequestWriter.prepare(spark, source, target), source
        )
    )
    assert_rows_equal(Table.open(spark, target).read(), batch_table.read())
    assert read(spark, f"{target}/_quarantine", "msg_seq", "reason") == [
        (1, "field_count"),
        (3, "layout"),
    ]


def test_merge_stream_resumes_without_reverting_initial_rows(
    spark, tmp_path, target, despite_crashes
):
    initial_df = spark.createDataFrame(
        make_arrow_table([stock(5, "a", "1", "D"), stock(6, "b", "2")], STOCK_SCHEMA)
    )
    changes = FileStreamSource(tmp_path / "changes", STOCK_SCHEMA)
    changes.deliver(stock(5, "a", "9"), stock(8, "b", None, "D"))
    stream_df = flag_deletes(
        changes.deliver(stock(7, "b", "3"), stock(9, "c", "4")).stream(spark)
    )
    despite_crashes(
        lambda: replication.merge_stream(
            stream_df, initialize_table(initial_df, STOCK_KEY, target)
        )
    )
    assert read(spark, target, "material", "stock_value") == [("a", 1), ("c", 4)]


def test_totals_retract_old_values_without_double_counting(
    spark, tmp_path, target, despite_crashes
):
    initial_df = spark.createDataFrame(
        make_arrow_table(
            [stock(1, "a", "10"), stock(2, "b", "5", uom="L")], STOCK_SCHEMA
        )
    )
    changes = FileStreamSource(tmp_path / "changes", STOCK_SCHEMA)

    def get_totals_after(*rows):
        stream_df = flag_deletes(changes.deliver(*rows).stream(spark))
        despite_crashes(
            lambda: views.maintain_totals(
                initial_df, stream_df, views.STOCK_TOTALS, target
            )
        )
        return read(spark, target, "uom", "live_rows", "total_value")

    assert get_totals_after(stock(4, "a", "20"), stock(5, "c", "1")) == [
        ("KG", 2, 21),
        ("L", 1, 5),
    ]
    assert get_totals_after(
        stock(3, "a", "99"), stock(6, "b", "7"), stock(7, "c", None, "D")
    ) == [("KG", 2, 27)]


def test_change_discarded_in_tie_with_initial_row_is_not_retracted(
    spark, tmp_path, target
):
    initial_df = spark.createDataFrame(
        make_arrow_table([stock(1, "a", "10")], STOCK_SCHEMA)
    )
    changes = FileStreamSource(tmp_path / "changes", STOCK_SCHEMA)
    changes.deliver(stock(1, "a", "99"))
    stream_df = flag_deletes(changes.deliver(stock(2, "a", "20")).stream(spark))
    views.maintain_totals(
        initial_df, stream_df, views.STOCK_TOTALS, target
    ).awaitTermination()
    assert read(spark, target, "live_rows", "total_value") == [(1, 20)]


def test_order_view_updates_when_items_move_between_orders(
    spark, tmp_path, target, despite_crashes
):
    orders = FileStreamSource(tmp_path / "orders")
    units = FileStreamSource(tmp_path / "units")

    def make_order_message(seq, order_id, operation="I"):
        return message(seq, f"100,{order_id},,,,,,,{operation}", ORDER_FIELDS)

    def make_item_message(seq, item_number, order_id):
        return message(
            seq, f"100,7,{item_number},{order_id},,,,,,,,2.50,,,,,,,I", UNIT_FIELDS
        )

    def refresh_view():
        despite_crashes(
            lambda: views.maintain_order_view(
                spark, orders.source, units.source, target
            )
        )
        return read(
            spark, target, "order_id", "item_count", "unit_count", "item_amount"
        )

    orders.deliver(make_order_message(1, "01"), make_order_message(2, "03"))
    units.deliver(make_item_message(1, 10, "1"), make_item_message(2, 20, "2"))
    assert refresh_view() == [("1", 1, 1, 2.5), ("3", 0, 0, 0)]
    orders.deliver(make_order_message(3, "02"), make_order_message(4, "03", "D"))
    units.deliver(make_item_message(3, 10, "2"))
    assert refresh_view() == [("1", 0, 0, 0), ("2", 2, 1, 5)]


def test_counters_are_readable_between_micro_batches_and_persist_across_restarts(
    spark, log, target, despite_crashes
):
    for seconds, expected in [(0, (1, 2, None)), (2, (2, 4, 2))]:
        log.deliver(
            message(
                seconds, "a\nb", received_at=START_TIME + timedelta(seconds=seconds)
            )
        )
        despite_crashes(
            lambda: monitors.watch_throughput(log.source.stream(spark), target)
        )
        assert read(spark, target, "messages", "total_rows", "rows_per_second") == [
            expected
        ]


def test_late_arriving_layout_renumbers_registry(spark, log, target, despite_crashes):
    for msg, expected in [
        (message(5, ""), [(1, 5, 3)]),
        (message(1, "", KEYLESS_FIELDS), [(1, 1, 2), (2, 5, 3)]),
    ]:
        log.deliver(msg)
        despite_crashes(
            lambda: monitors.watch_layouts(log.source.stream(spark), target)
        )
        assert read(spark, target, "layout_no", "first_seq", "field_count") == expected
    assert read(spark, target, "fields.Name")[0] == (("K", "V"),)


def test_load_completes_once_all_batches_preceding_marker_arrive(spark, log, target):
    def get_load_state_after(*messages):
        monitors.watch_loads(
            log.deliver(*messages).stream(spark), target
        ).awaitTermination()
        return collect_sorted_rows(
            monitors.read_load_states(spark, target).select(
                "batches_seen", "load_state"
            )
        )

    assert get_load_state_after(
        *(message(index, "", index=index) for index in [*range(1, 64), 65])
    ) == [(64, "no_marker")]
    assert get_load_state_after(message(64, "", index=64, kind="Element")) == [
        (63, "incomplete")
    ]
    assert get_load_state_after(message(0, "", index=0), message(99, "", index=1)) == [
        (64, "complete")
    ]


def test_response_confirms_message_regardless_of_arrival_order(
    spark, tmp_path, log, target
):
    responses = FileStreamSource(tmp_path / "responses", APPEND_RESPONSES_SCHEMA)

    def get_overdue_flags_after(sent_seq, acked_seq):
        response = {
            "response_id": acked_seq,
            "msg_seq": acked_seq,
            "started_at": START_TIME,
            "finished_at": START_TIME,
        }
        streams = log.deliver(message(sent_seq, "a")).stream(spark), responses.deliver(
            response
        ).stream(spark)
        monitors.watch_confirmations(*streams, target).awaitTermination()
        return read(spark, target, "msg_seq", "overdue")

    assert get_overdue_flags_after(sent_seq=1, acked_seq=2) == [(1, True)]
    assert get_overdue_flags_after(sent_seq=2, acked_seq=1) == [(1, False), (2, False)]


def test_late_message_merges_two_active_periods(spark, log, target):
    def get_periods_after(*minutes):
        log.deliver(
            *(
                message(minute, "", received_at=START_TIME + timedelta(minutes=minute))
                for minute in minutes
            )
        )
        monitors.watch_activity(log.source.stream(spark), target).awaitTermination()
        return collect_sorted_rows(
            monitors.read_active_periods(spark, target).select(
                "messages", "silence_seconds"
            )
        )

    assert get_periods_after(1, 31) == [(1, None), (1, 1800)]
    assert get_periods_after(16, 31) == [(3, None)]
