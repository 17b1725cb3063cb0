"""Tests for the audit jobs, using small synthetic inputs and hand-computed expected results."""

from datetime import date, timedelta

import pytest

from rowferry.plans import audit, orders, quality, stock, transport, units
from tests import support
from tests.awkward import ORDER_FIELDS, UNIT_FIELDS
from tests.support import (
    KEYED_FIELDS,
    OPERATION_FIELD,
    START_TIME,
    Field,
    message,
    collect_sorted_rows,
    make_feed_setting,
    write_datasets,
)


def at(days=0, minutes=0):
    return START_TIME + timedelta(days=days, minutes=minutes)


@pytest.fixture(scope="module")
def stock_dir(tmp_path_factory):
    """Write stock datasets covering CDC edge cases.

    Includes a sequence tie with a stored row, a duplicate, a null key, a late-arriving upsert,
    and changes exactly on period boundaries.
    """
    changes = [
        (5, "a", "99", at(minutes=5)),
        *[(7, "a", "20", at(minutes=15))] * 2,
        (9, None, None, at(1)),
        (10, "b", "3", at(7)),
        (8, None, "2", at(8)),
        (11, "a", "20", at(8)),
        (12, "c", None, at(8)),
        (13, "a", "30", at(14)),
    ]
    return write_datasets(
        tmp_path_factory.mktemp("stock"),
        stock_replica=[support.stock(5, "a", "10"), support.stock(6, None, "1")],
        stock_changes=[
            support.stock(*row, "U" if row[2] else "D", insert_ts=insert_ts)
            for *row, insert_ts in changes
        ],
    )


def test_read_at_staleness_bound_is_served_from_stored_rows(spark, stock_dir):
    reads_df = stock.read_within_staleness(spark, stock_dir).select(
        "read_at", "served_from", "material", "stock_value"
    )
    boundary = at(minutes=15)
    assert collect_sorted_rows(reads_df) == [
        (boundary, "stored", None, 1),
        (boundary, "stored", "a", 10),
        (at(1), "merged", "a", 20),
    ]


def test_history_links_each_version_to_its_successor(spark, stock_dir):
    assert collect_sorted_rows(
        audit.stock_history(spark, stock_dir).select(
            "msg_seq", "stock_value", "next_seq", "ended_by"
        )
    ) == [
        (5, 10, 7, "update"),
        (6, 1, 8, "update"),
        (7, 20, 11, "update"),
        (8, 2, 9, "delete"),
        (10, 3, None, None),
        (11, 20, 13, "update"),
        (13, 30, None, None),
    ]


def test_change_effects_are_classified_in_sequence_order(spark, stock_dir):
    effects_df = audit.stock_change_effects(spark, stock_dir)
    assert collect_sorted_rows(
        effects_df.select("msg_seq", "effect", "value_before", "value_after")
    ) == [
        (5, "stale", None, None),
        (7, "update", 10, 20),
        (8, "update", 1, 2),
        (9, "delete", 2, None),
        (10, "insert", None, 3),
        (11, "unchanged", 20, 20),
        (12, "delete_absent", None, None),
        (13, "update", 20, 30),
    ]


def test_net_changes_include_week_start_and_exclude_week_end(spark, stock_dir):
    changes_df = audit.stock_net_changes(spark, stock_dir)
    actual = collect_sorted_rows(
        changes_df.select("material", "net_change", "value_before", "value_after")
    )
    assert actual == [("b", "insert", None, 3)]


def test_apply_cycles_report_insert_update_and_delete_counts(spark, stock_dir):
    assert collect_sorted_rows(audit.stock_apply_cycles(spark, stock_dir)) == [
        (at(), 1, 1, 0, 0, 0, 2),
        (at(minutes=15), 1, 1, 0, 1, 0, 2),
        (at(1), 1, 1, 0, 0, 1, 1),
        (at(7), 1, 1, 1, 0, 0, 2),
        (at(8), 3, 3, 0, 1, 0, 2),
        (at(14), 1, 1, 0, 1, 0, 2),
    ]


def test_daily_balances_ignore_late_arriving_stale_change(spark, stock_dir):
    balances = [(4, 2, 21), (5, 1, 20), (11, 2, 23), (12, 2, 23), (18, 2, 33)]
    expected = [
        (date(2024, 3, day), "W1", row_count, value, 0)
        for day, row_count, value in balances
    ]
    assert collect_sorted_rows(audit.stock_daily_balances(spark, stock_dir)) == expected


def test_arrival_order_errors_report_restored_deleted_key(spark, stock_dir):
    errors_df = audit.arrival_order_errors(spark, stock_dir)
    assert collect_sorted_rows(
        errors_df.select("material", "error", "due_value", "held_value")
    ) == [(None, "restored", None, 2)]


@pytest.fixture(scope="module")
def order_dir(tmp_path_factory):
    def make_order(seq, order_id, amount="", operation="I", client="100"):
        return message(
            seq, f"{client},{order_id},,,,{amount},,,{operation}", ORDER_FIELDS
        )

    def make_item(seq, order_id, client="100"):
        return message(
            seq, f"{client},7,{seq},{order_id},,,,,,,,2.50,,,,,,,I", UNIT_FIELDS
        )

    messages = [
        make_order(1, "01", 1),
        make_order(2, "2", 2),
        make_order(3, "3", 3, client=""),
        make_order(4, "4", operation="D"),
    ]
    return write_datasets(
        tmp_path_factory.mktemp("orders"),
        order_messages=[*messages, make_order(11, "5", 5)],
        order_reload_messages=[
            make_order(10, "001", 9),
            make_order(12, "3", 3, client=""),
            make_order(13, "5", 5),
        ],
        unit_messages=[
            make_item(1, "0001"),
            make_item(2, "3", client=""),
            make_item(3, "3"),
            make_item(4, "04"),
            make_item(5, ""),
        ],
    )


def test_reconciles_replica_as_of_reload_start(spark, order_dir):
    assert collect_sorted_rows(orders.reconcile_orders(spark, order_dir)) == [
        ("100", "1", "different", ("_ns_amount",), 1, 9),
        ("100", "2", "surplus", (), 2, None),
        ("100", "5", "missing", (), None, 5),
    ]


def test_item_is_orphaned_without_matching_order_for_same_client(spark, order_dir):
    orphans_df = units.orphan_units(spark, order_dir).select(
        "order_id", "cause", "deleted_seq"
    )
    assert collect_sorted_rows(orphans_df) == [
        ("3", "never_seen", None),
        ("4", "deleted", 4),
    ]


@pytest.fixture(scope="module")
def feed_dir(tmp_path_factory):
    drifted_fields = [OPERATION_FIELD, Field("K"), Field("N")]
    messages = [
        message(1, "01,a,I\n2,b,I", index=0),
        message(2, "", drifted_fields, 3),
        message(3, "03,c,I", KEYED_FIELDS, 3),
    ]
    columns = [("K", "STRING", None), ("V", "STRING", 9), ("OLD", "DATE", None)]
    attempts = [(1, "TIMEOUT"), (1, None), (1, None), (3, "TIMEOUT"), (3, "TIMEOUT")]
    return write_datasets(
        tmp_path_factory.mktemp("feeds"),
        feed_messages=messages * 2,
        feed_settings=[
            make_feed_setting(1, listed="K, V"),
            make_feed_setting(2, listed="K"),
            make_feed_setting(3, listed="K", alpha_conversion=False),
        ],
        target_columns=[
            make_feed_setting(
                1,
                column_no=1,
                target_column=name,
                target_type=data_type,
                max_length=max_length,
                is_key=False,
            )
            for name, data_type, max_length in columns
        ],
        append_responses=[
            {
                "response_id": response_id,
                "msg_seq": seq,
                "started_at": START_TIME,
                "finished_at": at(response_id),
                "error_code": code,
            }
            for response_id, (seq, code) in enumerate(attempts)
        ],
    )


def test_alpha_field_with_leading_space_is_reported_as_unknown(spark, feed_dir):
    assert collect_sorted_rows(quality.check_alpha_settings(spark, feed_dir)) == [
        (1, " V", "unknown", None),
        (1, "K", "applied", 2),
        (2, "K", "no_layout", None),
        (3, "K", "switched_off", None),
    ]


def test_duplicate_row_is_not_counted_as_resent_batch(spark, feed_dir):
    actual = collect_sorted_rows(transport.batch_index_gaps(spark, feed_dir))
    assert actual == [(1, 1, 1, 2, "missing", 0), (1, 1, 3, 3, "resent", 2)]


def test_second_successful_write_is_reported_as_duplicate(spark, feed_dir):
    assert collect_sorted_rows(transport.duplicate_writes(spark, feed_dir)) == [
        (1, 1, 2, 2, at(1), at(2))
    ]


def test_error_summary_counts_messages_by_retry_outcome(spark, feed_dir):
    assert collect_sorted_rows(transport.write_error_summary(spark, feed_dir)) == [
        (1, "TIMEOUT", 3, 2, 1, 1)
    ]
