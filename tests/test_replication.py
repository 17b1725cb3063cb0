from datetime import timedelta

import pytest

from rowferry import Mode, Options
from rowferry.operators import layout
from rowferry.operators.layout import LayoutError
from rowferry.plans import replication, scans, scans_sql
from rowferry.plans.replication import replicate
from rowferry.sinks.quarantine import RejectedRecordError, get_quarantine_table
from rowferry.sinks.table import IncompatibleTableError, Table
from tests.support import (
    KEYED_FIELDS,
    KEYLESS_FIELDS,
    OPERATION_FIELD,
    START_TIME,
    Field,
    FileStreamSource,
    assert_rows_equal,
    message,
    query,
    collect_sorted_rows,
)


@pytest.fixture
def inbox(tmp_path):
    return FileStreamSource(tmp_path / "inbox")


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


def content(table):
    return collect_sorted_rows(table.read().select("K", "V"))


def test_latest_change_per_key_replaces_entire_row(spark, inbox, target):
    source = inbox.deliver(
        message(3, "restored,c,I\nlate,,D"),
        message(1, "updated,a,\ndeleted,a,\nrestored,a,\nemptied,a,\n,a,\nodd code,a,"),
        message(
            2,
            "updated,x,U\nupdated,b,U\ndeleted,,D\nrestored,,D\nemptied,,U\n,b,U\nodd code,b,d",
        ),
        message(0, "unknown,a,U\nabsent,,D\nlate,a,U"),
    )
    assert dict(content(replicate(spark, source, target).table)) == {
        "updated": "b",
        "restored": "c",
        "emptied": None,
        None: "b",
        "odd code": "b",
        "unknown": "a",
    }


def test_invalid_records_are_quarantined_without_affecting_valid_records(
    spark, inbox, target
):
    # The attributes of message 3 are intentionally truncated.
    source = inbox.deliver(
        message(1, "a,1,I\nb,far too long,D\nc\nb,2,I"),
        message(2, "d,3", KEYLESS_FIELDS),
        message(3, "e,4,I", attributes='{"ABAP":'),
        message(4, "f,5,I", kind="Element"),
    )
    replica = replicate(spark, source, target)
    assert content(replica.table) == [("a", "1"), ("b", "2")]
    assert collect_sorted_rows(replica.quarantine.read()) == [
        (1, 1, "value", ("V",), "b,far too long,D", None),
        (1, 2, "field_count", (), "c", None),
        (2, 0, "layout", (), "d,3", None),
        (3, None, "broken", (), None, ('{"ABAP":', "e,4,I")),
    ]


@pytest.mark.parametrize(
    "fields, body",
    [(KEYED_FIELDS, "a,1,I\nbad"), (KEYLESS_FIELDS, "a,1\na,1\nbad")],
    ids=["merged", "appended"],
)
def test_replication_is_idempotent_and_incremental(spark, inbox, target, fields, body):
    def run_replication(day):
        replica = replicate(
            spark,
            inbox.source,
            target,
            Options(insert_timestamp=True),
            START_TIME + timedelta(day),
        )
        return collect_sorted_rows(replica.table.read()), collect_sorted_rows(
            replica.quarantine.read()
        )

    inbox.deliver(*[message(2, body, fields)] * 2)
    rows, rejects = run_replication(0)
    assert (len(rows), len(rejects)) == (body.count("a,"), 1)
    assert run_replication(1) == (rows, rejects)
    inbox.deliver(message(1, body.replace("a,", "b,"), fields))
    final_rows, final_rejects = run_replication(2)
    assert (final_rows[: len(rows)], len(final_rows), len(final_rejects)) == (
        rows,
        2 * len(rows),
        2,
    )


def test_rejects_target_created_with_different_options(spark, inbox, target):
    table = replicate(spark, inbox.deliver(message(1, "01,a,I")), target).table
    with pytest.raises(IncompatibleTableError):
        replicate(spark, inbox.source, target, Options(alpha_fields=("K",)))
    assert content(table) == [("01", "a")]


def test_batch_without_valid_rows_for_existing_target_only_updates_quarantine(
    spark, inbox, target, tmp_path
):
    replicate(spark, inbox.deliver(message(1, "a,1", KEYLESS_FIELDS)), target)
    batches = [
        [],
        [message(2, None, kind="Element"), message(3, "x", attributes=None)],
        [message(4, "b,2,I")],
    ]
    for index, batch in enumerate(batches):
        replica = replicate(
            spark, FileStreamSource(tmp_path / str(index)).deliver(*batch), target
        )
    assert content(replica.table) == [("a", "1")]
    assert collect_sorted_rows(
        replica.quarantine.read().select("msg_seq", "reason")
    ) == [(3, "broken"), (4, "layout")]


def test_single_feed_matches_layout_by_field_names(spark, inbox, target):
    widened_fields = [KEYED_FIELDS[0], Field("V", length=20), OPERATION_FIELD]
    source = inbox.deliver(message(1, "a,1,I"), message(2, "b,2,I", widened_fields))
    assert content(replicate(spark, source, target).table) == [("a", "1"), ("b", "2")]


def test_layout_inference_searches_beyond_initial_sample(
    spark, inbox, target, monkeypatch
):
    monkeypatch.setattr(layout, "FIRST_MESSAGES", 2)
    source = inbox.deliver(
        *(message(seq, None, kind="Element") for seq in range(3)), message(3, "a,1,I")
    )
    assert content(replicate(spark, source, target).table) == [("a", "1")]


def test_stripping_leading_zeros_preserves_zero_in_scientific_notation(
    spark, inbox, target
):
    source = inbox.deliver(
        message(
            1, "a,0E+00,I\nb,0.5,I", [KEYED_FIELDS[0], Field("V", "F"), OPERATION_FIELD]
        )
    )
    assert content(
        replicate(spark, source, target, Options(alpha_fields=("V",))).table
    ) == [("a", 0), ("b", 0.5)]


def test_incremental_load_uses_target_layout(spark, inbox, target, tmp_path):
    replicate(spark, inbox.deliver(message(1, "a,1,I")), target)
    incremental_source = FileStreamSource(tmp_path / "later").deliver(
        message(2, "x,y", KEYLESS_FIELDS), message(3, "b,2,I")
    )
    assert content(replicate(spark, incremental_source, target).table) == [
        ("a", "1"),
        ("b", "2"),
    ]


@pytest.mark.parametrize(
    "fields", [[], [Field("A", has_entry=False)], [Field("/A"), Field("_A")]]
)
def test_feed_without_valid_layout_does_not_create_table(spark, inbox, target, fields):
    with pytest.raises(LayoutError):
        replicate(spark, inbox.deliver(message(1, "a", fields)), target)
    assert Table.find(spark, target) is None


@pytest.mark.parametrize("failing", ["target", "_quarantine"])
def test_write_failure_fails_job(spark, inbox, target, monkeypatch, failing):
    def fake_commit(table, *_):
        if table.folder.path.endswith(failing):
            raise OSError("disk full")

    monkeypatch.setattr(Table, "_commit", fake_commit)
    with pytest.raises(OSError, match="disk full"):
        replicate(spark, inbox.deliver(message(1, "a,1,I\nbad")), target)


def test_replicates_layout_with_hundreds_of_fields(spark, inbox, target):
    fields = [
        KEYED_FIELDS[0],
        *(Field(f"F{index}", "P", 15, 2) for index in range(300)),
        OPERATION_FIELD,
    ]
    source = inbox.deliver(
        message(1, ",".join(["a", *map(str, range(300)), "I"]), fields)
    )
    assert collect_sorted_rows(replicate(spark, source, target).table.read()) == [
        ("a", *range(300), "I", 1, 0)
    ]


def test_strict_mode_writes_nothing_if_any_record_is_rejected(spark, inbox, target):
    table = replicate(
        spark, inbox.deliver(message(1, "a,1,I")), target, strict=True
    ).table
    with pytest.raises(RejectedRecordError, match="field_count"):
        replicate(spark, inbox.deliver(message(2, "a,2,U\nbad")), target, strict=True)
    assert content(table) == [("a", "1")]


def test_initial_load_ends_at_last_marker_of_each_run(spark, inbox, target):
    source = inbox.deliver(
        message(1, "a,1,"),
        message(2, None, kind="Element"),
        message(3, "b,2,"),
        message(4, "c,3,", run_id=2),
        message(5, None, kind="Element"),
        message(6, "a,9,U"),
    )
    for _ in range(2):
        assert content(replication.load_initial(spark, source, target).table) == [
            ("a", "1"),
            ("b", "2"),
        ]


def test_resync_replaces_drifted_table_and_replication_resumes(
    spark, inbox, target, tmp_path
):
    table = replicate(
        spark, inbox.deliver(message(1, "surplus,1,I\nstale,1,I")), target
    ).table
    inbox.deliver(message(11, "changed,new,U\ngone,,D"))
    reload_source = FileStreamSource(tmp_path / "reload").deliver(
        message(10, "stale,2,\nbad"), message(12, "changed,old,\ngone,old,")
    )
    resynced_df = replication.resync(spark, inbox.source, reload_source, target)
    assert collect_sorted_rows(resynced_df.select("K", "V", "_origin")) == [
        ("changed", "new", "change"),
        ("stale", "2", "reload"),
    ]
    assert get_quarantine_table(spark, f"{target}/_reload").read().count() == 1
    replicate(
        spark,
        FileStreamSource(tmp_path / "later").deliver(message(13, "stale,3,U")),
        target,
    )
    assert content(table) == [("changed", "new"), ("stale", "3")]


def test_resync_is_preserved_after_replay_late_changes_and_compaction(
    spark, inbox, target, tmp_path
):
    reload_source = FileStreamSource(tmp_path / "reload").deliver(
        message(10, "kept,1,"), message(12, "changed,old,")
    )
    replication.resync(
        spark,
        inbox.deliver(message(1, "vanished,1,I\nkept,0,U")),
        reload_source,
        target,
    )
    Table.open(spark, target).compact()
    table = replicate(spark, inbox.deliver(message(11, "changed,new,U")), target).table
    assert content(table) == [("changed", "new"), ("kept", "1")]


def test_repaired_records_never_overwrite_newer_ones(spark, inbox, target, either_join):
    fields = [KEYED_FIELDS[0], Field("V", "I"), OPERATION_FIELD]
    replica = replicate(
        spark,
        inbox.deliver(message(1, "a,1,I\na,2-,U\nb,3-,U\nb,4,U\nc,x-,U", fields)),
        target,
    )
    repairs = {"V": (r"^(.*)-$", "-$1")}
    repaired_df = replication.replay_repaired(replica, repairs)
    assert collect_sorted_rows(repaired_df.select("K", "V", "takes_effect")) == [
        ("a", -2, True),
        ("b", -3, False),
    ]
    assert replication.replay_repaired(replica, repairs).count() == 0
    assert content(replica.table) == [("a", -2), ("b", 4)]
    assert collect_sorted_rows(replica.quarantine.read().select("record")) == [
        ("c,x-,U",)
    ]


def test_append_change_log_is_idempotent(spark, inbox, target):
    source = inbox.deliver(message(1, "a,1,I\na,,D"))
    for _ in range(2):
        change_log = replication.append_change_log(
            spark, source, target, Options(Mode.OPTIMIZE)
        )
        assert collect_sorted_rows(
            change_log.read().select("row_pos", "_change_type")
        ) == [(0, "UPSERT"), (1, "DELETE")]


def test_scans_are_appended_with_processing_time(spark, data_dir):
    appended_df = scans.append_scans(spark, data_dir, START_TIME)
    assert_rows_equal(
        appended_df.drop("insert_ts"),
        query(scans_sql.SCANS_WITHOUT_PROCESSING_TIME, data_dir),
    )
    assert collect_sorted_rows(appended_df.select("insert_ts").distinct()) == [
        (START_TIME,)
    ]
