import csv
import io
import json

import pytest
from rowferry.plans import transport
from rowferry.plans.replication import replicate
from rowferry.sinks.table import Table
from rowferry.sources.datasets import (
    APPEND_RESPONSES_SCHEMA,
    FEED_MESSAGES_SCHEMA,
    FEED_SETTINGS_SCHEMA,
    Source,
)
from tests.support import (
    OPERATION_FIELD,
    START_TIME,
    Field,
    make_arrow_table,
    assert_rows_equal,
    message,
    query,
    write_datasets,
)

TYPED_FIELDS = [
    Field("/K/DAY", "D", key=True),
    Field("AMOUNT", "P", 15, 2),
    Field("CODE", length=4),
    OPERATION_FIELD,
]


def create_input_dfs(spark, messages, settings=()):
    log_df = spark.createDataFrame(make_arrow_table(messages, FEED_MESSAGES_SCHEMA))
    return log_df, spark.createDataFrame(
        make_arrow_table(list(settings), FEED_SETTINGS_SCHEMA)
    )


def test_writes_messages_unchanged_and_partitioned_by_class(spark, tmp_path):
    messages_by_class = {
        "data": message(1, "a"),
        "marker": message(2, "", kind="Element"),
        "broken": message(3, None, []),
    }
    transport.split_by_class(
        create_input_dfs(spark, list(messages_by_class.values()))[0],
        str(tmp_path / "out"),
    )
    for class_name, expected in messages_by_class.items():
        assert_rows_equal(
            spark.read.parquet(f"{tmp_path}/out/message_class={class_name}"),
            make_arrow_table([expected], FEED_MESSAGES_SCHEMA),
        )


def test_exports_unwritten_messages_unchanged_and_deduplicated(
    spark, tmp_path, either_join
):
    written = message(1, "a,1,I")
    unwritten = message(2, "b,2,I")
    response = {
        "response_id": 1,
        "msg_seq": 1,
        "started_at": START_TIME,
        "finished_at": START_TIME,
    }
    replay_source = Source(str(tmp_path), FEED_MESSAGES_SCHEMA)
    responses_df = spark.createDataFrame(
        make_arrow_table([response], APPEND_RESPONSES_SCHEMA)
    )
    transport.export_unwritten_messages(
        create_input_dfs(spark, [written, unwritten, unwritten])[0],
        responses_df,
        replay_source,
    )
    assert_rows_equal(
        replay_source.read(spark), make_arrow_table([unwritten], FEED_MESSAGES_SCHEMA)
    )
