import json

import pyarrow as pa

from rowferry.operators import catalog, envelope
from tests.support import KEYED_FIELDS, KEYLESS_FIELDS, attributes, collect_sorted_rows


def create_log_df(spark, json_strings):
    table = pa.table(
        {
            "msg_seq": range(len(json_strings)),
            "attributes": pa.array(json_strings, pa.string()),
        }
    )
    return spark.createDataFrame(table).selectExpr("*", "1 AS feed_id")


def test_classifies_messages_and_extracts_batch_indexes(spark):
    cases = {
        attributes(KEYED_FIELDS, 7): ("data", 7, 3, 4),
        attributes(KEYED_FIELDS): ("data", None, 3, 4),
        '{"ABAP": {"Fields": [{"Name": "A"}]}}': ("data", None, 1, 0),
        attributes(KEYED_FIELDS, 8, "Element"): ("marker", 8, None, None),
        attributes([], 9): ("broken", None, None, None),
        None: ("broken", None, None, None),
    }
    actual = collect_sorted_rows(
        envelope.classify(create_log_df(spark, list(cases))).drop(
            "attributes", "feed_id"
        )
    )
    assert [row[1:] for row in actual] == list(cases.values())


def test_malformed_attributes_are_classified_as_broken(spark):
    # Attributes must be exactly one valid JSON object. Corrupt them by truncating at every offset,
    # adding extra content or breaking the syntax.
    valid_json = attributes(KEYED_FIELDS, 1)
    json_strings = [valid_json[:end] for end in range(len(valid_json))]
    json_strings += [
        valid_json + "x",
        valid_json + "}",
        valid_json + valid_json,
        f"[{valid_json}]",
    ]
    json_strings += [valid_json.replace('"', "'"), valid_json.replace("},{", "}{")]
    for classified_df in (
        envelope.classify(create_log_df(spark, json_strings)),
        envelope.identify(create_log_df(spark, json_strings), {}),
    ):
        assert collect_sorted_rows(
            classified_df.select("message_class", "batch_index").distinct()
        ) == [("broken", None)]


def test_layouts_are_compared_by_value(spark):
    json_strings = [
        attributes(KEYED_FIELDS, 0),
        attributes(KEYED_FIELDS, 1, respelled=True),
        attributes(KEYLESS_FIELDS, 2),
        attributes(KEYED_FIELDS),
    ]
    assert collect_sorted_rows(
        catalog.get_distinct_layouts(create_log_df(spark, json_strings)).select(
            "first_seq", "last_seq"
        )
    ) == [(0, 3), (2, 2)]


def test_layout_variant_lookup_matches_full_parse(spark):
    content = json.loads(attributes(KEYED_FIELDS))
    json_strings = [
        attributes(KEYED_FIELDS, index, respelled=index == 5)
        for index in (0, 5, 120, None)
    ]
    json_strings += [
        json.dumps({"nested": {"message.batchIndex": index}} | content)
        for index in (3, 4)
    ]
    json_strings += [
        json.dumps(content | {"message.batchIndex": 2, "sent_at": second})
        for second in range(40)
    ]
    json_strings += [
        attributes(KEYED_FIELDS, 7).replace(":7,", ":007,"),
        attributes(KEYED_FIELDS, 9, "Element"),
    ]
    log_df = create_log_df(spark, json_strings)
    known_variants = dict(
        catalog.get_distinct_layouts(log_df)
        .selectExpr("explode(spellings)", "layout_id")
        .collect()
    )
    assert len(known_variants) == catalog.MAX_LAYOUT_VARIANTS
    all_variants = dict(
        catalog.get_layout_variants(log_df)
        .filter("spelling IS NOT NULL")
        .select("spelling", "layout_id")
        .collect()
    )
    parsed_rows = collect_sorted_rows(envelope.identify(log_df, {}))
    assert (
        collect_sorted_rows(envelope.identify(log_df, known_variants))
        == collect_sorted_rows(envelope.identify(log_df, all_variants))
        == parsed_rows
    )
