"""Small datasets consisting mostly of edge cases. All data is synthetic and deliberately corrupted."""

import random
from datetime import date, timedelta
from decimal import Decimal

from tests import support
from tests.support import (
    OPERATION_FIELD,
    START_TIME,
    TABLE_NAME,
    Field,
    attributes,
    make_feed_setting,
)

CLIENT_FIELD = Field("MANDT", length=3, key=True)
AMOUNT = Field("/NS/AMOUNT", "P", 15, 2)
UNIT = Field("UNIT", length=3, domain="MEINS")
TU_NUM = Field("TU_NUM", domain="/SCWM/DO_TU_NUM")

ORDER_FIELDS = [
    CLIENT_FIELD,
    Field("ORDER_ID", key=True),
    Field("CUSTOMER"),
    Field("REF_ORDER"),
    Field("STATUS", length=1),
    AMOUNT,
    Field("ORDERED_ON", "D", domain="DATUM"),
    TABLE_NAME,
    OPERATION_FIELD,
]
UNIT_FIELDS = [
    CLIENT_FIELD,
    TU_NUM._replace(key=True),
    Field("ITEM", "N", 6, key=True),
    Field("ORDER_ID"),
    Field("CREATED", "P", 15, domain="TZNTSTMPS"),
    Field("STARTED", "P", 15, domain="/SCWM/DO_TIMESTAMP_WH"),
    Field("ENDED", "P", 15, domain="/SCMB/TMDL_TZNTSTMPS"),
    Field("DUE_ON", "D", domain="DATUM"),
    Field("PAID_ON", "D"),
    Field("DUE_AT", "T", abap_type="TIMS"),
    UNIT,
    AMOUNT,
    Field("PIECES", "I"),
    Field("LEVEL", "s"),
    Field("RATIO", "F"),
    Field("GUID", "X", 12),
    Field("NOTE", "g", 0),
    TABLE_NAME,
    OPERATION_FIELD,
]
SCAN_FIELDS = [
    CLIENT_FIELD._replace(key=False),
    Field("DEVICE", length=8),
    TU_NUM,
    Field("SCANNED", "P", 15, domain="TZNTSTMPS"),
    Field("WEIGHT", "P", 13, 3),
    UNIT,
]
TYPED_KEY_FIELDS = [
    AMOUNT._replace(key=True),
    Field("FROM", "D", key=True),
    Field("HUGE", "P", 40, 2),
    OPERATION_FIELD,
]
NAME_COLLISION_FIELDS = [
    Field("id", key=True),
    Field("MSG_SEQ", "I"),
    *map(Field, ["ID", "A.B `${c}'", "VALUES"]),
    OPERATION_FIELD,
]

# Schema versions by feed ID. The first is the feed's base schema.
FEED_SCHEMAS = {
    1: [
        UNIT_FIELDS,
        [*UNIT_FIELDS[:4], Field("NEW", "P", 31, 14), *UNIT_FIELDS[6:]],
        [*UNIT_FIELDS[1:], CLIENT_FIELD],
    ],
    2: [UNIT_FIELDS],
    3: [
        ORDER_FIELDS,
        [*ORDER_FIELDS[:5], AMOUNT._replace(kind="C", length=20), *ORDER_FIELDS[6:]],
        ORDER_FIELDS[:-1],
        [*ORDER_FIELDS, ORDER_FIELDS[2]],
    ],
    4: [SCAN_FIELDS, SCAN_FIELDS[::-1]],
    5: [TYPED_KEY_FIELDS],
    6: [[CLIENT_FIELD, AMOUNT, Field("_NS_AMOUNT", has_entry=False)], ORDER_FIELDS],
    7: [ORDER_FIELDS[:-1]],
    8: [NAME_COLLISION_FIELDS],
    9: [[Field("ONLY")]],
    10: [ORDER_FIELDS],
}
SETTINGS = [
    make_feed_setting(
        1,
        mode="Optimize with NULLS",
        listed="ORDER_ID,ITEM,UNIT, NOTE,",
        insert_timestamp=True,
    ),
    make_feed_setting(
        2, mode="optimize", listed="PAID_ON,/NS/AMOUNT,PIECES,_NS_AMOUNT"
    ),
    make_feed_setting(3, "taken", listed="ORDER_ID,ORDER_ID,customer"),
    make_feed_setting(4, "shared", listed="DEVICE", alpha_conversion=False),
    make_feed_setting(5, "shared"),
    make_feed_setting(6, "shared", listed="MANDT"),
    make_feed_setting(7, "../odd name"),
    make_feed_setting(8),
    make_feed_setting(9, listed=""),
    make_feed_setting(11, listed="X"),
]
EXISTING_COLUMNS = [
    ("MANDT", "STRING", 3, None, None, False),
    ("ORDER_ID", "STRING", None, None, None, True),
    ("CUSTOMER", "STRING", 9, None, None, False),
    ("STATUS", "INTEGER", None, None, None, False),
    ("_NS_AMOUNT", "NUMERIC", None, 15, 3, False),
    ("ordered_on", "DATE", None, None, None, False),
    ("TABLE_NAME", "STRING", 30, None, None, False),
]

ORDER_NUMBERS = [
    "0000",
    "00A",
    " 01",
    *(zeros + str(number) for number in range(1, 13) for zeros in ("", "00")),
]

# (valid, malformed) values, looked up by field name, then domain, then Kind.
VALUES = {
    "MANDT": (["100"] * 6 + ["200"], ["1000"]),
    "ORDER_ID": (ORDER_NUMBERS, ["12345678901"]),
    "REF_ORDER": (ORDER_NUMBERS, ["12345678901"]),
    "IUUC_OPERATION": (["I", "U", "U", "D", "d", "D ", "NULL"], ["D"]),
    "/SCWM/DO_TU_NUM": (["007", "7", "08", "9", "000", "NA"], ["00000000007"]),
    "MEINS": (
        ["KG", "undefined", "Lundefined", "undefinedundefined", "😀😀😀"],
        ["undefine", "KILO"],
    ),
    "TZNTSTMPS": (
        [
            "2024-02-29T23:59:59.9999999",
            "0001-01-01 00:00:00",
            "1582-10-10T01:02:03.5",
            "x9999-99-99Ty",
        ],
        [
            "2023-02-29T00:00:00",
            "2024-01-01T24:00:00",
            "2024-01-01T00:00:00.",
            "2024",
            "9999-99-99 99:99:99",
        ],
    ),
    "/SCWM/DO_TIMESTAMP_WH": (
        ["20240310023000", "00010101000000", "0"],
        ["00", "20230230000000", "00000101000000"],
    ),
    "/SCMB/TMDL_TZNTSTMPS": (
        ["99991231235959", "19691231235959", "0"],
        ["20240101000060", "2024010100000"],
    ),
    "D": (
        ["2024-02-29", "9999-12-31", "0001-01-01", "1582-10-10", "9999-99-99"],
        [
            "0000-00-00",
            "0000-00-00",
            "0000-01-01",
            "1900-02-29",
            "2024-1-1",
            "2024-01-01\n",
            "NULL",
        ],
    ),
    "T": (["00:00:00", "23:59:59.999"], ["24:00:00", "1:02:03", "01:02:03."]),
    "I": (
        ["0", "-7", "000128", "999999999999999999", "-0"],
        ["1" * 19, "+1", " 1", "1.0", "١", "N/A"],
    ),
    "s": (["127", "-32768"], ["-", "nan"]),
    "P": (
        [
            "1.5",
            "1.50",
            "-0.00",
            "0.05",
            "1234567.89",
            "0000000000000000001",
            "9999999999.99",
        ],
        ["84.10-", "7-", "-1-", "1.", ".5", "1." + "1" * 15, "1" * 41, "1e2", "#N/A"],
    ),
    "F": (
        ["1.5E+00", "-2e-3", "7", "1.7976931348623157e308", "1e-999"],
        ["1e309", "NaN", "Infinity", "1d", ".5"],
    ),
    "N": (["000010", "10", "20", "000000"], ["1234567", "-1", "1 ", "null"]),
    "g": (
        [
            '5" pipe',
            '"',
            'a,"b"',
            "x\r\ny\rz\n\n",
            "\\",
            '\\"',
            " ",
            "NULL",
            "\u2028\x85",
            "é" * 300,
        ],
        ["#"],
    ),
}
TEXT_FRAGMENTS = (["a", "A", " ", "0", ",", '"', "😀", "\n"], ["x" * 31, "NULL"])


def _generate_timestamp(rng):
    """Return a random timestamp, usually on or next to a 15-minute or day boundary."""
    days = rng.choice([0, 1, 6, 7, 13, 14, 20, 21, 22])
    minutes = rng.choice([0, 0, 15, 30, 37, 45])
    return START_TIME + timedelta(
        days=days, minutes=minutes, microseconds=rng.choice([-1, 0, 0, 1])
    )


def _generate_record(rng, fields):
    values = []
    for field in fields:
        valid, malformed = (
            VALUES.get(field.name)
            or VALUES.get(field.domain)
            or VALUES.get(field.kind, TEXT_FRAGMENTS)
        )
        value = (
            ""
            if rng.random() < 0.1
            else rng.choice(malformed if rng.random() < 0.5 / len(fields) else valid)
        )
        must_quote = value.startswith('"') or any(char in value for char in ",\r\n")
        values.append(
            '"' + value.replace('"', '""') + '"'
            if must_quote or rng.random() < 0.03
            else value
        )
    return ",".join(rng.choice([values] * 20 + [values[1:], [*values, ""], [" "]]))


def _generate_body(rng, fields):
    records = [
        _generate_record(rng, fields) + rng.choice(["\n", "\n", "\r\n", "\r", "\n\n"])
        for _ in range(rng.randint(1, 14))
    ]
    return rng.choice(
        ["".join(records)] * 12 + ["".join(records).rstrip("\r\n"), "", "\r\n", None]
    )


def _generate_feed_messages(rng, schemas, msg_seqs, feed_id=1):
    messages = []
    for i, seq in enumerate(msg_seqs):
        fields = rng.choice(schemas[:1] * 3 + schemas) if i else schemas[0]
        batch_index = rng.choice([i * 3] * 8 + [None, 63, 64])
        attrs = attributes(fields, batch_index, respelled=rng.random() < 0.3)
        malformed_attrs = [
            None,
            attrs[: rng.randrange(len(attrs))],
            attrs + "}",
            attributes([], batch_index),
            "[]",
            "7",
        ]
        marker_attrs = attributes(rng.choice([fields, []]), batch_index, "Element")
        message = {
            "msg_seq": seq,
            "feed_id": feed_id,
            "run_id": 1 + i * 3 // len(msg_seqs),
            "received_at": rng.choice([_generate_timestamp(rng)] * 9 + [None]),
            "attributes": (
                rng.choice([attrs] * 8 + [marker_attrs, rng.choice(malformed_attrs)])
                if i
                else attrs
            ),
            "body": _generate_body(rng, fields),
        }
        if i and rng.random() < 0.1:
            message = rng.choice(messages) | {"msg_seq": seq}
        messages += [message] * rng.choice([1, 1, 1, 2, 3])
    return messages


def _generate_stock_rows(rng, count):
    rows = []
    for position in rng.sample(range(400), count):
        is_hot_key = rng.random() < 0.35
        row = {
            "msg_seq": position // 3 * 1000,
            "row_pos": position % 3,
            "mandt": "100",
            "warehouse": None if is_hot_key else rng.choice(["W1", "w1", "W1 ", None]),
            "storage_bin": "a" if is_hot_key else rng.choice(["a", None]),
            "material": None if is_hot_key else rng.choice(["a", "", None]),
            "lot": None if is_hot_key else rng.choice(["é", None]),
            "quantity": rng.choice(
                [
                    None,
                    *map(
                        Decimal, ["0", "-0.00000000000120", "9" * 17 + "." + "9" * 14]
                    ),
                ]
            ),
            "uom": rng.choice(["KG", "", None]),
            "stock_value": rng.choice(
                [
                    None,
                    *map(
                        Decimal, ["0", "1234567.89", "-9999999999999.99", "1048576.13"]
                    ),
                ]
            ),
            "pieces": rng.choice([None, 0, -1, 128, 2**63 - 1, -(2**63)]),
            "expires_on": rng.choice([None, date.min, date.max]),
            "moved_at": rng.choice([None, START_TIME.replace(year=1969)]),
            "remark": rng.choice([None, "", *VALUES["g"][0]]),
            "iuuc_operation": rng.choice(["U", "I", "D", "d", None]),
            "insert_ts": _generate_timestamp(rng),
        }
        if rng.random() < 0.3:
            row |= dict.fromkeys(
                [
                    "quantity",
                    "uom",
                    "stock_value",
                    "pieces",
                    "expires_on",
                    "moved_at",
                    "remark",
                ]
            )
        rows += [row] * rng.choice([1, 1, 2])
    return rows


def _generate_responses(rng, messages):
    responses = []
    for response_id in range(2 * len(messages)):
        message = rng.choice([*messages, {"msg_seq": -1, "received_at": None}])
        started_at = (message["received_at"] or START_TIME) + timedelta(
            minutes=rng.choice([-2, 0, 14])
        )
        finished_at = started_at + timedelta(minutes=1, microseconds=rng.choice([0, 1]))
        responses.append(
            {
                "response_id": response_id,
                "msg_seq": message["msg_seq"],
                "started_at": started_at,
                "finished_at": rng.choice([finished_at, finished_at, None]),
                "error_code": rng.choice([None, None, None, "UNAVAILABLE", ""]),
            }
        )
    return responses


def write_datasets(output_dir, seed):
    rng = random.Random(seed)
    feed_messages = [
        row
        for feed_id, schemas in FEED_SCHEMAS.items()
        for row in _generate_feed_messages(
            rng, schemas, range(feed_id, 2400, 100), feed_id
        )
    ]
    metadata_keys = [
        "target_column",
        "target_type",
        "max_length",
        "num_precision",
        "num_scale",
        "is_key",
    ]
    datasets = {
        "order_messages": _generate_feed_messages(
            rng, [ORDER_FIELDS, ORDER_FIELDS[::-1]], range(0, 800, 10)
        ),
        "order_reload_messages": _generate_feed_messages(
            rng, [ORDER_FIELDS], range(750, 800, 5)
        ),
        "unit_messages": _generate_feed_messages(
            rng, [UNIT_FIELDS, UNIT_FIELDS[1:]], range(0, 600, 10)
        ),
        "scan_messages": _generate_feed_messages(
            rng, [SCAN_FIELDS, SCAN_FIELDS[1:]], range(0, 400, 10)
        ),
        "feed_messages": feed_messages,
        "feed_settings": SETTINGS,
        "target_columns": [
            {
                "target_dataset": "erp",
                "target_table": "taken",
                "column_no": column_no,
                **dict(zip(metadata_keys, column)),
            }
            for column_no, column in enumerate(EXISTING_COLUMNS, start=1)
        ],
        "append_responses": _generate_responses(rng, feed_messages),
        "stock_replica": [
            row | {"insert_ts": min(row["insert_ts"], START_TIME + timedelta(13))}
            for row in _generate_stock_rows(rng, 60)
        ],
        "stock_changes": _generate_stock_rows(rng, 300),
    }
    return support.write_datasets(
        output_dir,
        **{name: rng.sample(rows, len(rows)) for name, rows in datasets.items()}
    )
