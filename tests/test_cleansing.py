"""Tests for cleansing and casting individual values, with hand-written expected results."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest

from rowferry import Mode, Options
from rowferry.operators import records
from rowferry.operators.layout import infer_base_layout
from rowferry.sources.datasets import MESSAGES_SCHEMA
from tests.support import Field, make_arrow_table, message, collect_sorted_rows

REJECT = object()
OPTIMIZE = Options(Mode.OPTIMIZE)
WITH_NULLS_OPTIONS = Options(Mode.OPTIMIZE_WITH_NULLS)
ALPHA_FIELD_OPTIONS = Options(alpha_fields=("F",))
ISO_TIMESTAMP_FIELD = Field("F", "P", 15, domain="TZNTSTMPS")
PACKED_TIMESTAMP_FIELD = Field("F", "P", 15, domain="/SCWM/DO_TIMESTAMP_WH")
TU_NUM = Field("F", domain="/SCWM/DO_TU_NUM")
EXPECTED_TIMESTAMP = datetime(2016, 11, 8, 11, 5, 27, tzinfo=UTC)

CASES = {
    "iso timestamps are cut to seconds in every mode": (
        ISO_TIMESTAMP_FIELD,
        Options(),
        {
            "2016-11-08T11:05:27.9000000": EXPECTED_TIMESTAMP,
            "2016-11-08 11:05:27": EXPECTED_TIMESTAMP,
            "9999-99-99T99:99:99.9999999": None,
            "2016": REJECT,
            "2016-11-08T24:00:00": REJECT,
        },
    ),
    "fractions can be kept": (
        ISO_TIMESTAMP_FIELD,
        Options(keep_fractions=True),
        {
            "2016-11-08T11:05:27.999999999": EXPECTED_TIMESTAMP.replace(
                microsecond=999_999
            ),
            "2016-11-08T11:05:27": EXPECTED_TIMESTAMP,
        },
    ),
    "packed timestamps become real ones": (
        PACKED_TIMESTAMP_FIELD,
        OPTIMIZE,
        {
            "20161108110527": EXPECTED_TIMESTAMP,
            "0": None,
            "20230230000000": REJECT,
            "20230703240000": REJECT,
        },
    ),
    "packed timestamps stay numbers by default": (
        PACKED_TIMESTAMP_FIELD,
        Options(),
        {"20161108110527": 20161108110527, "0": None},
    ),
    "units lose their placeholder": (
        Field("F", length=3, domain="MEINS"),
        ALPHA_FIELD_OPTIONS,
        {"undefined": None, "Kundefined": "K", "0KG": "0KG", "KILO": REJECT},
    ),
    "dates lose their placeholder in any domain": (
        Field("F", "D"),
        Options(cleanse=False),
        {
            "9999-99-99": None,
            "9999-12-31": date.max,
            "0000-00-00": REJECT,
            "2024-01-01\n": REJECT,
        },
    ),
    "the date rule comes before zero stripping": (
        Field("F", domain="DATUM"),
        ALPHA_FIELD_OPTIONS,
        {"0001-01-01": "0001-01-01"},
    ),
    "times keep eight characters": (
        Field("F", "T", abap_type="TIMS"),
        Options(),
        {"11:05:27.000": "11:05:27", "": None, "24:00:00": REJECT},
    ),
    "listed fields lose leading zeros": (
        Field("F"),
        ALPHA_FIELD_OPTIONS,
        {"000120": "120", "00A0": "A0", " 01": " 01", "000": None},
    ),
    "unit numbers lose leading zeros by domain": (TU_NUM, Options(), {"0042": "42"}),
    "zero stripping can be switched off": (
        TU_NUM,
        Options(alpha_conversion=False, alpha_fields=("F",)),
        {"04": "04"},
    ),
    "without cleansing no domain counts": (
        ISO_TIMESTAMP_FIELD,
        Options(cleanse=False),
        {"9999-99-99T": "9999-99-99T"},
    ),
    "digit strings keep their zeros": (
        Field("F", "N", 6),
        OPTIMIZE,
        {"000010": "000010", "NA": REJECT},
    ),
    "digit strings become numbers with nulls": (
        Field("F", "N", 30),
        WITH_NULLS_OPTIONS,
        {"0" * 29 + "1": "1", "00": "0"},
    ),
    "null tokens are missing values": (
        Field("F"),
        WITH_NULLS_OPTIONS,
        {"NA": None, "null": None, "Null": "Null", " ": " "},
    ),
    "null tokens can be chosen": (
        Field("F"),
        Options(Mode.OPTIMIZE_WITH_NULLS, null_tokens=("?",)),
        {"NA": "NA", "?": None},
    ),
    "decimals are exact": (
        Field("F", "P", 9, 2),
        OPTIMIZE,
        {
            "1234567.89": Decimal("1234567.89"),
            "-000000001": -1,
            "12345678": REJECT,
            "1.005": REJECT,
            "1.50-": REJECT,
        },
    ),
    "decimals too wide for Spark stay text": (
        Field("F", "P", 40, 2),
        OPTIMIZE,
        {"9" * 38 + ".10": "9" * 38 + ".10"},
    ),
    "integers": (
        Field("F", "s"),
        OPTIMIZE,
        {"-7": -7, "": None, "1" * 19: REJECT, " 7": REJECT, "٧": REJECT},
    ),
    "floats are finite": (
        Field("F", "F"),
        OPTIMIZE,
        {"1.5E+00": 1.5, "1e999": REJECT, "NaN": REJECT},
    ),
    "lengths count code points": (
        Field("F", length=2),
        OPTIMIZE,
        {"😀😀": "😀😀", "abc": REJECT},
    ),
    "a length of zero is no limit": (
        Field("F", length=0),
        OPTIMIZE,
        {"x" * 99: "x" * 99},
    ),
}


@pytest.mark.parametrize("field, options, expected", CASES.values(), ids=CASES)
def test_cleanses_or_rejects_values(spark, field, options, expected):
    body = "".join(f'"{value}"\n' for value in expected)
    messages_df = spark.createDataFrame(
        make_arrow_table([message(1, body, [field])], MESSAGES_SCHEMA)
    )
    layout = infer_base_layout(messages_df, options)
    values_by_pos = dict(
        collect_sorted_rows(
            records.select_valid_changes(
                records.judge(messages_df, layout), layout
            ).select("row_pos", "F")
        )
    )
    assert {
        value: values_by_pos.get(row_pos, REJECT)
        for row_pos, value in enumerate(expected)
    } == expected
