import csv as python_csv
import io
import random
from decimal import Decimal

import pyarrow as pa
import pytest

from rowferry.functions import csv
from tests.support import plain, collect_sorted_rows


def decoded(spark, bodies):
    bodies_df = spark.createDataFrame(
        pa.table({"no": range(len(bodies)), "body": pa.array(bodies, pa.string())})
    )
    values_expr = f"transform({csv.records('body')}, record -> {csv.values('record')})"
    parsed_df = bodies_df.selectExpr(
        "no", values_expr, csv.record_count("body"), csv.has_records("body")
    )
    return [row[1:] for row in collect_sorted_rows(parsed_df)]


def test_parsing_preserves_special_characters(spark):
    cases = {
        'a,"b,c"\n': [["a", "b,c"]],
        '"say ""hi""",""': [['say "hi"', ""]],
        '"x\r\ny"\r\nz\rw': [["x\r\ny"], ["z"], ["w"]],
        '5" pipe,a""b\n6" pipe': [['5" pipe', 'a""b'], ['6" pipe']],
        ',"\\", b ,': [["", "\\", " b ", ""]],
        "\n\n \n\r\n": [[" "]],
        "a\u2028b\x85c": [["a\u2028b\x85c"]],
        "\r\n": [],
        "": [],
    }
    assert decoded(spark, list(cases)) == [
        (plain(rows), len(rows), bool(rows)) for rows in cases.values()
    ]
    assert decoded(spark, [None]) == [(None, 0, False)]


def test_parses_stdlib_csv_writer_output(spark):
    rng = random.Random(0)
    tables = [
        [["".join(rng.choices('a ,"\r\n\\é', k=rng.randrange(5))) for _ in range(3)]]
        * 2
        for _ in range(500)
    ]
    bodies = []
    for table in tables:
        python_csv.writer(buffer := io.StringIO()).writerows(table)
        bodies.append(buffer.getvalue())
    assert [row[0] for row in decoded(spark, bodies)] == list(plain(tables))


def test_parses_large_value_and_large_body_without_stack_overflow(spark):
    large_value_result, large_body_result = decoded(
        spark, ['"' + 'a""\n' * 500_000 + '"', "a,b\n" * 100_000]
    )
    assert large_value_result[0] == (('a"\n' * 500_000,),)
    assert large_body_result[1] == 100_000


def test_single_null_field_is_written_as_non_empty_record(spark):
    lines_df = spark.range(1).selectExpr(
        csv.format_record("array(string(NULL))"),
        csv.format_record("""array(NULL, 'a"')"""),
    )
    assert collect_sorted_rows(lines_df) == [('""\n', ',"a"""\n')]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_decimals_are_written_in_fixed_point_notation_at_full_scale(spark, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    numbers = [
        "0",
        "0.00000000000001",
        "-0.00000012",
        "0.000001",
        "0.00001",
        "-0.5",
        "12345678901234567",
    ]
    cell_exprs = (
        csv.cell(f"CAST({number} AS decimal(31,14))", "decimal(31,14)")
        for number in numbers
    )
    assert list(session.range(1).selectExpr(*cell_exprs).first()) == [
        f'"{Decimal(number):.14f}"' for number in numbers
    ]
