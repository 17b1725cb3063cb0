from datetime import timedelta
from fractions import Fraction

import pytest
from pyspark.sql import Observation

from rowferry.functions.numbers import mul_div_half_even
from rowferry.operators import metering
from rowferry.sources.datasets import MESSAGES_SCHEMA
from tests.support import (
    START_TIME,
    FileStreamSource,
    make_arrow_table,
    message,
    collect_sorted_rows,
)


def test_throughput_computes_totals_and_rates(spark):
    body = "a\n" * 49 + "é" * 463
    end_time = START_TIME + timedelta(seconds=10)
    messages = [
        message(1, body),
        message(2, body, received_at=end_time),
        message(3, body, run_id=2),
    ]
    assert collect_sorted_rows(
        metering.throughput(
            spark.createDataFrame(make_arrow_table(messages, MESSAGES_SCHEMA)),
            ["run_id"],
        )
    ) == [
        (1, 2, 100, 2.0, 10.0, 10, 36_000, 0.2, 720.0),
        (2, 1, 50, 1.0, 0.0, None, None, None, None),
    ]


def test_mul_div_rounds_half_to_even_for_small_and_large_values(spark):
    cases = [
        (1, 1, 2),
        (3, 1, 2),
        (5, 1, 2),
        (2, 1, 3),
        (0, 7, 9),
        (10**17 + 1, 360_000_000_000, 720_000_000_000),
    ]
    quotient_exprs = (
        mul_div_half_even(f"{amount}L", factor, f"{divisor}L")
        for amount, factor, divisor in cases
    )
    assert list(spark.range(1).selectExpr(*quotient_exprs).first()) == [
        round(Fraction(a * f, d)) for a, f, d in cases
    ]


@pytest.mark.parametrize(
    "body, rows, size",
    [
        (r"'a,b\n\nc'", 2, 6),
        ("array(1, 2, 3)", 3, 7),
        ("map('a', 1)", 1, 7),
        ("X'00FF'", 1, 2),
        ("string(NULL)", 0, 0),
    ],
)
def test_tap_observes_metrics_for_any_body_type_without_changing_rows(
    spark, body, rows, size
):
    messages_df = spark.range(1).selectExpr(f"{body} AS body")
    observation = Observation()
    assert metering.tap(messages_df, observation).collect() == messages_df.collect()
    assert observation.get == {"messages": 1, "total_rows": rows, "total_bytes": size}


def test_tap_reports_metrics_in_streaming_query_progress(spark, tmp_path):
    observed_df = metering.tap(
        FileStreamSource(tmp_path / "in").deliver(message(1, "a\nb")).stream(spark),
        "tap",
    )
    writer = observed_df.writeStream.format("noop").trigger(availableNow=True)
    streaming_query = writer.start(checkpointLocation=str(tmp_path / "at"))
    streaming_query.awaitTermination()
    assert tuple(streaming_query.lastProgress.observedMetrics["tap"]) == (1, 2, 3)
