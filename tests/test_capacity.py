from datetime import timedelta

import numpy as np
import pytest

from rowferry.plans import capacity, capacity_sql
from rowferry.sinks.table import Table
from tests.support import (
    START_TIME,
    message,
    query,
    collect_sorted_rows,
    stock,
    write_datasets,
)


def compute_errors(rows):
    return np.array([row[-1] - row[-2] for row in rows])


def test_write_time_model_matches_or_beats_linear_baseline(spark, sample_dir):
    predictions = collect_sorted_rows(capacity.write_time_model(spark, sample_dir))
    baseline = collect_sorted_rows(
        query(capacity_sql.LINEAR_WRITE_TIME_BASELINE, sample_dir)
    )
    assert [row[:-1] for row in predictions] == [row[:-1] for row in baseline]
    assert (
        np.abs(compute_errors(predictions)).mean()
        <= np.abs(compute_errors(baseline)).mean()
    )
    assert (
        collect_sorted_rows(capacity.write_time_model(spark, sample_dir)) == predictions
    )


def test_returns_no_predictions_without_training_data(spark, sample_dir):
    assert (
        capacity.write_time_model(spark, sample_dir, START_TIME - timedelta(30)).count()
        == 0
    )


def test_saved_model_predicts_non_negative_times_for_known_and_unseen_feeds(
    spark, tmp_path
):
    features_df = spark.range(2000).selectExpr(
        "id % 2 AS feed_id", "1000 + id div 2 AS body_bytes"
    )
    train_df = features_df.selectExpr(
        "*", "1000 * body_bytes + 1e6 * feed_id - 8e5 AS micros"
    )
    capacity.fit_write_time(train_df, str(tmp_path))
    test_df = spark.sql(
        "SELECT * FROM VALUES (0L, 0), (0L, 3000), (1L, 3000), (7L, 3000) AS t (feed_id, body_bytes)"
    )
    predictions = collect_sorted_rows(
        capacity.predict_write_time(test_df, Table.open(spark, str(tmp_path)))
    )
    assert [row[-1] for row in predictions] == pytest.approx(
        [0, 2.2, 3.2, 2.7], abs=0.01
    )


def test_predicts_mean_when_body_size_is_constant(spark, tmp_path):
    train_df = spark.range(3).selectExpr(
        "1L AS feed_id", "5 AS body_bytes", "id * 1000000 AS micros"
    )
    assert (
        capacity.predict_write_time(
            train_df, capacity.fit_write_time(train_df, str(tmp_path))
        ).first()[-1]
        == 1
    )


def test_volume_forecast_is_at_most_five_percent_worse_than_weekly_mean_baseline(
    spark, data_dir
):
    predictions = collect_sorted_rows(capacity.change_volume_forecast(spark, data_dir))
    baseline = collect_sorted_rows(
        query(capacity_sql.WEEKLY_MEAN_VOLUME_BASELINE, data_dir)
    )
    assert [row[:-1] for row in predictions] == [row[:-1] for row in baseline]
    assert np.linalg.norm(compute_errors(predictions)) <= 1.05 * np.linalg.norm(
        compute_errors(baseline)
    )
    assert min(row[-1] for row in predictions) >= 0


def test_forecast_captures_weekly_seasonality_without_data_leakage(spark, tmp_path):
    seasonal_times = [
        START_TIME + timedelta(days=7 * week + 2, hours=3) for week in range(3)
    ] * 20
    held_out_spike_times = [START_TIME + timedelta(days=22)] * 50
    changes = [
        stock(seq, "a", insert_ts=insert_ts)
        for seq, insert_ts in enumerate(seasonal_times + held_out_spike_times)
    ]
    forecast_df = capacity.change_volume_forecast(
        spark, write_datasets(tmp_path, stock_changes=changes)
    )
    expected = [("W1", START_TIME + timedelta(days=23, hours=3), 0, 20)]
    assert collect_sorted_rows(forecast_df.filter("predicted_changes > 0")) == expected


def test_detects_injected_anomalies_without_false_positives(spark, tmp_path):
    rng = np.random.default_rng(0)
    injected = {(1, 36): "burst", (1, 204): "stall", (1, 400): "bottleneck"}
    injected |= {(2, hour): "stall" for hour in range(510, 560)}
    messages, responses = [], []
    for feed_id, peak_rate in [(1, 30), (2, 1.5)]:
        for hour in range(28 * 24):
            anomaly = injected.get((feed_id, hour))
            baseline_rate = (
                peak_rate
                if 8 <= hour % 24 < 18 and hour // 24 % 7 < 5
                else peak_rate / 10
            )
            for _ in range(
                rng.poisson(baseline_rate * {"burst": 4, "stall": 0}.get(anomaly, 1))
            ):
                seq = len(messages)
                received_at = START_TIME + timedelta(hours=hour + rng.random())
                finished_at = received_at + timedelta(
                    seconds=rng.uniform(1, 3) * (300 if anomaly == "bottleneck" else 1)
                )
                messages.append(
                    message(seq, "a", [], feed_id=feed_id, received_at=received_at)
                )
                responses.append(
                    {
                        "response_id": seq,
                        "msg_seq": seq,
                        "started_at": received_at,
                        "finished_at": finished_at,
                    }
                )
    messages += [message(-1, None, received_at=None), *[messages[0]] * 500]
    input_dir = write_datasets(
        tmp_path, feed_messages=messages, append_responses=responses
    )
    scored_df = capacity.throughput_anomalies(spark, input_dir)
    flagged_rows = collect_sorted_rows(
        scored_df.dropna(subset=["feed_id", "finding"]).select(
            "feed_id", "hour_start", "finding"
        )
    )
    detected = {
        (feed_id, (start - START_TIME) // timedelta(hours=1)): anomaly
        for feed_id, start, anomaly in flagged_rows
    }
    assert detected.items() >= injected.items()
    # Idle hours adjacent to the injected stall count as part of it.
    assert [
        key
        for key in detected.keys() - injected.keys()
        if not (key[0] == 2 and 460 < key[1] < 570)
    ] == []


def test_short_outage_across_low_volume_feeds_is_detected_in_aggregate(spark, tmp_path):
    arrivals = [
        (feed_id, START_TIME + timedelta(hours=hour))
        for hour in range(120)
        if hour != 60
        for feed_id in range(20)
    ]
    messages = [
        message(seq, "", [], feed_id=feed_id, received_at=received_at)
        for seq, (feed_id, received_at) in enumerate(arrivals)
    ]
    scored_df = capacity.throughput_anomalies(
        spark, write_datasets(tmp_path, feed_messages=messages)
    )
    flagged_df = scored_df.filter("finding IS NOT NULL").select(
        "feed_id", "hour_start", "finding"
    )
    assert collect_sorted_rows(flagged_df) == [
        (None, START_TIME + timedelta(hours=60), "stall")
    ]


def test_outlier_timestamp_adds_single_stall_instead_of_hourly_rows(spark, tmp_path):
    arrivals = [
        START_TIME.replace(year=1970),
        *(START_TIME + timedelta(hours=hour) for hour in range(48)),
    ]
    messages = [
        message(seq, "", [], received_at=received_at)
        for seq, received_at in enumerate(arrivals)
    ]
    scored_df = capacity.throughput_anomalies(
        spark, write_datasets(tmp_path, feed_messages=messages)
    ).filter("feed_id = 1")
    assert scored_df.count() == 50
    gap_hours = (START_TIME - arrivals[0]) // timedelta(hours=1) - 1
    assert collect_sorted_rows(
        scored_df.filter("finding IS NOT NULL").select("hours", "finding")
    ) == [(gap_hours, "stall")]
