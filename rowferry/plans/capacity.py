"""Lightweight statistical models for replication capacity planning and monitoring.

All models are deterministic and fitted in closed form from aggregates.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from rowferry.functions import csv, times
from rowferry.operators import delivery
from rowferry.operators.skew import skew_aware_join
from rowferry.sinks.table import Table
from rowferry.sources.datasets import read_log_and_responses, read_dataset
from rowferry.workspace import measure, make_unique_path, stage

TRAINING_CUTOFF = datetime(2024, 3, 25, tzinfo=UTC)
HOURS_PER_WEEK = 168

# Shrink each feed's overhead toward the global overhead, with a prior weight equivalent to this many writes.
PRIOR_WRITES = 10

ALERT_SCORE = 4.5
MIN_DELAY_SPREAD = 0.25
# With fewer writes in an hour, a single retry would be flagged as a bottleneck.
MIN_WRITES = 3
MAD_TO_SIGMA = 1.4826

# Bucket `hour` (hours since the Unix epoch, a Thursday) by hour of day and weekday versus weekend.
_SEASONAL_SLOT_EXPR = "pmod(hour, 24) + IF(pmod(hour div 24 + 3, 7) >= 5, 24, 0)"


def build_write_training_data(
    messages_df: DataFrame, responses_df: DataFrame
) -> DataFrame:
    """Return each successful write attempt with its feed, message size and duration in `micros`."""
    sizes_df = messages_df.selectExpr(
        "msg_seq", "feed_id", f"{csv.byte_count('body')} AS body_bytes"
    ).distinct()
    attempts_df = responses_df.filter(delivery.IS_SUCCESSFUL).selectExpr(
        "response_id",
        "msg_seq",
        "started_at",
        f"{times.micros_between('started_at', 'finished_at')} AS micros",
    )
    return skew_aware_join(
        attempts_df, stage(sizes_df), ["msg_seq"], ["response_id"], "inner"
    )


def fit_write_time(training_df: DataFrame, path: str) -> Table:
    """Fit and save a linear regression of write duration on message size, with a per-feed intercept (overhead).

    The model has one row per feed, plus a fallback row with a null `feed_id` for unseen feeds. It is empty if
    there is no training data. Sums use exact integer arithmetic, so the result is independent of row order.
    """
    x = "CAST(body_bytes AS decimal(12, 0))"
    y = "CAST(micros AS decimal(19, 0))"
    terms = {"n": "1L", "x": x, "y": y, "xx": f"{x} * {x}", "xy": f"{x} * {y}"}
    sum_exprs = (F.expr(f"sum({term}) AS {name}") for name, term in terms.items())
    moments_df = stage(training_df.rollup("feed_id").agg(*sum_exprs)).rows
    intercept = slope = 0.0
    if grand_total := moments_df.filter("feed_id IS NULL").first():
        n, sum_x, sum_y, sum_xx, sum_xy = (int(grand_total[name]) for name in terms)
        denominator = n * sum_xx - sum_x**2
        slope = (n * sum_xy - sum_x * sum_y) / denominator if denominator else 0.0
        intercept = (sum_y - slope * sum_x) / n
    feed_offset = f"(double(y) - n * {intercept!r}D - double(x) * {slope!r}D) / (n + {PRIOR_WRITES})"
    model_df = moments_df.selectExpr(
        "feed_id",
        f"({intercept!r}D + {feed_offset}) / {times.SECOND} AS overhead_seconds",
        f"{slope!r}D / {times.SECOND} AS seconds_per_byte",
    )
    return Table.save(model_df, path)


def predict_write_time(messages_df: DataFrame, model: Table) -> DataFrame:
    """Add `predicted_seconds` based on `feed_id` and `body_bytes`. Return no rows if the model is empty."""
    coefficients = measure(
        model.read(),
        overhead=F.expr(
            "coalesce(max(IF(feed_id IS NULL, overhead_seconds, NULL)), 0D)"
        ),
        per_byte=F.expr("coalesce(max(seconds_per_byte), 0D)"),
    )
    default_overhead = coefficients.metrics["overhead"]
    seconds_per_byte = coefficients.metrics["per_byte"]
    prediction_expr = f"coalesce(overhead_seconds, {default_overhead!r}D) + body_bytes * {seconds_per_byte!r}D"
    joined_df = skew_aware_join(
        messages_df,
        coefficients,
        ["feed_id"],
        messages_df.columns,
        "left" if coefficients.size else "inner",
    )
    return joined_df.selectExpr(
        *messages_df.columns, f"greatest({prediction_expr}, 0D) AS predicted_seconds"
    )


def forecast_week(
    hourly_df: DataFrame, series_col: str, start_hour: int, lookback_weeks: int = 3
) -> DataFrame:
    """Forecast one week of hourly `count` values for each series with historical data.

    Blends two estimates: the recent mean for the same hour of the week, which is noisy, and the
    pooled mean for that hour of day across weekdays or weekend days, which may miss day-of-week
    patterns. The first gets the James-Stein weight: the fraction of the squared difference between
    the two that its own sampling variance does not explain.
    """
    slot_expr = f"pmod(hour - {start_hour}, {HOURS_PER_WEEK})"
    slotted_df = hourly_df.filter(f"hour < {start_hour + HOURS_PER_WEEK}").selectExpr(
        series_col,
        f"{slot_expr} AS slot",
        f"({start_hour} + {slot_expr} - hour) div {HOURS_PER_WEEK} AS age",
        "count",
    )
    in_lookback = f"age BETWEEN 1 AND {lookback_weeks}"
    slot_stats_expr = f"""struct(
        sum(IF(age = 0, count, 0)) AS actual,
        sum(IF({in_lookback}, count, 0)) AS total,
        double(sum(IF({in_lookback}, CAST(count AS decimal(18, 0)) * count, 0))) AS squares) AS seen"""
    grid_df = (
        slotted_df.groupBy(series_col, "slot")
        .agg(F.expr("max(age) AS age"), F.expr(slot_stats_expr))
        .groupBy(series_col)
        .agg(
            F.expr("max(age) AS age"),
            F.expr("map_from_entries(collect_list(struct(slot, seen))) AS week"),
        )
        .filter("age > 0")
        .selectExpr(
            series_col,
            f"posexplode(transform(sequence(0L, {HOURS_PER_WEEK - 1}L), at -> try_element_at(week, at)))",
        )
        .selectExpr(series_col, f"pos + {start_hour}L AS hour", "col.*")
        .fillna(0, ["actual", "total", "squares"])
    )
    seasonal_window = Window.partitionBy(series_col, F.expr(_SEASONAL_SLOT_EXPR))
    sampling_variance = F.expr(
        f"sum((squares - double(total) * total / {lookback_weeks}) / {lookback_weeks * (lookback_weeks - 1)})"
    ).over(_ordered_hours_window(series_col))
    sum_squared_diff = F.expr("sum(pow(same - alike, 2))").over(
        _ordered_hours_window(series_col)
    )
    return (
        grid_df.withColumns(
            {
                "same": F.col("total") / lookback_weeks,
                "alike": F.avg("total").over(seasonal_window) / lookback_weeks,
            }
        )
        .withColumn(
            "weight",
            F.greatest(
                1 - F.try_divide(sampling_variance, sum_squared_diff), F.lit(0.0)
            ),
        )
        .selectExpr(
            series_col,
            "hour",
            "actual",
            "greatest(alike + weight * (same - alike), 0D) AS predicted",
        )
    )


def score_hours(lags_df: DataFrame) -> DataFrame:
    """Compute hourly anomaly scores against each feed's baseline, from the output of `delivery.with_write_lag`.

    Volume is compared with the same hour on other weekdays or weekend days, using a Poisson deviance residual
    scaled by the feed's typical dispersion. Consecutive empty hours are scored together, since none is
    significant on its own in a low-volume feed. Delay is compared with the feed's median on a log scale.
    Medians and clipping prevent anomalies from distorting the baseline.

    The full log is also scored, with a null `feed_id`, to detect global outages too short to show in any one
    feed. Windows contain one row per feed and hour, regardless of message volume. A gap longer than a week
    collapses to a single row with its length in `hours`, so an outlier timestamp adds very few rows.
    """
    bucketed_df = lags_df.withColumn(
        "hour", F.expr(times.period_index("received_at", times.HOUR))
    )
    hourly_stats = stage(
        bucketed_df.groupingSets(
            [["feed_id", "hour"], ["hour"]], "feed_id", "hour"
        ).agg(
            F.count("*").alias("messages"),
            F.count("lag").alias("writes"),
            (F.percentile_approx("lag", 0.5) / times.SECOND).alias("lag_seconds"),
        ),
        last=F.coalesce(F.max("hour"), F.lit(0)),
    )
    next_active_hour = F.lead("hour", default=hourly_stats.metrics["last"] + 1).over(
        Window.partitionBy("feed_id").orderBy("hour")
    )
    gap_fill_expr = f"""inline(CASE
        WHEN next - hour - 1 > {HOURS_PER_WEEK} THEN array(named_struct('hour', hour + 1, 'hours', next - hour - 1))
        ELSE transform(sequence(hour + 1, next - 1), silent -> named_struct('hour', silent, 'hours', 1L)) END)"""
    gaps_df = (
        hourly_stats.rows.withColumn("next", next_active_hour)
        .filter("next > hour + 1")
        .selectExpr("feed_id", gap_fill_expr)
    )
    active_df = hourly_stats.rows.filter("hour IS NOT NULL").withColumn(
        "hours", F.lit(1)
    )
    hourly_df = active_df.unionByName(gaps_df, allowMissingColumns=True).fillna(
        0, ["messages"]
    )
    return _with_delay_score(_with_volume_score(hourly_df.repartition("feed_id")))


def _ordered_hours_window(*partition_cols: str) -> WindowSpec:
    """Return a full-partition window ordered by hour, so that floating-point sums are deterministic."""
    return (
        Window.partitionBy(*partition_cols)
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )


def _robust_spread(deviation: Column, min_spread: float) -> Column:
    return F.greatest(
        F.median(F.abs(deviation)).over(Window.partitionBy("feed_id")) * MAD_TO_SIGMA,
        F.lit(min_spread),
    )


def _with_volume_score(hourly_df: DataFrame) -> DataFrame:
    feed_window = Window.partitionBy("feed_id")
    seasonal_window = Window.partitionBy("feed_id", F.expr(_SEASONAL_SLOT_EXPR))
    # Smooth with one average hour so that a slot with no past traffic still has a nonzero expected count.
    hourly_expected = (
        F.sum("clipped").over(seasonal_window) + F.avg("clipped").over(feed_window)
    ) / (F.count("*").over(seasonal_window) + 1)
    gap_expected = F.avg("clipped").over(feed_window) * F.col("hours")
    deviance = "IF(messages = 0, 0, messages * ln(messages / expected_messages)) - messages + expected_messages"
    gap_shortfall = F.expr("sum(IF(messages = 0, expected_messages, 0))").over(
        _ordered_hours_window("feed_id", "spell")
    )
    return (
        hourly_df.withColumn("usual", F.median("messages").over(seasonal_window))
        .withColumn(
            "clipped", F.expr("least(messages, ceil(usual + 3 * sqrt(usual + 1)))")
        )
        .withColumn(
            "expected_messages",
            F.when(F.col("hours") == 1, hourly_expected).otherwise(gap_expected),
        )
        .withColumn(
            "residual",
            F.expr(
                f"signum(messages - expected_messages) * sqrt(2 * greatest({deviance}, 0D))"
            ),
        )
        .withColumn(
            "spell", F.expr("count_if(messages > 0)").over(feed_window.orderBy("hour"))
        )
        .withColumn(
            "surprise",
            F.when(F.col("messages") == 0, -F.sqrt(2 * gap_shortfall)).otherwise(
                F.col("residual")
            ),
        )
        .withColumn(
            "volume_score", F.col("surprise") / _robust_spread(F.col("residual"), 1.0)
        )
    )


def _with_delay_score(hourly_df: DataFrame) -> DataFrame:
    score = F.when(F.col("writes") >= MIN_WRITES, F.col("excess")) / _robust_spread(
        F.col("excess"), MIN_DELAY_SPREAD
    )
    return (
        hourly_df.withColumn(
            "usual_lag_seconds",
            F.median("lag_seconds").over(Window.partitionBy("feed_id")),
        )
        .withColumn("excess", F.log1p("lag_seconds") - F.log1p("usual_lag_seconds"))
        .withColumn("delay_score", score)
    )


def write_time_model(
    spark: SparkSession, data_dir: str, training_cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Model write duration from message size and feed, then predict it for the held-out writes."""
    examples_df = build_write_training_data(*read_log_and_responses(spark, data_dir))
    is_training = F.col("started_at") < training_cutoff
    model = fit_write_time(
        examples_df.filter(is_training), make_unique_path(spark, "write_time_model")
    )
    predictions_df = predict_write_time(examples_df.filter(~is_training), model)
    actual_expr = f"micros / {times.SECOND}D AS actual_seconds"
    return predictions_df.selectExpr(
        "response_id",
        "msg_seq",
        "feed_id",
        "body_bytes",
        actual_expr,
        "predicted_seconds",
    )


def change_volume_forecast(
    spark: SparkSession, data_dir: str, training_cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Forecast each warehouse's stock change counts for the next 168 hours, alongside the actual counts."""
    hourly_df = (
        read_dataset(spark, data_dir, "stock_changes")
        .selectExpr(
            "msg_seq",
            "row_pos",
            "warehouse",
            f"{times.period_index('insert_ts', times.HOUR)} AS hour",
        )
        .distinct()
        .groupBy("warehouse", "hour")
        .count()
    )
    return forecast_week(
        hourly_df, "warehouse", int(training_cutoff.timestamp()) // 3600
    ).selectExpr(
        "warehouse",
        f"{times.period_start('hour', times.HOUR)} AS hour_start",
        "actual AS actual_changes",
        "predicted AS predicted_changes",
    )


def throughput_anomalies(
    spark: SparkSession, data_dir: str, alert_threshold: float = ALERT_SCORE
) -> DataFrame:
    """Score each feed's hourly throughput against its baseline and flag a `stall`, `bottleneck` or `burst`.

    Scores are in standard deviations. `finding` is null for normal hours, and `feed_id` is null for the all-feed total.
    """
    return score_hours(
        delivery.with_write_lag(*read_log_and_responses(spark, data_dir))
    ).selectExpr(
        "feed_id",
        f"{times.period_start('hour', times.HOUR)} AS hour_start",
        "hours",
        "messages",
        "expected_messages",
        "volume_score",
        "lag_seconds",
        "usual_lag_seconds",
        "delay_score",
        f"""CASE
            WHEN volume_score <= -{alert_threshold} THEN 'stall'
            WHEN delay_score >= {alert_threshold} THEN 'bottleneck'
            WHEN volume_score >= {alert_threshold} THEN 'burst' END AS finding""",
    )
