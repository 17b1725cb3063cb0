"""DuckDB queries for the held-out actuals and baseline predictions used to evaluate the capacity models."""

from rowferry.plans.messages_sql import to_utc
from rowferry.plans.stock_sql import STOCK_CTES

LINEAR_WRITE_TIME_BASELINE = f"""
WITH examples AS (
    SELECT response_id, msg_seq, feed_id, coalesce(strlen(body), 0) AS body_bytes,
        (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS actual_seconds,
        {to_utc("started_at")} < '2024-03-25' AS trained
    FROM append_responses JOIN (SELECT DISTINCT msg_seq, feed_id, body FROM feed_messages) USING (msg_seq)
    WHERE finished_at IS NOT NULL AND error_code IS NULL
)
SELECT * EXCLUDE (trained),
    greatest(regr_intercept(actual_seconds, body_bytes) FILTER (trained) OVER ()
        + body_bytes * regr_slope(actual_seconds, body_bytes) FILTER (trained) OVER (), 0) AS predicted_seconds
FROM examples QUALIFY NOT trained"""

WEEKLY_MEAN_VOLUME_BASELINE = f"""{STOCK_CTES}, hours AS (
    SELECT warehouse, unnest(range(TIMESTAMP '2024-03-25', TIMESTAMP '2024-04-01', INTERVAL 1 HOUR)) AS hour_start
    FROM (SELECT DISTINCT warehouse FROM changes WHERE insert_ts < '2024-03-25')
), shifted AS (
    SELECT warehouse, n, date_trunc('hour', insert_ts) + to_days(7 * n) AS hour_start
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS n FROM changes)
)
SELECT h.warehouse, h.hour_start, count(*) FILTER (n = 0) AS actual_changes,
    count(*) FILTER (n > 0) / 3 AS predicted_changes
FROM hours h LEFT JOIN shifted s ON h.warehouse IS NOT DISTINCT FROM s.warehouse AND h.hour_start = s.hour_start
GROUP BY ALL"""
