"""DuckDB SQL for the final metrics of the streaming monitors."""

from rowferry.plans.messages_sql import steps, to_utc
from rowferry.plans.throughput_sql import TOTALS, throughput_query
from rowferry.plans.transport_sql import LAG_CTES

FEED_THROUGHPUT = throughput_query("feed_id")

SLIDING_WINDOW_THROUGHPUT = f"""
SELECT feed_id, time_bucket(INTERVAL 15 MINUTE, {to_utc("received_at")}) - to_minutes(back) AS window_start, {TOTALS}
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM feed_messages WHERE received_at IS NOT NULL)
GROUP BY feed_id, window_start"""

LAYOUT_REGISTRY = f"""{steps()}
SELECT feed_id, layout_no, first_seq, last_seq, field_count, len(primary_key)::INT AS key_count, usable FROM layouts"""

LOAD_STATES = f"""{steps()}
SELECT feed_id, run_id, end_index,
    count(DISTINCT batch_index) FILTER (end_index IS NULL OR batch_index < end_index) AS batches_seen,
    end_index - batches_seen AS batches_missing,
    CASE WHEN end_index IS NULL THEN 'no_marker' WHEN batches_missing = 0 THEN 'complete' ELSE 'incomplete' END
        AS load_state
FROM (SELECT *, max(batch_index) FILTER (message_class = 'marker') OVER (PARTITION BY feed_id, run_id) AS end_index
    FROM messages WHERE batch_index IS NOT NULL)
GROUP BY feed_id, run_id, end_index"""

WRITE_CONFIRMATIONS = f"""{LAG_CTES}
SELECT msg_seq, feed_id, received_at, CASE WHEN micros <= 900000000 THEN written_at END AS confirmed_at,
    confirmed_at IS NULL AS overdue
FROM lags WHERE writable"""

ACTIVE_PERIODS = f"""{steps()}, gaps AS (
    SELECT feed_id, received_at,
        epoch_us(received_at) - lag(epoch_us(received_at)) OVER (PARTITION BY feed_id ORDER BY received_at) AS gap
    FROM messages WHERE received_at IS NOT NULL
)
SELECT feed_id, min(received_at) AS first_at, max(received_at) AS last_at, count(*) AS messages,
    max(gap) FILTER (gap > 900000000) / 1e6 AS silence_seconds
FROM (SELECT *, count(*) FILTER (gap > 900000000) OVER (PARTITION BY feed_id ORDER BY received_at) AS n FROM gaps)
GROUP BY feed_id, n"""
