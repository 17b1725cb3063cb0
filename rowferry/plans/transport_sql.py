"""DuckDB reference queries for the message transport jobs."""

from rowferry.plans.messages_sql import steps, to_utc

LAG_CTES = f"""{steps()}, lags AS (
    SELECT msg_seq, feed_id, received_at, written_at, message_class = 'data' AND record_list != [] AS writable,
        epoch_us(written_at) - epoch_us(least(received_at, written_at)) AS micros
    FROM messages
    LEFT JOIN (SELECT msg_seq, {to_utc("min(finished_at)")} AS written_at
        FROM append_responses WHERE error_code IS NULL GROUP BY msg_seq) USING (msg_seq)
    WHERE received_at IS NOT NULL
)"""

DESCRIBED_MESSAGES = f"""{steps()}
SELECT msg_seq, feed_id, run_id, received_at, message_class, batch_index,
    CASE WHEN message_class = 'data' THEN len(field_list)::INT END AS field_count,
    CASE WHEN message_class = 'data' THEN len(dictionary)::INT END AS entry_count, body
FROM delivered"""

LOAD_ENDS = f"""{steps()}
SELECT feed_id, run_id, count(*) FILTER (message_class = 'data') AS data_messages,
    count(*) FILTER (message_class = 'marker') AS markers,
    count(*) FILTER (message_class = 'broken') AS broken_messages,
    load_end_seq, max(received_at) FILTER (msg_seq = load_end_seq) AS load_ended_at,
    sum(if(msg_seq < load_end_seq, n, 0))::BIGINT AS load_records, sum(n)::BIGINT - load_records AS other_records
FROM (SELECT *, if(message_class = 'data', len(record_list), 0) AS n,
    max(msg_seq) FILTER (message_class = 'marker') OVER (PARTITION BY feed_id, run_id) AS load_end_seq FROM messages)
GROUP BY feed_id, run_id, load_end_seq"""

BATCH_INDEX_GAPS = f"""{steps()}, indexes AS (
    SELECT feed_id, run_id, batch_index, count(*) AS n,
        lag(batch_index, 1, -1) OVER (PARTITION BY feed_id, run_id ORDER BY batch_index) AS previous
    FROM messages WHERE batch_index IS NOT NULL GROUP BY feed_id, run_id, batch_index
)
SELECT feed_id, run_id, previous + 1 AS first_index, batch_index - 1 AS last_index, 'missing' AS finding, 0 AS messages
FROM indexes WHERE batch_index > previous + 1
UNION ALL
SELECT feed_id, run_id, batch_index, batch_index, 'resent', n FROM indexes WHERE n > 1"""

LATE_MESSAGES = f"""{steps()}
SELECT msg_seq, feed_id, received_at, ahead.arrival AS overtaken_at, ahead.seq AS overtaken_by,
    epoch_us(received_at) - epoch_us(ahead.arrival) AS late_micros
FROM (SELECT msg_seq, feed_id, received_at, min({{'arrival': received_at, 'seq': msg_seq}})
    OVER (PARTITION BY feed_id ORDER BY msg_seq DESC) AS ahead FROM messages WHERE received_at IS NOT NULL)
WHERE ahead.arrival < received_at"""

UNWRITTEN_MESSAGES = f"""{steps()}, tried AS (
    SELECT msg_seq, count(*) AS n, last(error_code ORDER BY started_at, response_id) AS last_error,
        bool_or(finished_at IS NOT NULL AND error_code IS NULL) AS succeeded
    FROM append_responses GROUP BY msg_seq
)
SELECT msg_seq, feed_id, len(record_list) AS record_count, coalesce(n, 0) AS attempts,
    CASE WHEN n IS NULL THEN 'never_tried' WHEN last_error IS NOT NULL THEN 'failed' ELSE 'unanswered' END AS outcome,
    last_error
FROM messages LEFT JOIN tried USING (msg_seq)
WHERE message_class = 'data' AND record_list != [] AND succeeded IS NOT TRUE"""

STALENESS_BREACHES = f"""{LAG_CTES}
SELECT feed_id, received_at::DATE AS received_day, count(*) AS messages,
    count(*) FILTER (micros <= 900000000) AS on_time, count(*) FILTER (micros > 900000000) AS breached,
    count(*) - count(micros) AS unwritten, max(micros) / 1e6 AS max_lag_seconds
FROM lags WHERE writable GROUP BY ALL"""

DUPLICATE_WRITES = f"""{steps()}
SELECT msg_seq, feed_id, count(*) AS writes, (count(*) - 1) * len(record_list) AS surplus_rows,
    {to_utc("min(finished_at)")} AS first_at, {to_utc("max(finished_at)")} AS last_at
FROM messages JOIN append_responses USING (msg_seq)
WHERE message_class = 'data' AND record_list != [] AND finished_at IS NOT NULL AND error_code IS NULL
GROUP BY msg_seq, feed_id, record_list HAVING count(*) > 1"""

WRITE_ERRORS = """
SELECT feed_id, error_code, count(*) AS attempts, count(DISTINCT msg_seq) AS messages,
    count(DISTINCT msg_seq) FILTER (written) AS recovered, messages - recovered AS lost
FROM (SELECT *, bool_or(finished_at IS NOT NULL AND error_code IS NULL) OVER (PARTITION BY msg_seq) AS written
    FROM append_responses)
JOIN (SELECT DISTINCT msg_seq, feed_id FROM feed_messages) USING (msg_seq)
WHERE error_code IS NOT NULL GROUP BY feed_id, error_code"""
