"""DuckDB reference queries for the exact values that the sketches approximate."""

from rowferry.plans.messages_sql import DEFAULT_SETTINGS, steps, to_utc
from rowferry.plans.stock_sql import KEY
from rowferry.plans.transport_sql import LAG_CTES

CHANGED_KEYS = f"""
SELECT warehouse, {to_utc("insert_ts")}::DATE AS change_day, count(*) AS change_rows, count(DISTINCT ({KEY})) AS keys
FROM stock_changes GROUP BY warehouse, ROLLUP (change_day)"""

CHANGES_PER_KEY = f"SELECT {KEY}, count(*) AS changes FROM stock_changes GROUP BY ALL"

WRITE_LAGS = f"{LAG_CTES} SELECT feed_id, list(micros ORDER BY micros) FROM lags WHERE micros IS NOT NULL GROUP BY ALL"

KEY_CARDINALITIES = f"""{steps(settings=DEFAULT_SETTINGS)}, combinations AS (
    SELECT feed_id, column_no, list(raw) OVER (PARTITION BY msg_seq, row_pos ORDER BY column_no) AS combination
    FROM cells WHERE layout_no = 1 AND is_key
), leading_keys AS (
    SELECT *, row_number() OVER (PARTITION BY feed_id ORDER BY column_no) AS prefix_length
    FROM base_fields WHERE is_key QUALIFY prefix_length <= 4
)
SELECT feed_id, prefix_length, target_column AS last_column, count(combination) AS records,
    count(DISTINCT combination) AS distinct_values
FROM leading_keys LEFT JOIN combinations USING (feed_id, column_no) GROUP BY ALL"""
