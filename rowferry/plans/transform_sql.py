"""DuckDB reference queries for the cleansing stage."""

from rowferry.plans.feeds_sql import IS_CURRENT_ROW, TYPED_CELLS_CTE
from rowferry.plans.messages_sql import steps

CLEANSED_RECORDS = f"{steps()} SELECT feed_id, msg_seq, row_pos, cleansed FROM sound"

ROWS_FROM_CLEANSED_MESSAGES = f"""{steps()}, {TYPED_CELLS_CTE}, frozen AS (
    SELECT feed_id, min(first_seq) AS first_seq, arg_min(merges, first_seq) AS merges
    FROM layouts WHERE usable GROUP BY ALL
), kept AS (
    SELECT feed_id, msg_seq, row_pos, row_number() OVER (PARTITION BY msg_seq ORDER BY row_pos) - 1 AS new_pos
    FROM judged JOIN frozen USING (feed_id, first_seq) WHERE bad_fields = [] QUALIFY {IS_CURRENT_ROW}
)
SELECT feed_id, msg_seq, new_pos::INT AS row_pos,
    coalesce(list(text ORDER BY column_no) FILTER (NOT is_double), []) AS row_values,
    coalesce(list(number ORDER BY column_no) FILTER (is_double), []) AS float_values
FROM kept JOIN typed_cells USING (feed_id, msg_seq, row_pos) GROUP BY ALL"""

# Bodies are represented as lists of values because CSV quoting can vary. The processing time is fixed at 0.
CLEANSED_MESSAGES = f"""{steps()}, described AS (
    SELECT first_seq, list(field_name ORDER BY column_no) || if(insert_timestamp, ['INSERT_TS'], []) AS field_names,
        list(if(domain_name = 'TZNTSTMPS' OR packed AND optimize_mode IN ('Optimize', 'Optimize with NULLS'), 'Z', kind)
            ORDER BY column_no) || if(insert_timestamp, ['Z'], []) AS field_kinds
    FROM fields JOIN layouts USING (feed_id, first_seq) JOIN settings USING (feed_id)
    WHERE usable GROUP BY first_seq, insert_timestamp
), bodies AS (
    SELECT msg_seq, list(cleansed || if(insert_timestamp, ['0'], []) ORDER BY row_pos) AS body_values
    FROM judged JOIN settings USING (feed_id) WHERE bad_fields = [] GROUP BY msg_seq
)
SELECT msg_seq, feed_id, message_class = 'marker' AS is_marker, field_names, field_kinds,
    coalesce(len(body_values), 0)::INT AS record_count, coalesce(body_values, []) AS body_values,
    CASE WHEN is_marker THEN body END AS marker_body
FROM messages JOIN settings USING (feed_id) LEFT JOIN described USING (first_seq) LEFT JOIN bodies USING (msg_seq)
WHERE is_marker OR field_names IS NOT NULL"""
