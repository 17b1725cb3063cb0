"""DuckDB reference queries for the data quality jobs."""

from rowferry.plans.messages_sql import DEFAULT_SETTINGS, build_feed_ctes, steps

REJECT_SUMMARY = f"""{steps(settings=DEFAULT_SETTINGS)}, verdicts AS (
    SELECT msg_seq, CASE WHEN l.layout_no > 1 OR NOT usable THEN 'layout' WHEN bad_fields IS NULL THEN 'count'
        WHEN bad_fields != [] THEN 'value' ELSE 'sound' END AS verdict
    FROM records JOIN layouts l USING (feed_id, first_seq) LEFT JOIN judged USING (msg_seq, row_pos)
)
SELECT feed_id, received_at::DATE AS received_day, count(*) FILTER (message_class = 'broken') AS broken_messages,
    count(verdict) AS records, count(*) FILTER (verdict = 'layout') AS layout_rejects,
    count(*) FILTER (verdict = 'count') AS count_rejects, count(*) FILTER (verdict = 'value') AS value_rejects,
    count(*) FILTER (verdict = 'sound') AS sound_records
FROM messages LEFT JOIN verdicts USING (msg_seq) GROUP BY ALL"""

COLUMN_PROFILE = f"""{steps(settings=DEFAULT_SETTINGS)}
SELECT feed_id, field_name, count(raw) AS value_count, count(*) FILTER (raw = '') AS empty_count,
    count(*) FILTER (placeholder) AS placeholder_count, count(*) FILTER (null_token) AS null_token_count,
    count(*) FILTER (NOT fits) AS malformed_count, max(len(raw))::INT AS max_chars
FROM base_fields LEFT JOIN cells USING (feed_id, first_seq, field_name) GROUP BY ALL"""

ALPHA_SETTING_CHECKS = f"""{steps()}, padded AS (
    SELECT feed_id, field_name, count(*) AS n FROM cells WHERE layout_no = 1 AND starts_with(raw, '0') GROUP BY ALL
)
SELECT feed_id, field_name AS listed_name,
    CASE WHEN NOT alpha_conversion THEN 'switched_off'
        WHEN usable IS NOT TRUE THEN 'no_layout'
        WHEN kind IS NULL THEN 'unknown'
        WHEN domain_name IN ('TZNTSTMPS', 'MEINS', 'DATUM') OR packed OR abap_type = 'TIMS'
            OR kind = 'N' AND optimize_mode = 'Optimize with NULLS' THEN 'shadowed'
        ELSE 'applied' END AS verdict,
    CASE WHEN verdict = 'applied' THEN coalesce(n, 0) END AS padded_values
FROM (SELECT DISTINCT feed_id, alpha_conversion, optimize_mode, unnest(listed) AS field_name FROM settings)
LEFT JOIN (SELECT feed_id, usable FROM layouts WHERE layout_no = 1) USING (feed_id)
LEFT JOIN base_fields USING (feed_id, field_name) LEFT JOIN padded USING (feed_id, field_name)
WHERE field_name != ''"""

ALPHA_KEY_COLLISIONS = f"""{build_feed_ctes("order_messages", listed="ORDER_ID")}
SELECT t[1] AS mandt, t[2] AS order_id, list_sort(list(DISTINCT raw[2])) AS spellings, count(*) AS record_count,
    arg_max(raw[2], (msg_seq, row_pos)) AS winning_spelling
FROM sound GROUP BY ALL HAVING count(DISTINCT raw[2]) > 1"""
