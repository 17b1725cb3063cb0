"""DuckDB reference queries for the schema and layout jobs."""

from rowferry.plans.messages_sql import steps

SCHEMA_CTES = f"""{steps()}, outgoing AS (
    SELECT feed_id, column_no, target_column, is_key, abap_len, decimals, output_len,
        if(domain_name = 'TZNTSTMPS' OR packed AND optimize_mode IN ('Optimize', 'Optimize with NULLS'), 'Z', kind)
            AS kind
    FROM base_fields JOIN settings USING (feed_id)
    UNION ALL
    SELECT feed_id, field_count + 1, 'INSERT_TS', false, NULL, NULL, NULL, 'Z'
    FROM layouts JOIN settings USING (feed_id) WHERE layout_no = 1 AND usable AND insert_timestamp
), needed AS (
    SELECT feed_id, column_no, target_column,
        CASE WHEN kind IN ('I', 's') THEN 'INTEGER'
            WHEN kind = 'P' THEN if(abap_len <= 38 AND decimals <= 9, 'NUMERIC', 'BIGNUMERIC')
            ELSE coalesce(MAP {{'D': 'DATE', 'T': 'TIME', 'Z': 'TIMESTAMP'}}[kind], 'STRING') END AS target_type,
        CASE WHEN kind IN ('C', 'N', 'X') THEN nullif(output_len, 0) END AS max_length,
        CASE WHEN kind = 'P' THEN abap_len END AS num_precision, CASE WHEN kind = 'P' THEN decimals END AS num_scale,
        CASE WHEN kind IN ('I', 's', 'Z') THEN 'int64' WHEN kind = 'P' THEN 'float' ELSE 'string' END AS wire_type,
        is_key
    FROM outgoing
)"""

COLUMN_CATALOG = f"""{steps()}
SELECT feed_id, first_seq, column_no, field_name, kind AS field_kind, f.Length AS field_length, decimals, is_key,
    abap_type, abap_len, output_len, domain_name, unmatched
FROM fields"""

LAYOUT_PROBLEMS = f"""{steps()}
SELECT feed_id, first_seq, column_no, problem, field_name, target_column, messages
FROM (SELECT *, 'no_entry' AS problem FROM fields WHERE unmatched
    UNION ALL SELECT *, 'name_collision' FROM fields WHERE collides)
JOIN layouts USING (feed_id, first_seq)"""

TARGET_SCHEMAS = f"{SCHEMA_CTES} SELECT * EXCLUDE (is_key) FROM needed"

TARGET_KEYS = f"""{steps()}
SELECT feed_id, first_seq, primary_key, primary_key[:4] AS cluster_columns, if(merges, 'merge', 'append') AS write_mode
FROM layouts WHERE usable"""

WIRE_SCHEMAS = rf"""{SCHEMA_CTES}
SELECT feed_id, (count(*) + 1)::INT AS field_count,
    e'syntax = "proto2";\n\nmessage TUNIT {{\n'
        || string_agg(printf(e'  optional %s %s = %d;\n', wire_type, target_column, column_no), '' ORDER BY column_no)
        || printf(e'  optional string _CHANGE_TYPE = %d;\n}}\n', count(*) + 1) AS definition
FROM needed GROUP BY feed_id"""

TARGET_PROBLEMS = f"""{SCHEMA_CTES}, existing AS (
    SELECT * FROM target_columns JOIN settings USING (target_dataset, target_table) SEMI JOIN needed USING (feed_id)
)
SELECT feed_id, target_column,
    CASE WHEN e.target_type IS NULL THEN 'missing'
        WHEN n.target_type IS NULL THEN 'extra'
        WHEN n.target_type != e.target_type THEN 'type'
        WHEN coalesce(n.max_length, 1e12) > e.max_length OR n.num_scale > e.num_scale
            OR n.num_precision - n.num_scale > e.num_precision - e.num_scale THEN 'too_narrow'
        WHEN n.is_key != e.is_key THEN 'key' END AS problem,
    n.target_type AS needed_type, e.target_type AS existing_type
FROM (FROM needed SEMI JOIN existing USING (feed_id)) n FULL JOIN existing e USING (feed_id, target_column)
WHERE problem IS NOT NULL"""

LAYOUT_CHANGES = f"""{steps()}, named AS (
    SELECT first_seq, list(field_name ORDER BY column_no) AS field_names,
        list(json_array(f, entry)::VARCHAR ORDER BY column_no) AS details,
        list(field_name ORDER BY column_no) FILTER (is_key) AS key_names
    FROM (FROM fields QUALIFY column_no = min(column_no) OVER (PARTITION BY first_seq, field_name)) GROUP BY first_seq
), pairs AS (
    SELECT feed_id, msg_seq, first_seq, lag(msg_seq) OVER w AS previous_seq, lag(first_seq) OVER w AS previous_layout
    FROM messages WHERE message_class = 'data' WINDOW w AS (PARTITION BY feed_id ORDER BY msg_seq)
)
SELECT feed_id, msg_seq, previous_seq,
    [x for x in n.field_names if NOT list_contains(o.field_names, x)] AS added,
    [x for x in o.field_names if NOT list_contains(n.field_names, x)] AS dropped,
    [x for x in n.field_names
        if n.details[list_position(n.field_names, x)] != o.details[list_position(o.field_names, x)]] AS changed,
    [x for x in n.field_names if list_contains(o.field_names, x)]
        != [x for x in o.field_names if list_contains(n.field_names, x)] AS reordered,
    n.key_names IS DISTINCT FROM o.key_names AS key_changed
FROM pairs p JOIN named n ON n.first_seq = p.first_seq JOIN named o ON o.first_seq = p.previous_layout
WHERE p.first_seq != previous_layout"""
