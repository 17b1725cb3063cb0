"""DuckDB reference queries for the multi-feed table creation and replication jobs."""

from rowferry.plans.messages_sql import steps
from rowferry.plans.schemas_sql import SCHEMA_CTES

IS_CURRENT_ROW = """NOT merges
    OR NOT deleted AND row_number() OVER (PARTITION BY feed_id, key_values ORDER BY msg_seq DESC, row_pos DESC) = 1"""

CREATED_TABLES = f"""{SCHEMA_CTES}, typed AS (
    SELECT feed_id, list(target_column ORDER BY column_no) AS column_names,
        list(if(kind = 'P' AND abap_len <= 38, printf('decimal(%d,%d)', abap_len, decimals), coalesce(
            MAP {{'Z': 'timestamp', 'I': 'bigint', 's': 'bigint', 'F': 'double', 'D': 'date'}}[kind], 'string'))
            ORDER BY column_no) AS column_types
    FROM outgoing GROUP BY feed_id
), outcomes AS (
    SELECT *, CASE
        WHEN (target_dataset, target_table) IN (SELECT (target_dataset, target_table) FROM target_columns) THEN 'exists'
        WHEN usable IS NULL THEN 'no_layout'
        WHEN NOT usable THEN 'unusable'
        WHEN feed_id > min(feed_id) OVER (PARTITION BY target_dataset, target_table, usable) THEN 'exists'
        ELSE 'created' END AS outcome
    FROM settings LEFT JOIN (FROM layouts WHERE layout_no = 1) USING (feed_id) LEFT JOIN typed USING (feed_id)
)
SELECT feed_id, target_dataset, target_table, outcome, column_names, column_types, primary_key,
    primary_key[:4] AS cluster_columns
FROM outcomes WHERE outcome = 'created'
UNION ALL BY NAME
SELECT feed_id, target_dataset, target_table, outcome FROM outcomes WHERE outcome != 'created'"""

REPLICATED_ROWS = f"""{steps()}
SELECT feed_id, msg_seq, row_pos, key_values, list_count(t)::INT AS filled_columns
FROM sound JOIN layouts USING (feed_id, first_seq) QUALIFY {IS_CURRENT_ROW}"""

REJECTED_POSITIONS = f"""{steps()}
SELECT feed_id, msg_seq, row_pos
FROM records SEMI JOIN settings USING (feed_id) ANTI JOIN sound USING (msg_seq, row_pos)
UNION ALL
SELECT feed_id, msg_seq, NULL FROM messages SEMI JOIN settings USING (feed_id) WHERE message_class = 'broken'
"""

# Expose each valid value as `text` (its typed value formatted as a string), or as `number` for doubles.
TYPED_CELLS_CTE = r"""typed_cells AS (
    SELECT feed_id, first_seq, msg_seq, row_pos, column_no, target_column, c.is_key, written,
        domain_name = 'TZNTSTMPS' OR packed AND optimize_mode IN ('Optimize', 'Optimize with NULLS') AS is_time,
        kind = 'F' AND NOT is_time AS is_double,
        try_cast(if(written[1] IN ('E', 'e'), '0', written) AS DOUBLE) AS number,
        coalesce(nullif(ltrim(split_part(written, '.', 1), '-0'), ''), '0')
            || rtrim('.' || rtrim(split_part(written, '.', 2), '0'), '.') AS digits,
        CASE WHEN written IS NULL THEN NULL
            WHEN is_time THEN make_timestamp(written::BIGINT)::VARCHAR
            WHEN kind IN ('I', 's', 'P') THEN if(written[1] = '-' AND digits != '0', '-', '') || digits
            WHEN kind = 'D' THEN lpad(written, 10, '0')
            ELSE written END AS text
    FROM cells c JOIN fields USING (feed_id, first_seq, column_no) JOIN settings USING (feed_id)
        SEMI JOIN (FROM judged WHERE bad_fields = []) USING (msg_seq, row_pos)
)"""

PUBLISHED_COLUMNS = f"""{steps()}, {TYPED_CELLS_CTE}, counted AS (
    SELECT feed_id, column_no, count(*) AS n, count(text) AS filled,
        count(DISTINCT if(is_double, (number + 0)::VARCHAR, text)) AS different
    FROM typed_cells SEMI JOIN (FROM sound JOIN layouts USING (feed_id, first_seq) QUALIFY {IS_CURRENT_ROW})
        USING (msg_seq, row_pos)
    GROUP BY ALL
), designed AS (
    SELECT *, unnest(column_names) AS column_name, unnest(column_types) AS column_type,
        generate_subscripts(column_names, 1)::INT AS column_no
    FROM ({CREATED_TABLES})
)
SELECT target_dataset, target_table, feed_id, column_no, column_name, column_type,
    list_position(primary_key, column_name) AS key_no, list_position(cluster_columns, column_name) AS cluster_no,
    15 AS staleness_minutes, coalesce(max(n) OVER (PARTITION BY feed_id), 0) AS live_rows,
    coalesce(filled, live_rows) AS filled_rows,
    if(column_name = 'INSERT_TS', NULL, coalesce(different, 0)) AS distinct_values
FROM designed LEFT JOIN counted USING (feed_id, column_no)"""

ROWS_ACROSS_LAYOUTS = f"""{steps()}, accepted AS (
    SELECT l.feed_id, l.first_seq, b.merges FROM layouts l JOIN layouts b USING (feed_id)
    WHERE b.layout_no = 1 AND b.usable AND l.usable AND l.key_names = b.key_names
        AND list_has_all(l.technical_names, b.technical_names)
        AND feed_id IN (SELECT feed_id FROM layouts WHERE layout_no > 1)
), own AS (
    SELECT first_seq, list(field_name ORDER BY column_no) AS own_names FROM fields GROUP BY first_seq
), united AS (
    SELECT feed_id, list(field_name ORDER BY appeared) AS all_names
    FROM (SELECT feed_id, field_name, min((first_seq, column_no)) AS appeared
        FROM fields JOIN accepted USING (feed_id, first_seq) GROUP BY ALL)
    GROUP BY feed_id
)
SELECT feed_id, msg_seq, row_pos, [t[list_position(own_names, x)] for x in all_names] AS row_values
FROM judged JOIN accepted USING (feed_id, first_seq) JOIN own USING (first_seq) JOIN united USING (feed_id)
WHERE bad_fields = [] QUALIFY {IS_CURRENT_ROW}"""
