"""DuckDB reference queries for the stock audit jobs."""

from rowferry.plans.stock_sql import (
    IS_LATEST,
    KEY,
    STOCK_CTES,
    VALUES,
    merged_stock_query,
)

_CHANGED_COLUMN_EXPRS = ", ".join(
    f"CASE WHEN a.{name} IS DISTINCT FROM b.{name} THEN '{name}' END"
    for name in VALUES.split(", ")
)
_KEY_STRUCT = f"struct_pack({KEY}) AS stock_key"

STOCK_VERSIONS = f"""{STOCK_CTES}
SELECT * EXCLUDE (is_stored, deleted), lead(msg_seq) OVER w AS next_seq, lead(row_pos) OVER w AS next_pos,
    lead(insert_ts) OVER w AS replaced_at, lead(if(deleted, 'delete', 'update')) OVER w AS ended_by
FROM (FROM log QUALIFY row_number() OVER (PARTITION BY {KEY}, msg_seq, row_pos ORDER BY is_stored DESC) = 1)
WINDOW w AS (PARTITION BY {KEY} ORDER BY msg_seq, row_pos) QUALIFY NOT deleted"""

CHANGE_EFFECTS = f"""{STOCK_CTES}, starts AS (
    SELECT *, {_KEY_STRUCT} FROM log WHERE is_stored QUALIFY {IS_LATEST}
), rated AS (
    SELECT c.*, s.msg_seq IS NOT NULL AND (c.msg_seq, c.row_pos) <= (s.msg_seq, s.row_pos) AS stale
    FROM (SELECT *, {_KEY_STRUCT} FROM log WHERE NOT is_stored) c LEFT JOIN starts s USING (stock_key)
)
SELECT msg_seq, row_pos, {KEY},
    CASE WHEN lag(deleted, 1, true) OVER w THEN if(deleted, 'delete_absent', 'insert')
        WHEN deleted THEN 'delete'
        WHEN lag(({VALUES})) OVER w IS NOT DISTINCT FROM ({VALUES}) THEN 'unchanged' ELSE 'update' END AS effect,
    lag(if(deleted, NULL, stock_value)) OVER w AS value_before, if(deleted, NULL, stock_value) AS value_after
FROM (FROM starts UNION ALL BY NAME FROM rated WHERE NOT stale)
WINDOW w AS (PARTITION BY {KEY} ORDER BY msg_seq, row_pos) QUALIFY NOT is_stored
UNION ALL
SELECT msg_seq, row_pos, {KEY}, 'stale', NULL, NULL FROM rated WHERE stale"""

NET_CHANGES = f"""{STOCK_CTES}
SELECT stock_key.*, net_change, changed_columns, value_before, value_after FROM (
    SELECT stock_key,
        CASE WHEN a.msg_seq IS NULL THEN 'insert' WHEN b.msg_seq IS NULL THEN 'delete' ELSE 'update' END AS net_change,
        [c for c in [{_CHANGED_COLUMN_EXPRS}] if c IS NOT NULL AND net_change = 'update'] AS changed_columns,
        a.stock_value AS value_before, b.stock_value AS value_after
    FROM (SELECT *, {_KEY_STRUCT} FROM ({merged_stock_query("insert_ts < '2024-03-11'")})) a
    FULL JOIN (SELECT *, {_KEY_STRUCT} FROM ({merged_stock_query("insert_ts < '2024-03-18'")})) b USING (stock_key)
) WHERE net_change != 'update' OR changed_columns != []"""

APPLY_CYCLES = f"""{STOCK_CTES}, timed AS (
    SELECT *, if(is_stored, '-infinity', time_bucket(INTERVAL 15 MINUTE, insert_ts)) AS cycle_start FROM log
), ends AS (
    SELECT {KEY}, cycle_start, count(*) AS n, any_value(winner) AS at_end
    FROM (SELECT *, max(struct_pack(msg_seq, row_pos, is_stored, deleted))
        OVER (PARTITION BY {KEY} ORDER BY cycle_start) AS winner FROM timed)
    GROUP BY ALL
), cycles AS (
    SELECT cycle_start, sum(n)::BIGINT AS changes, count(*) AS keys_touched,
        count(*) FILTER (at_start.deleted IS NOT FALSE AND NOT at_end.deleted) AS inserted,
        count(*) FILTER (NOT at_start.deleted AND NOT at_end.deleted AND at_start != at_end) AS replaced,
        count(*) FILTER (NOT at_start.deleted AND at_end.deleted) AS deleted
    FROM (SELECT *, lag(at_end) OVER (PARTITION BY {KEY} ORDER BY cycle_start) AS at_start FROM ends)
    GROUP BY cycle_start
)
SELECT *, (sum(inserted - deleted) OVER (ORDER BY cycle_start))::BIGINT AS live_rows
FROM cycles QUALIFY isfinite(cycle_start)"""

DAILY_BALANCES = f"""{STOCK_CTES}, daily AS (
    SELECT * FROM (SELECT DISTINCT insert_ts::DATE AS balance_day FROM changes)
    JOIN log ON if(is_stored, '-infinity', insert_ts::DATE) <= balance_day
    QUALIFY row_number() OVER (PARTITION BY balance_day, {KEY} ORDER BY msg_seq DESC, row_pos DESC, is_stored DESC) = 1
)
SELECT balance_day, warehouse, count(*) AS live_rows, coalesce(sum(stock_value), 0)::DECIMAL(25, 2) AS total_value,
    count(*) FILTER (quantity < 0) AS negative_rows
FROM daily WHERE NOT deleted GROUP BY ALL"""

ARRIVAL_ORDER_ERRORS = f"""{STOCK_CTES}, held AS (
    SELECT *, {_KEY_STRUCT} FROM log
    QUALIFY NOT deleted AND 1 = row_number() OVER (
        PARTITION BY {KEY} ORDER BY if(is_stored, '-infinity', insert_ts) DESC, msg_seq DESC, row_pos DESC)
)
SELECT stock_key.*, error, due_value, held_value FROM (
    SELECT stock_key, a.stock_value AS due_value, b.stock_value AS held_value,
        CASE WHEN b.msg_seq IS NULL THEN 'lost' WHEN a.msg_seq IS NULL THEN 'restored'
            WHEN coalesce({_CHANGED_COLUMN_EXPRS}) IS NOT NULL THEN 'outdated' END AS error
    FROM (SELECT *, {_KEY_STRUCT} FROM ({merged_stock_query("true")})) a FULL JOIN held b USING (stock_key)
) WHERE error IS NOT NULL"""
