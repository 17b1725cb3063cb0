"""DuckDB reference queries for the order jobs."""

from rowferry.plans.messages_sql import (
    build_feed_ctes,
    latest_changes_query,
    replica_query,
)

_KEY = "mandt, order_id"
_ALPHA_FIELDS = "ORDER_ID,CUSTOMER,REF_ORDER"
_ORDER_CTES = build_feed_ctes("order_messages", listed=_ALPHA_FIELDS)
_FIELDS = """t[1] AS mandt, t[2] AS order_id, t[3] AS customer, t[4] AS ref_order, t[5] AS status,
    t[6]::DECIMAL(15, 2) AS _ns_amount, t[7]::DATE AS ordered_on, t[8] AS table_name, t[9] AS iuuc_operation"""
_TYPED_SELECT = f"SELECT {_FIELDS}, msg_seq, row_pos FROM sound"
_CHANGES = f"{_ORDER_CTES} {_TYPED_SELECT}"
_RELOAD_CHANGES = (
    f"{build_feed_ctes('order_reload_messages', listed=_ALPHA_FIELDS)} {_TYPED_SELECT}"
)
_RELOAD_START = "(SELECT min(msg_seq) FROM order_reload_messages)"
_CHANGED_COLUMN_EXPRS = ", ".join(
    f"CASE WHEN r.{name} IS DISTINCT FROM s.{name} THEN '{name}' END"
    for name in ("customer", "ref_order", "status", "_ns_amount", "ordered_on")
)

LATEST_ORDER_CHANGES = latest_changes_query(_CHANGES, _KEY)

CURRENT_ORDERS = replica_query(_CHANGES, _KEY)

UNCLEANSED_ORDERS = replica_query(
    f"{build_feed_ctes('order_messages', cleanse=False)} {_TYPED_SELECT}", _KEY
)

INITIAL_ORDERS = replica_query(
    f"""{_CHANGES} JOIN messages m USING (msg_seq)
    WHERE msg_seq < (SELECT max(e.msg_seq) FROM messages e WHERE e.message_class = 'marker' AND e.run_id = m.run_id)""",
    _KEY,
)

TAGGED_ORDER_CHANGES = f"""{_ORDER_CTES}
SELECT msg_seq, row_pos, {_FIELDS}, if(deleted, 'DELETE', 'UPSERT') AS _change_type FROM sound"""

# Per cycle, `merged_in` is the cycle of the previous merge and `seen_until` is the last cycle visible to its read.
SERVED_ORDERS = f"""
WITH cycles(cycle_no, cycle_at, merged_in, seen_until) AS (VALUES
    (1, TIMESTAMP '2024-03-19 16:50:00', 0, 1), (2, TIMESTAMP '2024-03-19 17:05:00', 1, 1),
    (3, TIMESTAMP '2024-03-19 17:06:00', 1, 3), (4, TIMESTAMP '2024-03-19 17:20:00', 3, 3),
    (5, TIMESTAMP '2024-04-01 00:00:00', 3, 5)
), taken AS (
    SELECT msg_seq, coalesce(min(cycle_no), 5) AS taken_in
    FROM order_messages LEFT JOIN cycles ON received_at <= cycle_at GROUP BY ALL
), changes AS (
    SELECT *, iuuc_operation IS DISTINCT FROM 'D' AS lives FROM ({_CHANGES}) JOIN taken USING (msg_seq)
), per_key AS (
    SELECT cycle_no, count(*) FILTER (taken_in > merged_in) AS pending,
        max({{s: msg_seq, p: row_pos, lives: lives}}) FILTER (taken_in <= merged_in) AS stored,
        max({{s: msg_seq, p: row_pos, lives: lives, amount: _ns_amount}}) FILTER (taken_in <= seen_until) AS seen
    FROM cycles JOIN changes ON taken_in <= cycle_no GROUP BY cycle_no, {_KEY}
)
SELECT cycle_at, if(seen_until = cycle_no, 'merged', 'stored') AS served_from,
    coalesce(sum(pending), 0)::BIGINT AS pending_records, count(*) FILTER (stored.lives) AS stored_orders,
    count(*) FILTER (seen.lives) AS seen_orders,
    coalesce(sum(seen.amount) FILTER (seen.lives), 0)::DECIMAL(25, 2) AS seen_amount
FROM cycles LEFT JOIN per_key USING (cycle_no) GROUP BY ALL"""

RESYNCED_ORDERS = replica_query(
    f"""SELECT *, 'change' AS origin FROM ({_CHANGES}) WHERE msg_seq >= {_RELOAD_START}
    UNION ALL SELECT *, 'reload' FROM ({_RELOAD_CHANGES})""",
    _KEY,
    "origin,",
)

REPAIRED_ORDERS = rf"""{_ORDER_CTES}, mended AS (
    SELECT msg_seq, row_pos, bad_fields != [] AS repaired,
        t[:5] || [regexp_replace(t[6], '^(.*)-$', '-\1'), nullif(t[7], '0000-00-00')] || t[8:] AS t
    FROM judged
    WHERE layout_no = 1 AND len(bad_fields)
        = regexp_full_match(raw[6], '0*\d{{1,13}}(\.\d\d?)?-')::INT + (raw[7] = '0000-00-00')::INT
)
SELECT msg_seq, row_pos, {_FIELDS},
    row_number() OVER (PARTITION BY t[1], t[2] ORDER BY msg_seq DESC, row_pos DESC) = 1 AS takes_effect
FROM mended QUALIFY repaired"""

ORDER_VALUE_BY_STATUS = f"""
SELECT status, count(*) AS order_count, sum(_ns_amount)::DECIMAL(25, 2) AS total_amount,
    count(*) - count(ordered_on) AS undated_orders
FROM ({CURRENT_ORDERS}) GROUP BY status"""

ORDER_MISMATCHES = f"""
SELECT * FROM (
    SELECT coalesce(r.mandt, s.mandt) AS mandt, coalesce(r.order_id, s.order_id) AS order_id,
        CASE WHEN r.msg_seq IS NULL THEN 'missing' WHEN s.msg_seq IS NULL THEN 'surplus' ELSE 'different' END
            AS finding,
        [c for c in [{_CHANGED_COLUMN_EXPRS}] if c IS NOT NULL AND finding = 'different'] AS differing_columns,
        r._ns_amount AS replica_amount, s._ns_amount AS source_amount
    FROM ({replica_query(f"{_CHANGES} WHERE msg_seq < {_RELOAD_START}", _KEY)}) r
    FULL JOIN ({replica_query(_RELOAD_CHANGES, _KEY)}) s
        ON r.mandt IS NOT DISTINCT FROM s.mandt AND r.order_id IS NOT DISTINCT FROM s.order_id
) WHERE finding != 'different' OR differing_columns != []"""

ORDER_CHAINS = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT mandt, order_id, ref_order FROM ({CURRENT_ORDERS}) WHERE order_id IS NOT NULL
), reached AS (
    SELECT mandt, order_id, if(ref_order IS NULL, 'root', 'dangling') AS outcome, order_id AS root_order, 0 AS depth
    FROM links o ANTI JOIN links p ON p.mandt IS NOT DISTINCT FROM o.mandt AND p.order_id = o.ref_order
    UNION ALL
    SELECT o.mandt, o.order_id, outcome, root_order, depth + 1
    FROM reached p JOIN links o ON p.mandt IS NOT DISTINCT FROM o.mandt AND p.order_id = o.ref_order
)
SELECT o.mandt, o.order_id, coalesce(outcome, 'cycle') AS outcome, root_order, depth
FROM links o LEFT JOIN reached r ON r.mandt IS NOT DISTINCT FROM o.mandt AND r.order_id = o.order_id"""
