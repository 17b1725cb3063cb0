"""DuckDB reference queries for the stock jobs."""

from rowferry.plans.messages_sql import to_utc

KEY = "mandt, warehouse, storage_bin, material, lot"
VALUES = "quantity, uom, stock_value, pieces, expires_on, moved_at, remark"
IS_LATEST = (
    f"row_number() OVER (PARTITION BY {KEY} ORDER BY msg_seq DESC, row_pos DESC) = 1"
)

_COLUMNS = (
    f"* REPLACE ({to_utc('moved_at')} AS moved_at, {to_utc('insert_ts')} AS insert_ts)"
)

STORED_ROWS = f"SELECT {_COLUMNS} FROM stock_replica"

STOCK_CTES = f"""
WITH kept AS (SELECT DISTINCT {_COLUMNS} FROM stock_replica),
changes AS (SELECT DISTINCT {_COLUMNS} FROM stock_changes),
log AS (
    SELECT *, true AS is_stored, false AS deleted FROM kept
    UNION ALL SELECT *, false, iuuc_operation IS NOT DISTINCT FROM 'D' FROM changes
)"""


def merged_stock_query(change_filter: str) -> str:
    """Build a query that merges the stock snapshot with the changes matching `change_filter`."""
    return f"""SELECT * EXCLUDE (is_stored, deleted) FROM log WHERE is_stored OR {change_filter}
        QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY msg_seq DESC, row_pos DESC, is_stored DESC) = 1
            AND NOT deleted"""


LATEST_CHANGES = f"""{STOCK_CTES}
SELECT *, if(iuuc_operation = 'D', 'DELETE', 'UPSERT') AS _change_type,
    count(*) OVER (PARTITION BY {KEY}) AS change_count
FROM changes QUALIFY {IS_LATEST}"""

CURRENT_STOCK = f"{STOCK_CTES} {merged_stock_query('true')}"

_LAST_APPLIED_AT = "(SELECT max(insert_ts) FROM kept)"
BOUNDED_STALENESS_READS = f"""{STOCK_CTES}
SELECT {_LAST_APPLIED_AT} + INTERVAL 15 MINUTE AS read_at, 'stored' AS served_from, * FROM ({merged_stock_query("false")})
UNION ALL
SELECT {_LAST_APPLIED_AT} + INTERVAL 24 HOUR, 'merged', * FROM ({merged_stock_query(f"insert_ts <= {_LAST_APPLIED_AT} + INTERVAL 24 HOUR")})"""

COMPACTED_LOG = f"""{STOCK_CTES}
SELECT * FROM changes WHERE insert_ts >= '2024-03-25'
UNION ALL
SELECT * FROM changes WHERE insert_ts < '2024-03-25' QUALIFY {IS_LATEST}"""

KEY_VIOLATIONS = f"""
SELECT {KEY}, count(*) AS row_count, count(DISTINCT (msg_seq, row_pos)) AS version_count, max(msg_seq) AS keep_seq,
    last(row_pos ORDER BY msg_seq, row_pos) AS keep_pos, count(DISTINCT ({VALUES})) > 1 AS conflicting
FROM stock_replica GROUP BY {KEY} HAVING count(*) > 1"""

FLOAT_LOSS = f"""{STOCK_CTES}
SELECT warehouse, count(*) AS value_count, count(*) FILTER (loss != 0) AS altered_count,
    max(abs(loss))::DECIMAL(17, 2) AS max_abs_error, sum(loss)::DECIMAL(27, 2) AS net_error
FROM (SELECT warehouse,
        printf('%.20f', stock_value::VARCHAR::DOUBLE::FLOAT::DOUBLE)::DECIMAL(38, 20)::DECIMAL(17, 2) - stock_value
            AS loss
    FROM changes WHERE iuuc_operation IS DISTINCT FROM 'D' AND stock_value IS NOT NULL)
GROUP BY warehouse"""
