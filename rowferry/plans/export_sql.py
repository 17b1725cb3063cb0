"""DuckDB reference queries for the export jobs. Protobuf payloads are verified with the protobuf library instead."""

from rowferry.plans.messages_sql import packed
from rowferry.plans.stock_sql import KEY, STOCK_CTES, VALUES
from rowferry.plans.units_sql import UNIT_CTES

_UNQUOTED_CELL_EXPRS = {
    "pieces": "pieces",
    "moved_at": "epoch_us(moved_at)",
    "insert_ts": "epoch_us(insert_ts)",
}
_CSV_CELL_EXPRS = ", ',', ".join(
    _UNQUOTED_CELL_EXPRS.get(
        name, f"""'"' || replace({name}::VARCHAR, '"', '""') || '"'"""
    )
    for name in f"{KEY}, {VALUES}, iuuc_operation, insert_ts".split(", ")
)

# Encoded row size: a tag and a value for each non-null field, plus nine bytes for the change type.
_ENCODED_SIZES = f"""{UNIT_CTES}
SELECT 9437184 AS max_bytes, msg_seq, row_pos, 9 + coalesce(sum(if(column_no < 16, 1, 2) + CASE
        WHEN column_no IN (5, 6, 7, 13, 14) THEN (len(bin(written::BIGINT)) + 6) // 7
        WHEN column_no = 12 THEN 4
        ELSE (len(bin(strlen(written))) + 6) // 7 + strlen(written) END) FILTER (written IS NOT NULL), 0) AS bytes
FROM cells SEMI JOIN sound USING (msg_seq, row_pos) GROUP BY ALL"""
_RECORD_SIZES = f"""{UNIT_CTES}
SELECT unnest([9437184, 1024])::BIGINT AS max_bytes, msg_seq, row_pos, strlen(record) AS bytes FROM records"""

APPEND_REQUESTS = f"""
SELECT msg_seq, batch_no AS request_no, min(row_pos) AS first_row_pos, count(*)::INT AS row_count,
    sum(bytes)::BIGINT AS byte_count, batch_no = 0 AS has_schema
FROM ({packed(_ENCODED_SIZES)}) GROUP BY msg_seq, batch_no"""

RECORD_BATCHES = f"SELECT max_bytes, msg_seq, row_pos, bytes AS record_bytes, batch_no FROM ({packed(_RECORD_SIZES)})"

STOCK_CSV_MESSAGES = rf"""{STOCK_CTES}
SELECT msg_seq, count(*)::INT AS row_count, string_agg(concat({_CSV_CELL_EXPRS}, e'\n'), '' ORDER BY row_pos) AS body
FROM changes GROUP BY msg_seq"""
