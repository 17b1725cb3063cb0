"""DuckDB reference queries for the gate scan jobs."""

from rowferry.plans.messages_sql import build_feed_ctes

SCAN_CTES = build_feed_ctes("scan_messages")
SCAN_FIELDS = """t[1] AS mandt, t[2] AS device, t[3] AS tu_num, make_timestamp(t[4]::BIGINT) AS scanned,
    t[5]::DECIMAL(13, 3) AS weight, t[6] AS unit"""

SCANS_WITHOUT_PROCESSING_TIME = (
    f"{SCAN_CTES} SELECT {SCAN_FIELDS}, msg_seq, row_pos FROM sound"
)

PRECISE_SCAN_TIMES = f"""{SCAN_CTES}
SELECT msg_seq, row_pos, make_timestamp(t[4]::BIGINT) AS scanned,
    make_timestamp(t[4]::BIGINT + try_cast(rpad(raw[4][21:], 6, '0') AS BIGINT)) AS scanned_precise,
    epoch_us(received_at) - epoch_us(scanned_precise) AS delay_micros
FROM sound JOIN messages USING (msg_seq)"""
