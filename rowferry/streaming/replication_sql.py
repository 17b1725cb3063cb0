"""DuckDB SQL for the streaming append result. The other streaming replicas match their batch jobs' results."""

from rowferry.plans.scans_sql import SCAN_FIELDS, SCAN_CTES

SCANS_ONCE_PER_BATCH = f"""{SCAN_CTES}
SELECT run_id, batch_index, row_pos, {SCAN_FIELDS} FROM sound JOIN messages USING (msg_seq)
QUALIFY batch_index IS NULL OR msg_seq = min(msg_seq) OVER (PARTITION BY run_id, batch_index, body)"""
