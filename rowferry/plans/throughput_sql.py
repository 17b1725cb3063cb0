"""DuckDB reference queries for the throughput jobs."""

from rowferry.plans.messages_sql import RECORDS_EXPR

TOTALS = f"""count(*) AS messages, coalesce(sum(len({RECORDS_EXPR})), 0)::BIGINT AS total_rows,
    coalesce(sum(strlen(body)), 0)::BIGINT AS total_bytes"""


def _divide_half_even(dividend: str, divisor: str) -> str:
    dividend = f"(1::HUGEINT * {dividend})"
    divisor = f"nullif(1::HUGEINT * {divisor}, 0)"
    return f"({dividend} // {divisor} + (2 * ({dividend} % {divisor}) + {dividend} // {divisor} % 2 > {divisor})::INT)::BIGINT"


def throughput_query(group_by: str) -> str:
    """Build a query for per-group totals and rates over the multi-feed message log."""
    return f"""
SELECT {group_by}, messages, total_rows, {_divide_half_even("total_bytes * 100", "1024")} / 100 AS total_kb, micros / 1e6 AS seconds,
    {_divide_half_even("total_rows * 1000000", "micros")} AS rows_per_second,
    {_divide_half_even("total_rows * 3600 * 1000000", "micros")} AS rows_per_hour,
    {_divide_half_even("total_bytes * 100 * 1000000", "micros * 1024")} / 100 AS kb_per_second,
    {_divide_half_even("total_bytes * 100 * 3600 * 1000000", "micros * 1024")} / 100 AS kb_per_hour
FROM (SELECT {group_by}, {TOTALS}, epoch_us(max(received_at)) - epoch_us(min(received_at)) AS micros
    FROM feed_messages GROUP BY {group_by})"""


RUN_THROUGHPUT = throughput_query("feed_id, run_id")

MESSAGE_SIZES = f"""
SELECT msg_seq, feed_id, count(*) AS deliveries, len({RECORDS_EXPR}) AS record_count,
    coalesce(strlen(body), 0) AS body_bytes, coalesce(strlen(attributes), 0) AS attribute_bytes
FROM feed_messages GROUP BY msg_seq, feed_id, body, attributes"""

TAPPED_TOTALS = f"""
SELECT *, messages AS forwarded_messages, total_bytes AS forwarded_bytes FROM (SELECT {TOTALS} FROM order_messages)"""
