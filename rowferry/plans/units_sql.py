"""DuckDB reference queries for the transport-unit jobs."""

from rowferry.plans.messages_sql import build_feed_ctes, replica_query
from rowferry.plans.orders_sql import LATEST_ORDER_CHANGES

_KEY = "mandt, tu_num, item"
_COLUMN_NAMES = """mandt tu_num item order_id created started ended due_on paid_on due_at unit _ns_amount pieces level ratio
    guid note table_name iuuc_operation""".split()
_INTEGER_COLUMNS = ("item", "started", "ended", "pieces", "level")
_CAST_TEMPLATES = {
    "created": "make_timestamp({}::BIGINT)",
    "started": "make_timestamp({}::BIGINT)",
    "ended": "make_timestamp({}::BIGINT)",
    "due_on": "{}::DATE",
    "paid_on": "{}::DATE",
    "_ns_amount": "{}::DECIMAL(15, 2)",
    "pieces": "{}::BIGINT",
    "level": "{}::BIGINT",
    "ratio": "{}::DOUBLE",
}


def _build_select_list(array_col: str, cast_templates: dict[str, str]) -> str:
    return ", ".join(
        f'{cast_templates.get(name, "{}").format(f"{array_col}[{index}]")} AS "{name}"'
        for index, name in enumerate(_COLUMN_NAMES, start=1)
    )


def _unit_replica_query(ctes: str, cast_templates: dict[str, str]) -> str:
    return replica_query(
        f"{ctes} SELECT {_build_select_list('t', cast_templates)}, msg_seq, row_pos FROM sound",
        _KEY,
    )


UNIT_CTES = build_feed_ctes("unit_messages", listed="ORDER_ID")

CURRENT_UNITS = _unit_replica_query(UNIT_CTES, _CAST_TEMPLATES)

UNITS_WITH_PACKED_TIMES = _unit_replica_query(
    build_feed_ctes("unit_messages", "Passthrough"),
    _CAST_TEMPLATES | dict.fromkeys(("started", "ended"), "{}::DECIMAL(15, 0)"),
)

UNITS_WITHOUT_NULL_TOKENS = _unit_replica_query(
    build_feed_ctes("unit_messages", "Optimize with NULLS", "ORDER_ID"), _CAST_TEMPLATES
)

RAW_RECORDS = f"{UNIT_CTES} SELECT msg_seq, row_pos, record, len(value_list)::INT AS value_count FROM records"

TEXT_COLUMNS = f"{UNIT_CTES} SELECT msg_seq, row_pos, {_build_select_list('raw', {})} FROM judged WHERE layout_no = 1"

NUMERIC_COLUMNS = rf"""{UNIT_CTES}, numbers AS (
    SELECT *, raw = '' OR null_token AS missing, NOT missing AND CASE
        WHEN lower(field_name) IN {_INTEGER_COLUMNS} THEN NOT regexp_full_match(raw, '-?\d{{1,18}}')
        ELSE field_name = 'RATIO' AND NOT fits END AS failed
    FROM cells WHERE layout_no = 1
), gathered AS (
    SELECT msg_seq, row_pos, list(if(missing OR failed, NULL, raw) ORDER BY column_no) AS t,
        coalesce(list(field_name ORDER BY column_no) FILTER (failed), []) AS failed_fields
    FROM numbers GROUP BY ALL
)
SELECT msg_seq, row_pos, {_build_select_list("t", dict.fromkeys(_INTEGER_COLUMNS, "{}::BIGINT") | {"ratio": "{}::DOUBLE"})},
    failed_fields
FROM gathered"""

REJECTED_RECORDS = f"""{UNIT_CTES}
SELECT msg_seq, row_pos,
    CASE WHEN l.layout_no > 1 THEN 'layout' WHEN bad_fields IS NULL THEN 'field_count' ELSE 'value' END AS reason,
    if(l.layout_no > 1 OR bad_fields IS NULL, [], bad_fields) AS bad_fields, record
FROM records JOIN layouts l USING (feed_id, first_seq) LEFT JOIN judged j USING (msg_seq, row_pos)
WHERE l.layout_no > 1 OR j.bad_fields IS DISTINCT FROM []
UNION ALL
SELECT msg_seq, NULL, 'broken', [], NULL FROM messages WHERE message_class = 'broken'"""

ORPHAN_UNITS = f"""
SELECT u.mandt, tu_num, item, u.order_id, u._ns_amount, if(o.msg_seq IS NULL, 'never_seen', 'deleted') AS cause,
    o.msg_seq AS deleted_seq
FROM ({CURRENT_UNITS}) u
LEFT JOIN ({LATEST_ORDER_CHANGES}) o ON u.mandt IS NOT DISTINCT FROM o.mandt AND u.order_id = o.order_id
WHERE u.order_id IS NOT NULL AND (o.msg_seq IS NULL OR o.iuuc_operation = 'D')"""
