"""DuckDB SQL for the final contents of the streaming materialized views."""

from rowferry.plans.orders_sql import CURRENT_ORDERS
from rowferry.plans.stock_sql import CURRENT_STOCK
from rowferry.plans.units_sql import CURRENT_UNITS

STOCK_TOTALS = f"""
SELECT warehouse, uom, count(*) AS live_rows, sum(coalesce(quantity, 0))::DECIMAL(38, 14) AS total_quantity,
    sum(coalesce(stock_value, 0))::DECIMAL(25, 2) AS total_value
FROM ({CURRENT_STOCK}) GROUP BY ALL"""

ORDERS_WITH_UNITS = f"""
SELECT o.mandt, o.order_id, status, o._ns_amount AS order_amount, count(u.msg_seq) AS item_count,
    count(DISTINCT tu_num) AS unit_count, coalesce(sum(u._ns_amount), 0)::DECIMAL(25, 2) AS item_amount
FROM ({CURRENT_ORDERS}) o
LEFT JOIN ({CURRENT_UNITS}) u ON u.mandt IS NOT DISTINCT FROM o.mandt AND u.order_id = o.order_id
GROUP BY ALL"""
