"""Decode a single feed's messages into validated records and typed changes.

Only the optional message deduplication needs a shuffle, so the same functions work for batch and
streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.functions import csv, forms, sql
from rowferry.functions.forms import ValueFormat
from rowferry.operators import envelope
from rowferry.operators.changes import DELETED_COL, POSITION_COLS
from rowferry.operators.envelope import BROKEN, IS_DATA, with_pushdown_barrier
from rowferry.operators.layout import Field, Layout

IS_VALID = "record IS NOT NULL AND reason IS NULL"
IS_REJECTED = "reason IS NOT NULL"
REJECT_STRUCT_COLUMN = "_reject"


def explode_records(messages: DataFrame) -> DataFrame:
    """Explode each body into its raw records, indexed by `row_pos`."""
    return messages.selectExpr(
        "*", f"posexplode({csv.records('body')}) AS (row_pos, record)"
    ).drop("body")


def explode_values(
    messages: DataFrame, accept_condition: str, values_expr: str
) -> DataFrame:
    """Explode identified messages into one row per record, with `values` where the layout meets `accept_condition`.

    A message without records keeps one row with a null `record`. For markers and broken messages,
    `message` holds the original attributes and body.
    """
    with_raw_message = messages.selectExpr(
        "*", f"IF(NOT {IS_DATA}, struct(attributes, body), NULL) AS message"
    )
    records = with_raw_message.selectExpr(
        "*",
        f"posexplode_outer(IF({IS_DATA}, {csv.records('body')}, NULL)) AS (row_pos, record)",
    )
    return with_pushdown_barrier(
        records.drop("attributes", "body"),
        "values",
        F.expr(f"IF({accept_condition}, {values_expr}, NULL)"),
    )


def with_reject_reason(
    records: DataFrame, field_count_expr: str, invalid_fields_expr: str
) -> DataFrame:
    """Add each row's first reject `reason`, if any, and its `bad_fields`.

    `invalid_fields_expr` is an array with the name of each field that fails its format check, and
    null for each field that passes.
    """
    is_complete = f"array_size(values) = {field_count_expr}"
    with_bad_fields = with_pushdown_barrier(
        records,
        "bad_fields",
        F.expr(f"IF({is_complete}, array_compact({invalid_fields_expr}), array())"),
    )
    return with_bad_fields.selectExpr(
        "*",
        f"""CASE
            WHEN message_class = '{BROKEN}' THEN 'broken'
            WHEN record IS NULL THEN NULL
            WHEN values IS NULL THEN 'layout'
            WHEN NOT {is_complete} THEN 'field_count'
            WHEN size(bad_fields) > 0 THEN 'value' END AS reason""",
    )


def decode(messages: DataFrame, layout: Layout, distinct: bool = True) -> DataFrame:
    """Identify messages and apply `explode_values` for a feed that accepts a single layout."""
    return decode_identified(
        envelope.prepare_for_decoding(messages, layout.identify, distinct), layout
    )


def decode_identified(messages: DataFrame, layout: Layout) -> DataFrame:
    """Decode messages already processed by `envelope.identify`."""
    return explode_values(messages, f"layout_id = {layout.layout_id}L", layout.values())


def validate_records(records: DataFrame, layout: Layout) -> DataFrame:
    """Apply `with_reject_reason` using format checks compiled for each field of a known layout."""
    field_checks = ", ".join(
        f"IF({forms.matches_format(field.form, f'get(values, {index})', field.limits)}, NULL, {sql.text(field.name)})"
        for index, field in enumerate(layout.fields)
    )
    return with_reject_reason(
        records, str(len(layout.fields)), f"array({field_checks})"
    )


def judge(messages: DataFrame, layout: Layout, distinct: bool = True) -> DataFrame:
    """Decode and validate a feed. Each record or broken message matches either `IS_VALID` or `IS_REJECTED`."""
    return validate_records(decode(messages, layout, distinct), layout)


def with_reject_struct(validated: DataFrame, reject_cols: Sequence[str]) -> DataFrame:
    """Return valid and rejected records. Rejects get null `values` and their `reject_cols` in the `_reject` struct."""
    reject_struct = F.expr(f"IF({IS_REJECTED}, struct({', '.join(reject_cols)}), NULL)")
    valid_or_rejected = validated.filter(f"record IS NOT NULL OR {IS_REJECTED}")
    return valid_or_rejected.withColumns(
        {
            "values": F.expr(f"IF({IS_REJECTED}, NULL, values)"),
            REJECT_STRUCT_COLUMN: reject_struct,
        }
    )


def to_typed_changes(
    records: DataFrame,
    layout: Layout,
    processed_at: datetime | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Convert records with valid or null `values` to cleansed, typed changes, also selecting the `carry` expressions."""
    text_exprs = layout.texts()
    return records.selectExpr(
        *POSITION_COLS,
        *layout.typed_columns(text_exprs, processed_at),
        f"{layout.is_delete(text_exprs)} AS {DELETED_COL}",
        *carry,
    )


def select_valid_changes(
    validated: DataFrame, layout: Layout, carry: Sequence[str] = ()
) -> DataFrame:
    """Filter to valid records and convert them with `to_typed_changes`."""
    return to_typed_changes(validated.filter(IS_VALID), layout, carry=carry)


def to_text_columns(records: DataFrame, layout: Layout) -> DataFrame:
    """Return the records that have one value per field, with each raw value in its own column."""
    column_exprs = (
        f"get(values, {index}) AS {sql.identifier(name)}"
        for index, name in enumerate(layout.names)
    )
    return _filter_complete_records(records, layout).selectExpr(
        *POSITION_COLS, *column_exprs
    )


def to_numeric_columns(records: DataFrame, layout: Layout) -> DataFrame:
    """Like `to_text_columns`, but cast integer and float fields to numbers and empty values to null.

    A value that does not match its numeric format also becomes null, and its field is listed in
    `failed_fields`.
    """
    column_exprs, field_checks = [], []
    for index, (name, field) in enumerate(zip(layout.names, layout.fields)):
        value_expr = f"get(values, {index})"
        value_format, data_type = _get_numeric_form(field)
        is_valid = forms.matches_format(value_format, value_expr)
        column_exprs.append(
            f"IF({value_expr} != '' AND {is_valid}, try_cast({value_expr} AS {data_type}), NULL) AS `{name}`"
        )
        field_checks.append(f"IF({is_valid}, NULL, {sql.text(field.name)})")
    failed_fields_expr = (
        f"array_compact(array({', '.join(field_checks)})) AS failed_fields"
    )
    return _filter_complete_records(records, layout).selectExpr(
        *POSITION_COLS, *column_exprs, failed_fields_expr
    )


def lowercase_column_names(df: DataFrame) -> DataFrame:
    """Convert all column names to lowercase."""
    return df.toDF(*(name.lower() for name in df.columns))


def _filter_complete_records(records: DataFrame, layout: Layout) -> DataFrame:
    return records.filter(f"array_size(values) = {len(layout.fields)}")


def _get_numeric_form(field: Field) -> tuple[ValueFormat, str]:
    if field.kind in ("I", "s", "N") or (field.kind, field.form) == (
        "P",
        ValueFormat.PACKED_TIMESTAMP,
    ):
        return ValueFormat.INTEGER, "bigint"
    return (
        (ValueFormat.FLOAT, "double")
        if field.kind == "F"
        else (ValueFormat.ANY, "string")
    )
