"""The planned layout of a single feed, used to build its typed columns."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from rowferry.functions import cleansing, csv, forms, sql
from rowferry.functions.cleansing import CleansingRule
from rowferry.functions.forms import NULL_TOKENS, ValueFormat, FieldLimits
from rowferry.operators import catalog, envelope
from rowferry.operators.catalog import INSERT_TS, OPERATION
from rowferry.options import Options

# Metadata columns processed or stored alongside a feed's own. Fields must not use these names.
_RESERVED_NAME_PATTERN = re.compile(
    r"msg_seq|row_pos|_(deleted|change_type|write|is_change|reject(ed)?|portion|run_id|batch_index|row|order|key_\w+)",
    re.IGNORECASE,
)
# Number of leading messages to search for a feed's layout before falling back to the whole log.
FIRST_MESSAGES = 1000

# The columns of `catalog.with_plan` that `Layout.from_row` reads.
LAYOUT_COLUMNS = (
    "layout_id",
    "plan",
    "merges",
    "reads_null_tokens",
    "insert_timestamp",
    "spellings",
)


class LayoutError(ValueError):
    """Raised when a feed has no layout from which to derive a table schema."""


@dataclass(frozen=True)
class Field:
    """One element of the `plan` that `catalog.with_plan` computes."""

    name: str
    target: str
    is_key: bool
    kind: str
    form: ValueFormat
    max_chars: int
    precision: int
    scale: int
    rule: CleansingRule
    out_kind: str
    data_type: str
    wire_type: str

    @property
    def limits(self) -> FieldLimits:
        """The length, precision and scale limits for the field's values."""
        return FieldLimits(self.max_chars, self.precision, self.scale)

    def text(self, value_expr: str) -> str:
        """Return SQL that converts a valid raw value to its output string."""
        return cleansing.written(
            cleansing.cleanse_value(self.rule, value_expr),
            value_expr,
            sql.text(self.kind or ""),
        )


@dataclass(frozen=True)
class Layout:
    """The fields of a feed with its options applied."""

    layout_id: int
    fields: tuple[Field, ...]
    merges: bool
    null_tokens: tuple[str, ...]
    insert_timestamp: bool
    spellings: tuple[int, ...] = ()

    @classmethod
    def from_row(cls, row: Row, null_tokens: Sequence[str] = NULL_TOKENS) -> Layout:
        """Build a layout from one row of `catalog.with_plan`."""
        fields = tuple(Field(**field.asDict()) for field in row.plan)
        tokens = tuple(null_tokens) if row.reads_null_tokens else ()
        return cls(
            row.layout_id,
            fields,
            row.merges,
            tokens,
            row.insert_timestamp,
            tuple(row.spellings),
        )

    @classmethod
    def from_dict(cls, data: dict) -> Layout:
        """Deserialise a layout from the output of `dataclasses.asdict`."""
        return cls(
            **data | {"fields": tuple(Field(**field) for field in data["fields"])}
        )

    @cached_property
    def names(self) -> list[str]:
        """The fields' target names, sanitised for use as Spark column names.

        Spark is case-insensitive, so collisions are checked ignoring case. A name that collides or
        contains punctuation is prefixed with its ordinal position.
        """
        names: list[str] = []
        used_names = {INSERT_TS.lower()} if self.insert_timestamp else set()
        for ordinal, field in enumerate(self.fields, start=1):
            name = field.target
            while (
                name.lower() in used_names
                or _RESERVED_NAME_PATTERN.fullmatch(name)
                or not re.fullmatch(r"\w+", name)
            ):
                name = f"C{ordinal}_" + re.sub(r"\W", "_", name)
            used_names.add(name.lower())
            names.append(name)
        return names

    @property
    def columns(self) -> list[tuple[str, str]]:
        """The name and data type of each target column."""
        field_columns = [
            (name, field.data_type) for name, field in zip(self.names, self.fields)
        ]
        return (
            [*field_columns, (INSERT_TS, "timestamp")]
            if self.insert_timestamp
            else field_columns
        )

    @property
    def primary_key(self) -> list[str]:
        """The primary key column names."""
        return [name for name, field in zip(self.names, self.fields) if field.is_key]

    @property
    def key_texts(self) -> dict[int, str]:
        """A mapping from each key field's index to the column that holds its string value.

        Keys are compared as strings, so a non-string key field has an additional hidden column.
        """
        return {
            index: name if field.data_type == "string" else f"_key_{index}"
            for index, (name, field) in enumerate(zip(self.names, self.fields))
            if field.is_key
        }

    @property
    def merge_key(self) -> list[str]:
        """The columns used to match changes in a merge."""
        return list(self.key_texts.values())

    def identify(self, messages: DataFrame) -> DataFrame:
        """Apply `envelope.identify` to a single-feed log, treating any layout with the same field names as this one."""
        field_names = [field.name for field in self.fields]
        return envelope.identify(
            messages,
            dict.fromkeys(self.spellings, self.layout_id),
            (field_names, self.layout_id),
        )

    def place(self, name: str) -> int:
        """Return the zero-based index of the field with the given source name."""
        return [field.name for field in self.fields].index(name)

    def values(self) -> str:
        """Return SQL that splits a raw `record` into values and blanks any null tokens."""
        return forms.blank_null_tokens(csv.values("record"), self.null_tokens)

    def texts(self) -> list[str]:
        """Return SQL for each field's output string, computed from a valid record's `values`."""
        return [
            field.text(f"get(values, {index})")
            for index, field in enumerate(self.fields)
        ]

    def is_delete(
        self, text_exprs: Sequence[str], without_operation: str = "false"
    ) -> str:
        """Return a SQL predicate that checks whether a record's operation is a delete."""
        has_operation = any(field.name == OPERATION for field in self.fields)
        return (
            cleansing.is_delete(text_exprs[self.place(OPERATION)])
            if has_operation
            else without_operation
        )

    def typed_columns(
        self, text_exprs: Sequence[str], processed_at: datetime | None = None
    ) -> list[str]:
        """Return select expressions for `columns` and the hidden string key columns."""
        column_exprs = [
            f"{cleansing.cast_to_type(text_expr, field.data_type)} AS {sql.identifier(name)}"
            for text_expr, field, name in zip(text_exprs, self.fields, self.names)
        ]
        if self.insert_timestamp:
            column_exprs.append(
                f"{processing_time_literal(processed_at)} AS {INSERT_TS}"
            )
        hidden_key_cols = {
            index: name
            for index, name in self.key_texts.items()
            if name not in self.names
        }
        return column_exprs + [
            f"{text_exprs[index]} AS {name}" for index, name in hidden_key_cols.items()
        ]


def processing_time_literal(processed_at: datetime | None) -> str:
    """Return `processed_at`, or the current time, as a SQL literal that is stable across task retries."""
    return (
        f"TIMESTAMP '{(processed_at or datetime.now(UTC)).astimezone(UTC).isoformat()}'"
    )


def infer_base_layout(messages: DataFrame, options: Options) -> Layout:
    """Infer a single feed's layout from its first data message."""

    def find_first_layout(df: DataFrame) -> Row | None:
        layouts = catalog.with_columns(
            catalog.get_distinct_layouts(df.withColumn("feed_id", F.lit(0)))
        )
        planned = catalog.with_plan(options.attach(layouts)).select(
            "first_seq", "usable", *LAYOUT_COLUMNS
        )
        return planned.orderBy("first_seq").first()

    cutoff_seq = (
        messages.select("msg_seq")
        .orderBy("msg_seq")
        .limit(FIRST_MESSAGES)
        .agg(F.max("msg_seq"))
        .first()[0]
    )
    layout_row = find_first_layout(
        messages.filter(F.col("msg_seq") <= cutoff_seq)
    ) or find_first_layout(messages)
    if layout_row is None:
        raise LayoutError("The feed has no data message to take a layout from")
    if not layout_row.usable:
        raise LayoutError(
            f"The layout of message {layout_row.first_seq} is not usable; see validate_layouts"
        )
    return Layout.from_row(layout_row, options.null_tokens)
