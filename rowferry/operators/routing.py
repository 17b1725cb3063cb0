"""Decode a log that mixes many feeds and layouts in a single pass.

Every message is joined to the plan of its layout, and one fixed set of expressions reads that plan
as data. Neither the query nor the number of scans grows with the number of feeds.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.functions import cleansing, csv, forms
from rowferry.operators import catalog, envelope, records
from rowferry.operators.catalog import OPERATION
from rowferry.operators.changes import DELETED_COL, POSITION_COLS, get_latest_records
from rowferry.operators.layout import Layout
from rowferry.operators.records import IS_REJECTED, IS_VALID
from rowferry.operators.skew import skew_aware_join
from rowferry.options import Options, parse_feed_options
from rowferry.workspace import stage

# Optimisation limits that do not affect results: additional spellings are parsed instead of looked
# up, and longer feed lists fall back to a join.
MAX_KNOWN_SPELLINGS = 2048
MAX_LISTED_FEEDS = 10_000

IS_USABLE_BASE_LAYOUT = "usable AND layout_no = 1"
IS_COMPLETE = "array_size(values) = array_size(plan)"

# The plan is copied to every record, so prune it to the attributes needed to decode a value.
_SLIM_PLAN = """transform(plan, f -> struct(
    f.name, f.is_key, f.kind, f.form, f.max_chars, f.precision, f.scale, f.rule)) AS plan"""
_VALUES_EXPR = f"IF(reads_null_tokens, {forms.blank_null_tokens(csv.values('record'))}, {csv.values('record')})"
_CLEANSED_VALUE_EXPR = cleansing.cleanse_field("value", "field")

# Expressions over a validated record: its cleansed values, and the output strings the writer sends.
CLEANSED_TEXTS = f"zip_with(values, plan, (value, field) -> {_CLEANSED_VALUE_EXPR})"
WRITTEN_TEXTS = f"zip_with(values, plan, (value, field) -> {cleansing.written(_CLEANSED_VALUE_EXPR, 'value', 'field.kind')})"


def key_values(values_expr: str) -> str:
    """Return SQL that filters a record's value array to its key fields."""
    return f"filter({values_expr}, (text, place) -> plan[place].is_key)"


def is_delete(values_expr: str) -> str:
    """Return a SQL predicate that checks whether the operation in a record's value array is a delete."""
    return cleansing.is_delete(
        f"get({values_expr}, int(array_position(plan.name, '{OPERATION}')) - 1)"
    )


def field_text_exprs(layout: Layout) -> list[str]:
    """Return SQL for each field's output string in the result of `LayoutRouter.net_changes`."""
    return [f"get(texts, {index})" for index in range(len(layout.fields))]


def feed_id_predicate(feed_ids: Iterable[int]) -> str:
    """Return a SQL predicate that matches rows from the given feeds."""
    return f"feed_id IN ({', '.join(f'{feed_id}L' for feed_id in feed_ids) or 'NULL'})"


def filter_by_feeds(messages: DataFrame, feeds: DataFrame) -> DataFrame:
    """Filter messages to the given feeds. A short list becomes a predicate pushed down to the scan."""
    feed_ids_df = feeds.select("feed_id")
    feed_ids = [row.feed_id for row in feed_ids_df.take(MAX_LISTED_FEEDS + 1)]
    if len(feed_ids) > MAX_LISTED_FEEDS:
        return skew_aware_join(
            messages,
            stage(feed_ids_df.distinct()),
            ["feed_id"],
            ["msg_seq"],
            "left_semi",
        )
    return messages.filter(feed_id_predicate(feed_ids))


class LayoutRouter:
    """Joins the messages of a multi-feed log to their layout plans.

    Args:
        layouts: One row per feed and layout, from `catalog.with_plan`.
        accept_condition: The SQL condition a layout must meet for its records to be decoded.

    Attributes:
        layouts: The input rows, materialised once, with the condition's result as `accepted`.
    """

    def __init__(
        self, layouts: DataFrame, accept_condition: str = IS_USABLE_BASE_LAYOUT
    ):
        self._staged = stage(layouts.withColumn("accepted", F.expr(accept_condition)))
        self.layouts = self._staged.rows
        spelling_hashes = self.layouts.select(F.explode("spellings"), "layout_id")
        self._known = dict(spelling_hashes.take(MAX_KNOWN_SPELLINGS))

    @classmethod
    def as_sent(cls, messages: DataFrame) -> LayoutRouter:
        """Create a router that decodes every feed with its base layout and default options."""
        return cls(
            catalog.with_plan(Options().attach(catalog.extract_layouts(messages)))
        )

    @classmethod
    def by_settings(
        cls,
        messages: DataFrame,
        settings: DataFrame,
        accept_condition: str = IS_USABLE_BASE_LAYOUT,
    ) -> LayoutRouter:
        """Create a router for the feeds in `settings`, each with its own options."""
        configured_layouts = catalog.extract_layouts(messages).join(
            parse_feed_options(settings), "feed_id"
        )
        return cls(catalog.with_plan(configured_layouts), accept_condition)

    def identify(self, messages: DataFrame) -> DataFrame:
        """Add each message's class and layout ID."""
        return envelope.identify(messages, self._known)

    def attach(self, df: DataFrame, layout_exprs: Sequence[str]) -> DataFrame:
        """Join rows to their layouts on `feed_id` and `layout_id`, adding the `layout_exprs` columns."""
        join_keys = ["feed_id", "layout_id"]
        return skew_aware_join(
            df, self._staged.select(*join_keys, *layout_exprs), join_keys, ["msg_seq"]
        )

    def decode(
        self, messages: DataFrame, carry: Sequence[str] = (), distinct: bool = True
    ) -> DataFrame:
        """Return one row per record, with its `values` and its layout's `plan` and `carry` columns."""
        identified = envelope.prepare_for_decoding(messages, self.identify, distinct)
        planned = self.attach(
            identified, ["accepted", "reads_null_tokens", _SLIM_PLAN, *carry]
        )
        return records.explode_values(planned, "accepted", _VALUES_EXPR)

    def judge(
        self, messages: DataFrame, carry: Sequence[str] = (), distinct: bool = True
    ) -> DataFrame:
        """Decode and validate messages, adding a reject reason to each invalid record."""
        is_valid = forms.matches_field_format("value", "field")
        invalid_fields_expr = f"zip_with(values, plan, (value, field) -> IF({is_valid}, NULL, field.name))"
        return records.with_reject_reason(
            self.decode(messages, carry, distinct),
            "array_size(plan)",
            invalid_fields_expr,
        )

    def net_changes(self, messages: DataFrame) -> DataFrame:
        """Compact a log to the latest change per key for merged feeds, and deduplicate all other records.

        A row has either its output `texts` or a reject `reason`. Appended and rejected records are keyed
        by their position, so a single shuffle both merges changes and removes duplicates.
        """
        validated = self.judge(messages, ["merges"], distinct=False).filter(
            f"{IS_VALID} OR {IS_REJECTED}"
        )
        with_texts = validated.selectExpr(
            "*", f"IF({IS_VALID}, {WRITTEN_TEXTS}, NULL) AS texts"
        )
        is_mergeable = f"coalesce(merges, false) AND {IS_VALID}"
        projected = with_texts.selectExpr(
            "feed_id",
            f"IF({is_mergeable}, {key_values('texts')}, NULL) AS key",
            f"IF({is_mergeable}, NULL, struct(msg_seq, row_pos)) AS position",
            *POSITION_COLS,
            "layout_id",
            "texts",
            f"{is_mergeable} AND {is_delete('texts')} AS {DELETED_COL}",
            "reason",
            "bad_fields",
            f"IF({IS_REJECTED}, record, NULL) AS record",
            "message",
        )
        return get_latest_records(projected, ["feed_id", "key", "position"]).drop(
            "key", "position"
        )
