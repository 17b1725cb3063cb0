"""A feed's target table and the quarantine table for its rejected records."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rowferry.files import Folder
from rowferry.operators import records
from rowferry.operators.changes import POSITION_COLS, get_latest_records
from rowferry.operators.layout import Layout, infer_base_layout
from rowferry.operators.records import REJECT_STRUCT_COLUMN
from rowferry.options import Options
from rowferry.sinks.definition import TableDefinition
from rowferry.sinks.quarantine import POSITION_COLUMNS, deliver, get_quarantine_table
from rowferry.sinks.table import IncompatibleTableError, Table
from rowferry.sources.datasets import Source

# False only for rows from a reload, so change records always take precedence over them.
IS_CHANGE_COLUMN = "_is_change"

_LAYOUT_FILE = "_layout.json"


def build_table_definition(layout: Layout) -> TableDefinition:
    """Build the target table definition for a layout."""
    named_fields = list(zip(layout.names, layout.fields))
    return TableDefinition(
        columns=[*layout.columns, *POSITION_COLUMNS],
        primary_key=layout.primary_key,
        merge_key=layout.merge_key if layout.merges else (),
        order=[IS_CHANGE_COLUMN, *POSITION_COLS],
        hidden=[
            *(
                (name, "string")
                for name in layout.merge_key
                if name not in layout.names
            ),
            (IS_CHANGE_COLUMN, "boolean"),
        ],
        text_lengths={
            name: field.max_chars for name, field in named_fields if field.max_chars
        },
        properties={
            "layout_id": layout.layout_id,
            "rules": {name: field.rule for name, field in named_fields},
            "null_tokens": layout.null_tokens,
            "renamed": {
                name: field.target
                for name, field in named_fields
                if name != field.target
            },
        },
    )


def load_or_infer_layout(
    spark: SparkSession, source: Source, target_path: str, options: Options
) -> Layout:
    """Load the layout saved with the target, or infer it from the source's first data message.

    Raises:
        LayoutError: There is no saved layout and no data message, or the inferred layout is unusable.
        IncompatibleTableError: The layout was saved with different options.
    """
    folder = Folder(spark, target_path)
    if not folder.has(_LAYOUT_FILE):
        return infer_base_layout(source.read(spark), options)
    metadata = json.loads(folder.read_text(_LAYOUT_FILE))
    if metadata["options"] != json.dumps(asdict(options)):
        raise IncompatibleTableError(
            f"{target_path} was made with the options {metadata['options']}"
        )
    return Layout.from_dict(metadata["layout"])


def save_layout(table: Table, layout: Layout, options: Options) -> None:
    """Save the layout with its table so that later runs do not have to infer it from messages."""
    if not table.folder.has(_LAYOUT_FILE):
        metadata = {"options": json.dumps(asdict(options)), "layout": asdict(layout)}
        table.folder.create_text(_LAYOUT_FILE, json.dumps(metadata))


@dataclass(frozen=True)
class Replica:
    """The sink for one feed: its layout, typed target table and quarantine table."""

    layout: Layout
    table: Table
    quarantine: Table

    @classmethod
    def prepare(
        cls,
        spark: SparkSession,
        source: Source,
        target_path: str,
        options: Options,
        extra_columns: Sequence[tuple[str, str]] = (),
    ) -> Replica:
        """Get or create the replica, deriving its schema from `load_or_infer_layout` and any `extra_columns`."""
        layout = load_or_infer_layout(spark, source, target_path, options)
        table = Table.create(
            spark,
            target_path,
            build_table_definition(layout).with_columns(*extra_columns),
        )
        save_layout(table, layout, options)
        return cls(layout, table, get_quarantine_table(spark, target_path))

    def apply(
        self,
        messages_df: DataFrame,
        processed_at: datetime | None = None,
        strict: bool = False,
    ) -> None:
        """Decode messages once, write the valid records and quarantine the rest.

        This operation is idempotent. If `strict` is set, any reject aborts the whole write.
        """
        outcomes_df = self.net_outcomes(
            records.judge(messages_df, self.layout, distinct=False), processed_at
        )
        if not self.layout.merges:
            outcomes_df = self.table.unseen(outcomes_df, messages_df)
        is_first_load = self.layout.merges and self.table.is_new()
        deliver(
            outcomes_df,
            self.table,
            self.quarantine,
            strict=strict,
            as_snapshot=is_first_load,
        )

    def outcomes(
        self,
        validated_df: DataFrame,
        processed_at: datetime | None = None,
        carry: Sequence[str] = (),
    ) -> DataFrame:
        """Convert each validated record to either a typed target row or a reject for quarantine."""
        reject_columns = [name for name, _ in self.quarantine.definition.columns]
        flagged_df = records.with_reject_struct(validated_df, reject_columns)
        return records.to_typed_changes(
            flagged_df,
            self.layout,
            processed_at,
            [f"true AS {IS_CHANGE_COLUMN}", REJECT_STRUCT_COLUMN, *carry],
        )

    def net_outcomes(
        self, validated_df: DataFrame, processed_at: datetime | None = None
    ) -> DataFrame:
        """Deduplicate `outcomes` in a single shuffle.

        Keeps the latest change per merge key. Rejects and append-only rows are deduplicated by position.
        """
        is_merge_mode = self.layout.merges
        position_key_expr = f"IF({is_merge_mode} AND {REJECT_STRUCT_COLUMN} IS NULL, NULL, struct(msg_seq, row_pos)) AS _key_position"
        outcomes_df = self.outcomes(validated_df, processed_at).selectExpr(
            "*", position_key_expr
        )
        return get_latest_records(
            outcomes_df, [*self.table.definition.merge_key, "_key_position"]
        )

    def tidy(self) -> None:
        """Compact the target and quarantine tables if compaction is due."""
        self.table.tidy()
        self.quarantine.tidy()
