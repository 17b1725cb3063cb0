"""Feed cleansing options, defined in code or read from a settings table."""

from __future__ import annotations

from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import DataFrame

from rowferry.functions import sql
from rowferry.functions.forms import NULL_TOKENS

# Flag column for settings read from cleansed messages. Their options are already applied and only determine types.
ALREADY_CLEANSED = "already_cleansed"


class Mode(StrEnum):
    """The level of conversion applied to source values.

    Every mode removes placeholders. `OPTIMIZE` also parses packed timestamps, and
    `OPTIMIZE_WITH_NULLS` additionally converts null tokens to null and digit strings to numbers.
    """

    PASSTHROUGH = "Passthrough"
    OPTIMIZE = "Optimize"
    OPTIMIZE_WITH_NULLS = "Optimize with NULLS"


@dataclass(frozen=True)
class Options:
    """Options for a single feed. They determine column types, so they are fixed once the target is created.

    Attributes:
        mode: The level of conversion applied to source values.
        alpha_conversion: Strip leading zeros from transport-unit numbers and `alpha_fields`.
        alpha_fields: Source field names of additional zero-padded identifiers.
        insert_timestamp: Append the processing time as the last column, `INSERT_TS`.
        cleanse: Whether to run the cleansing stage. If false, values are only cast to their types.
        keep_fractions: Keep the microseconds of ISO timestamps instead of truncating to seconds.
        null_tokens: Strings that `OPTIMIZE_WITH_NULLS` treats as null. The default includes `NA`, which may
            be a valid code in the source data.
    """

    mode: Mode = Mode.PASSTHROUGH
    alpha_conversion: bool = True
    alpha_fields: tuple[str, ...] = ()
    insert_timestamp: bool = False
    cleanse: bool = True
    keep_fractions: bool = False
    null_tokens: tuple[str, ...] = NULL_TOKENS

    def attach(self, df: DataFrame) -> DataFrame:
        """Add these options to every row, using the same option columns as `parse_feed_options`."""
        alpha_fields_sql = ", ".join(sql.text(name) for name in self.alpha_fields)
        return df.selectExpr(
            "*",
            f"{sql.text(Mode(self.mode))} AS mode",
            f"{self.alpha_conversion} AS alpha_conversion",
            f"CAST(array({alpha_fields_sql}) AS array<string>) AS alpha_fields",
            f"{self.insert_timestamp} AS insert_timestamp",
            f"{self.cleanse} AS cleanse",
            f"{self.keep_fractions} AS keep_fractions",
            f"false AS {ALREADY_CLEANSED}",
        )


def parse_feed_options(settings_df: DataFrame) -> DataFrame:
    """Parse a manually maintained settings table into one row per feed with its target and options.

    Unknown modes default to `Passthrough`. Listed field names are neither trimmed nor case-folded;
    the `check_alpha_settings` job reports those that fail to match as a result.
    """
    return settings_df.selectExpr(
        "feed_id",
        "target_dataset",
        "target_table",
        f"IF({sql.is_in('optimize_mode', Mode)}, optimize_mode, '{Mode.PASSTHROUGH}') AS mode",
        "alpha_conversion",
        "array_remove(split(coalesce(alpha_conversion_fields, ''), ','), '') AS alpha_fields",
        "insert_timestamp",
        "true AS cleanse",
        "false AS keep_fractions",
        (
            ALREADY_CLEANSED
            if ALREADY_CLEANSED in settings_df.columns
            else f"false AS {ALREADY_CLEANSED}"
        ),
    )
