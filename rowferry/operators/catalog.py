"""Extract the layouts from a message log and plan how each field is transformed.

There are three steps, each producing one row per feed and layout:

1. `get_distinct_layouts` returns the `fields` and `dictionary` as sent by the source.
2. `with_columns` matches fields to dictionary entries to build `columns`.
3. `with_plan` applies the feed's options and assigns each column its value format, cleansing rule and types.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowferry.functions import sql
from rowferry.functions.cleansing import CleansingRule
from rowferry.functions.forms import ValueFormat
from rowferry.operators import envelope
from rowferry.options import ALREADY_CLEANSED, Mode, parse_feed_options

# Fields added by the extractor and the cleansing stage, and the metadata used in place of a dictionary entry.
OPERATION = "IUUC_OPERATION"
INSERT_TS = "INSERT_TS"
TECHNICAL_FIELDS = ("TABLE_NAME", OPERATION, INSERT_TS)
TECHNICAL_TYPE = "CHAR"
TECHNICAL_DOMAIN = "SAP_DI"

# The dictionary domains and types that select a cleansing rule.
ISO_TIMESTAMP_DOMAIN = "TZNTSTMPS"
UNIT_DOMAIN = "MEINS"
PACKED_TIMESTAMP_DOMAINS = ("/SCMB/TMDL_TZNTSTMPS", "/SCWM/DO_TIMESTAMP_WH")
DATE_DOMAIN = "DATUM"
TIME_TYPE = "TIMS"
PADDED_NUMBER_DOMAIN = "/SCWM/DO_TU_NUM"

MAX_CLUSTER_COLUMNS = 4
MAX_LAYOUT_VARIANTS = 16

_IS_TECHNICAL_FIELD = sql.is_in("field.Name", TECHNICAL_FIELDS)
_COLUMNS_EXPR = f"""zip_with(
    fields,
    transform(fields, field -> IF(
        {_IS_TECHNICAL_FIELD}, NULL, get(filter(dictionary, entry -> entry.COLUMNNAME = field.Name), 0))),
    (field, entry) -> named_struct(
        'name', field.Name,
        'target', replace(field.Name, '/', '_'),
        'type', field.Type,
        'kind', field.Kind,
        'length', try_cast(field.Length AS int),
        'decimals', try_cast(field.Decimals AS int),
        'entry', entry,
        'technical', {_IS_TECHNICAL_FIELD},
        'unmatched', entry IS NULL AND {_IS_TECHNICAL_FIELD} IS NOT TRUE,
        'is_key', entry.KEY <=> 'X',
        'abap_type', IF({_IS_TECHNICAL_FIELD}, '{TECHNICAL_TYPE}', entry.ABAPTYPE),
        'abap_len', IF({_IS_TECHNICAL_FIELD}, try_cast(field.Length AS int), try_cast(entry.ABAPLEN AS int)),
        'output_len', IF({_IS_TECHNICAL_FIELD}, 0, try_cast(entry.OUTPUTLEN AS int)),
        'domain', IF({_IS_TECHNICAL_FIELD}, '{TECHNICAL_DOMAIN}', entry.MD_DOMNAME)))"""

_IS_PACKED_TIMESTAMP = sql.is_in("c.domain", PACKED_TIMESTAMP_DOMAINS)
_FORMAT_EXPR = f"""CASE
    WHEN c.kind = 'Z' THEN '{ValueFormat.INTEGER}'
    WHEN c.domain = '{ISO_TIMESTAMP_DOMAIN}' THEN '{ValueFormat.ISO_TIMESTAMP}'
    WHEN {_IS_PACKED_TIMESTAMP} THEN '{ValueFormat.PACKED_TIMESTAMP}'
    WHEN c.kind = 'D' THEN '{ValueFormat.DATE}'
    WHEN c.kind = 'T' THEN '{ValueFormat.TIME}'
    WHEN c.kind IN ('I', 's') THEN '{ValueFormat.INTEGER}'
    WHEN c.kind = 'P' THEN '{ValueFormat.DECIMAL}'
    WHEN c.kind = 'F' THEN '{ValueFormat.FLOAT}'
    WHEN c.kind IN ('C', 'X') THEN IF(c.domain = '{UNIT_DOMAIN}', '{ValueFormat.UNIT}', '{ValueFormat.TEXT}')
    WHEN c.kind = 'N' THEN IF(c.domain = '{UNIT_DOMAIN}', '{ValueFormat.UNIT_DIGITS}', '{ValueFormat.DIGITS}')
    ELSE '{ValueFormat.ANY}' END"""
_RULE_EXPR = f"""CASE
    WHEN NOT cleanse OR c.kind = 'Z' THEN '{CleansingRule.KEEP}'
    WHEN c.domain = '{ISO_TIMESTAMP_DOMAIN}' THEN IF(keep_fractions, '{CleansingRule.ISO_MICROS}', '{CleansingRule.ISO_TIMESTAMP}')
    WHEN c.domain = '{UNIT_DOMAIN}' THEN '{CleansingRule.UNIT}'
    WHEN {_IS_PACKED_TIMESTAMP} THEN IF(mode = '{Mode.PASSTHROUGH}', '{CleansingRule.PACKED_DIGITS}', '{CleansingRule.PACKED_TIMESTAMP}')
    WHEN c.domain = '{DATE_DOMAIN}' THEN '{CleansingRule.DATE}'
    WHEN c.abap_type = '{TIME_TYPE}' THEN '{CleansingRule.TIME}'
    WHEN c.kind = 'N' AND mode = '{Mode.OPTIMIZE_WITH_NULLS}' THEN '{CleansingRule.DIGITS_AS_NUMBER}'
    WHEN alpha_conversion AND (c.domain = '{PADDED_NUMBER_DOMAIN}' OR array_contains(alpha_fields, c.name))
        THEN '{CleansingRule.STRIP_ZEROS}'
    ELSE '{CleansingRule.KEEP}' END"""
# Cleansing converts timestamps to kind Z (epoch microseconds).
_OUTPUT_KIND_EXPR = f"IF({sql.is_in('rule', [CleansingRule.ISO_TIMESTAMP, CleansingRule.ISO_MICROS, CleansingRule.PACKED_TIMESTAMP])}, 'Z', c.kind)"
_DATA_TYPE_EXPR = f"""CASE
    WHEN {_OUTPUT_KIND_EXPR} = 'Z' THEN 'timestamp'
    WHEN c.domain = '{ISO_TIMESTAMP_DOMAIN}' THEN 'string'
    WHEN c.kind IN ('I', 's') THEN 'bigint'
    WHEN c.kind = 'F' THEN 'double'
    WHEN c.kind = 'D' THEN 'date'
    WHEN c.kind = 'P' AND c.abap_len BETWEEN 1 AND 38 AND c.decimals BETWEEN 0 AND c.abap_len
        THEN concat('decimal(', c.abap_len, ',', c.decimals, ')')
    ELSE 'string' END"""
_WIRE_TYPE_EXPR = f"""CASE
    WHEN {_OUTPUT_KIND_EXPR} IN ('I', 's', 'Z') THEN 'int64'
    WHEN c.kind = 'P' AND c.domain != '{ISO_TIMESTAMP_DOMAIN}' THEN 'float'
    ELSE 'string' END"""
_PLAN_EXPR = f"""zip_with(columns, transform(columns, c -> {_RULE_EXPR}), (c, rule) -> named_struct(
    'name', c.name,
    'target', c.target,
    'is_key', c.is_key,
    'kind', c.kind,
    'form', IF({ALREADY_CLEANSED} AND rule != '{CleansingRule.KEEP}', '{ValueFormat.ANY}', {_FORMAT_EXPR}),
    'max_chars', coalesce(IF(c.kind IN ('C', 'N', 'X') AND {_OUTPUT_KIND_EXPR} != 'Z', c.output_len, 0), 0),
    'precision', coalesce(c.abap_len, 0),
    'scale', coalesce(c.decimals, 0),
    'rule', IF({ALREADY_CLEANSED}, '{CleansingRule.KEEP}', rule),
    'out_kind', {_OUTPUT_KIND_EXPR},
    'data_type', {_DATA_TYPE_EXPR},
    'wire_type', {_WIRE_TYPE_EXPR}))"""
_INSERT_TS_PLAN_EXPR = f"""named_struct(
    'name', '{INSERT_TS}', 'target', '{INSERT_TS}', 'is_key', false, 'kind', 'Z', 'form', '{ValueFormat.INTEGER}',
    'max_chars', 0, 'precision', 0, 'scale', 0, 'rule', '{CleansingRule.KEEP}', 'out_kind', 'Z',
    'data_type', 'timestamp', 'wire_type', 'int64')"""

# The plan for all output columns of the cleansing stage.
OUTPUT_PLAN_EXPR = (
    f"IF(insert_timestamp, array_append(plan, {_INSERT_TS_PLAN_EXPR}), plan)"
)


def get_layout_variants(messages_df: DataFrame) -> DataFrame:
    """Return one row per feed and serialized layout variant, with its `first_seq` and `last_seq`.

    Messages are aggregated by variant within each task, so each variant is shuffled and parsed once.
    """
    # Wrap the long string in a struct to bypass Spark's first-level hash map, which hashes byte by byte.
    grouped = messages_df.groupBy(
        "feed_id", F.struct(envelope.spelling().alias("attributes")).alias("spelled")
    )
    variants_df = grouped.agg(
        F.min("msg_seq").alias("first_seq"), F.max("msg_seq").alias("last_seq")
    )
    return envelope.read_layouts(
        variants_df.select("feed_id", "spelled.attributes", "first_seq", "last_seq")
    )


def merge_layouts(layouts_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate to one row per feed and layout."""
    return layouts_df.groupBy("feed_id", "layout_id").agg(
        F.min("first_seq").alias("first_seq"),
        F.max("last_seq").alias("last_seq"),
        F.first("fields").alias("fields"),
        F.first("dictionary").alias("dictionary"),
        *extra_aggs,
    )


def get_distinct_layouts(messages_df: DataFrame) -> DataFrame:
    """Return one row per feed and layout, with a capped list of variant hashes (`spellings`) for `envelope.identify`."""
    variant_hashes = F.expr(f"approx_top_k(spelling, {MAX_LAYOUT_VARIANTS}, 1000).item")
    return merge_layouts(
        get_layout_variants(messages_df),
        F.array_compact(variant_hashes).alias("spellings"),
    )


def with_columns(layouts_df: DataFrame) -> DataFrame:
    """Match each field to the first dictionary entry with the same name.

    Adds `columns`, `key_columns`, `merges` (whether changes are merged by key) and `usable`
    (whether every non-technical field has an entry and all target names are unique).
    """
    return layouts_df.selectExpr("*", f"{_COLUMNS_EXPR} AS columns").selectExpr(
        "*",
        "filter(columns, c -> c.is_key) AS key_columns",
        f"exists(columns, c -> c.is_key) AND exists(columns, c -> c.name <=> '{OPERATION}') AS merges",
        """NOT exists(columns, c -> c.unmatched)
            AND size(array_distinct(columns.target)) = size(columns) AS usable""",
    )


def with_layout_no(layouts_df: DataFrame) -> DataFrame:
    """Number each feed's layouts by first appearance. Number 1 is the feed's *base layout*.

    Window partitions hold one row per schema change of the source table, not one per message.
    """
    feed_window = Window.partitionBy("feed_id").orderBy("first_seq")
    return layouts_df.withColumn("layout_no", F.row_number().over(feed_window))


def with_plan(layouts_df: DataFrame) -> DataFrame:
    """Add the per-column `plan`. The layouts must already include `columns` and the feed options."""
    reads_null_tokens = (
        f"cleanse AND NOT {ALREADY_CLEANSED} AND mode = '{Mode.OPTIMIZE_WITH_NULLS}'"
    )
    return layouts_df.selectExpr(
        "*", f"{_PLAN_EXPR} AS plan", f"{reads_null_tokens} AS reads_null_tokens"
    )


def extract_layouts(messages_df: DataFrame) -> DataFrame:
    """Return all layouts of each feed in a message log, with their layout numbers and columns."""
    return with_columns(with_layout_no(get_distinct_layouts(messages_df)))


def get_configured_base_layouts(
    messages_df: DataFrame, settings_df: DataFrame
) -> DataFrame:
    """Return the base layout and its plan for each feed that has settings and a usable base layout."""
    base_layouts_df = extract_layouts(messages_df).filter("layout_no = 1 AND usable")
    return with_plan(base_layouts_df.join(parse_feed_options(settings_df), "feed_id"))
