"""Parse message attributes to classify messages and identify their layouts.

A message has JSON `attributes` and a CSV `body`. It is a *marker* that ends an initial load, a
*data* message whose attributes list the body's fields and their dictionary (its *layout*), or
*broken*.

The attributes repeat the whole layout in every message and are usually several times the size of
the body, so parsing them would dominate a job's runtime. Apart from the batch index, however, the
same text repeats across messages. That normalised text is a *spelling* of the layout, and a known
spelling is looked up by its hash at a fraction of the cost.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowferry.functions import sql

DATA = "data"
MARKER = "marker"
BROKEN = "broken"
IS_DATA = f"message_class = '{DATA}'"
IS_MARKER = f"message_class = '{MARKER}'"

# Schemas of a field and a dictionary entry, using the source system's names.
FIELD_SCHEMA = (
    "struct<Name string, Type string, Kind string, Length double, Decimals double>"
)
DICTIONARY_ENTRY_SCHEMA = (
    "struct<COLUMNNAME string, KEY string, ABAPTYPE string, ABAPLEN string, OUTPUTLEN string, "
    "MD_DOMNAME string>"
)

_BATCH_INDEX_PATTERN = r'"message\.batchIndex"[ \t\r\n]*:[ \t\r\n]*(0|[1-9]\d*)'
_MESSAGE_CLASS_EXPR = f"""CASE
    WHEN _json.whole IS NULL OR _json.fault IS NOT NULL THEN '{BROKEN}'
    WHEN _json.content.ABAP.Kind = 'Element' THEN '{MARKER}'
    WHEN array_size(_json.content.ABAP.Fields) > 0 THEN '{DATA}'
    ELSE '{BROKEN}' END"""
_BATCH_INDEX_TEXT = "_json.content.`message.batchIndex`"
_BATCH_INDEX_EXPR = f"IF({_MESSAGE_CLASS_EXPR} = '{BROKEN}', NULL, try_cast(try_cast({_BATCH_INDEX_TEXT} AS decimal(19, 0)) AS bigint))"
_FIELDS = "_json.content.ABAP.Fields"
_DICTIONARY = "coalesce(_json.content.metadata.Field, array())"
_LAYOUT_ID_EXPR = f"IF({_MESSAGE_CLASS_EXPR} = '{DATA}', xxhash64(size({_FIELDS}), {_FIELDS}, {_DICTIONARY}), NULL)"


def with_pushdown_barrier(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add an expensive column behind a single-row generator that blocks predicate pushdown.

    Otherwise Spark would inline the expression into every filter that references the column.
    """
    return df.withColumn(col_name, expr).withColumn(
        col_name, F.expr(f"explode(array({col_name}))")
    )


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate messages by `msg_seq`. Project first, as every remaining column is shuffled."""
    return messages.dropDuplicates(["msg_seq"])


def spelling() -> Column:
    """Return a message's attributes with the batch index normalised to 0."""
    return F.regexp_replace(
        "attributes", _BATCH_INDEX_PATTERN, '"message.batchIndex":0'
    )


def classify(messages: DataFrame) -> DataFrame:
    """Add `message_class`, `batch_index`, `field_count` and `entry_count`.

    Fields and dictionary entries are only counted, which takes half the time of parsing them.
    """
    parsed = with_pushdown_barrier(
        messages,
        "_json",
        _parse_attributes(F.col("attributes"), "struct<>", "struct<>"),
    )
    return (
        parsed.withColumn("message_class", F.expr(_MESSAGE_CLASS_EXPR))
        .selectExpr(
            "*",
            f"{_BATCH_INDEX_EXPR} AS batch_index",
            f"IF({IS_DATA}, size({_FIELDS}), NULL) AS field_count",
            f"IF({IS_DATA}, coalesce(array_size(_json.content.metadata), 0), NULL) AS entry_count",
        )
        .drop("_json")
    )


def data_messages(messages: DataFrame) -> DataFrame:
    """Return only the data messages, with their original columns."""
    return classify(messages).filter(IS_DATA).select(*messages.columns)


def identify(
    messages: DataFrame,
    known_layouts: Mapping[int, int],
    layout_override: tuple[Sequence[str], int] | None = None,
) -> DataFrame:
    """Add `message_class`, `batch_index` and `layout_id`, a content hash of the layout.

    `known_layouts` maps spelling hashes to layout IDs. It is only an optimisation: all other messages
    are parsed. A data message's attributes are then set to null, since the layout ID replaces them.
    `layout_override` pairs field names with the ID to assign to every layout that has those names.
    """
    layout_id_expr = _LAYOUT_ID_EXPR
    if layout_override:
        names_match = f"{_MESSAGE_CLASS_EXPR} = '{DATA}' AND {_FIELDS}.Name = array({', '.join(map(sql.text, layout_override[0]))})"
        layout_id_expr = f"IF({names_match}, {layout_override[1]}L, {_LAYOUT_ID_EXPR})"
    map_entries = ", ".join(
        f"{spelling_hash}L, {layout_id}L"
        for spelling_hash, layout_id in sorted(known_layouts.items())
    )
    known_layout_id = F.try_element_at(
        F.expr(f"CAST(map({map_entries}) AS map<bigint, bigint>)"),
        F.xxhash64(spelling()),
    )
    attributes_to_parse = F.expr("IF(_recognised IS NULL, attributes, NULL)")
    parsed = with_pushdown_barrier(
        with_pushdown_barrier(messages, "_recognised", known_layout_id),
        "_json",
        _parse_layout(attributes_to_parse),
    )
    extracted_index = f"try_cast(regexp_extract(attributes, {sql.text(_BATCH_INDEX_PATTERN)}, 1) AS bigint)"
    identified = parsed.withColumns(
        {
            "message_class": F.expr(
                f"IF(_recognised IS NULL, {_MESSAGE_CLASS_EXPR}, '{DATA}')"
            ),
            "batch_index": F.expr(
                f"IF(_recognised IS NULL, {_BATCH_INDEX_EXPR}, {extracted_index})"
            ),
            "layout_id": F.expr(f"coalesce(_recognised, {layout_id_expr})"),
        }
    )
    pruned = identified.withColumn(
        "attributes", F.expr(f"IF({IS_DATA}, NULL, attributes)")
    )
    return pruned.drop("_recognised", "_json")


def prepare_for_decoding(
    messages: DataFrame, identify_fn: Callable[[DataFrame], DataFrame], distinct: bool
) -> DataFrame:
    """Identify messages, deduplicate them if `distinct`, and ensure enough partitions to use all cores.

    Callers that later group by key or position pass `False` to avoid shuffling a large log twice.
    """
    identified = identify_fn(messages)
    if distinct:
        return deduplicate_messages(identified)
    parallelism = messages.sparkSession.sparkContext.defaultParallelism
    return (
        identified.repartition(parallelism)
        if messages.rdd.getNumPartitions() < parallelism
        else identified
    )


def read_layouts(attributes_df: DataFrame) -> DataFrame:
    """Parse normalised attributes into `layout_id`, `fields` and `dictionary`, keeping only data messages.

    `spelling` is the lookup hash of the attributes. It is null if the batch index pattern does not
    match exactly the actual batch index.
    """
    match_count = f"regexp_count(attributes, {sql.text(_BATCH_INDEX_PATTERN)})"
    is_unambiguous = f"IF({_BATCH_INDEX_TEXT} IS NULL, {match_count} = 0, {match_count} = 1 AND {_BATCH_INDEX_TEXT} = '0')"
    return (
        with_pushdown_barrier(
            attributes_df, "_json", _parse_layout(F.col("attributes"))
        )
        .filter(f"{_MESSAGE_CLASS_EXPR} = '{DATA}'")
        .selectExpr(
            "*",
            f"IF({is_unambiguous}, xxhash64(attributes), NULL) AS spelling",
            f"{_LAYOUT_ID_EXPR} AS layout_id",
            f"{_FIELDS} AS fields",
            f"{_DICTIONARY} AS dictionary",
        )
        .drop("_json", "attributes")
    )


def _parse_layout(attributes: Column) -> Column:
    return _parse_attributes(
        attributes, FIELD_SCHEMA, f"struct<Field {DICTIONARY_ENTRY_SCHEMA}>"
    )


def _parse_attributes(
    attributes: Column, field_schema: str, entry_schema: str
) -> Column:
    """Parse the attributes as strict JSON.

    By default, `from_json` returns partial results for truncated input and ignores content after a
    complete object. The `fault` field detects truncation, and the appended `whole` sentinel field
    detects trailing content.
    """
    schema = f"""
        content struct<
            `message.batchIndex` string,
            ABAP struct<Kind string, Fields array<{field_schema}>>,
            metadata array<{entry_schema}>>,
        whole boolean,
        fault string"""
    wrapped = F.concat(F.lit('{"content":'), attributes, F.lit(',"whole":true}'))
    return F.from_json(
        wrapped,
        schema,
        {"columnNameOfCorruptRecord": "fault", "allowSingleQuotes": "false"},
    )
