"""Data quality jobs that profile source values and report the impact of cleansing options."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowferry.functions import forms, sql, times
from rowferry.functions.cleansing import CleansingRule
from rowferry.operators import records
from rowferry.operators.changes import POSITION_COLS
from rowferry.operators.layout import infer_base_layout
from rowferry.operators.routing import IS_COMPLETE, LayoutRouter
from rowferry.options import parse_feed_options
from rowferry.plans.orders import ORDER_KEY, ORDER_OPTIONS
from rowferry.sources.datasets import read_log_and_settings, read_dataset


def feed_reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid records and rejects by reason (layout, field count or value) per feed and day."""
    messages_df = read_dataset(spark, data_dir, "feed_messages")
    return (
        LayoutRouter.as_sent(messages_df)
        .judge(messages_df)
        .groupBy("feed_id", F.expr(times.utc_day("received_at")).alias("received_day"))
        .agg(
            F.expr("count_if(reason = 'broken') AS broken_messages"),
            F.expr("count(record) AS records"),
            F.expr("count_if(reason = 'layout') AS layout_rejects"),
            F.expr("count_if(reason = 'field_count') AS count_rejects"),
            F.expr("count_if(reason = 'value') AS value_rejects"),
            F.expr(f"count_if({records.IS_VALID}) AS sound_records"),
        )
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every source column before options are chosen for it.

    Counts empty, malformed and placeholder values, as well as values that null token handling would
    convert to null, such as the country code `NA`.
    """
    messages_df = read_dataset(spark, data_dir, "feed_messages")
    router = LayoutRouter.as_sent(messages_df)
    count_conditions = {
        "value_count": "true",
        "empty_count": "value = ''",
        "placeholder_count": forms.is_field_placeholder("value", "field"),
        "null_token_count": sql.is_in("value", forms.NULL_TOKENS),
        "malformed_count": f"NOT {forms.matches_field_format('value', 'field')}",
    }
    profile_df = (
        router.decode(messages_df)
        .filter(IS_COMPLETE)
        .selectExpr("feed_id", "posexplode(arrays_zip(values, plan)) AS (place, cell)")
        .selectExpr("feed_id", "place", "cell.values AS value", "cell.plan AS field")
        .groupBy("feed_id", "place")
        .agg(
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in count_conditions.items()
            ),
            F.expr("max(length(value)) AS max_chars"),
        )
    )
    fields_df = router.layouts.filter("accepted").selectExpr(
        "feed_id", "posexplode(plan.name) AS (place, field_name)"
    )
    return (
        fields_df.join(profile_df, ["feed_id", "place"], "left")
        .fillna(0, list(count_conditions))
        .drop("place")
    )


def check_alpha_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the field names configured for ALPHA conversion (zero stripping) and count the affected values.

    Each name is reported as `applied`, `switched_off`, `no_layout` (no usable layout), `unknown` (not in
    the layout) or `shadowed` (another rule takes precedence).
    """
    messages_df, settings_df = read_log_and_settings(spark, data_dir)
    router = LayoutRouter.by_settings(messages_df, settings_df)
    join_keys = ["feed_id", "listed_name"]
    padded_fields_expr = f"filter(plan, (field, place) -> field.rule = '{CleansingRule.STRIP_ZEROS}' AND startswith(values[place], '0'))"
    padded_df = (
        router.decode(messages_df)
        .filter(IS_COMPLETE)
        .selectExpr("feed_id", f"explode({padded_fields_expr}.name) AS listed_name")
    )
    alpha_fields_df = parse_feed_options(settings_df).selectExpr(
        "feed_id",
        "alpha_conversion",
        "explode(array_distinct(alpha_fields)) AS listed_name",
    )
    status_expr = f"""CASE
        WHEN NOT alpha_conversion THEN 'switched_off'
        WHEN plan IS NULL THEN 'no_layout'
        WHEN NOT array_contains(plan.name, listed_name) THEN 'unknown'
        WHEN exists(plan, field -> field.name = listed_name AND field.rule != '{CleansingRule.STRIP_ZEROS}') THEN 'shadowed'
        ELSE 'applied' END"""
    return (
        alpha_fields_df.join(
            router.layouts.filter("accepted").select("feed_id", "plan"),
            "feed_id",
            "left",
        )
        .withColumn("verdict", F.expr(status_expr))
        .join(padded_df.groupBy(*join_keys).count(), join_keys, "left")
        .selectExpr(
            *join_keys,
            "verdict",
            "IF(verdict = 'applied', coalesce(count, 0), NULL) AS padded_values",
        )
    )


def alpha_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct order IDs that collide, and so overwrite each other, after leading zeros are stripped.

    A key's raw values differ only in zero padding, so the size of each collected set is bounded by the field length.
    """
    messages_df = read_dataset(spark, data_dir, "order_messages")
    layout = infer_base_layout(messages_df, ORDER_OPTIONS)
    text_exprs = layout.texts()
    order_keys_df = (
        records.judge(messages_df, layout)
        .filter(records.IS_VALID)
        .selectExpr(
            *POSITION_COLS,
            f"{text_exprs[layout.place('MANDT')]} AS mandt",
            f"{text_exprs[layout.place('ORDER_ID')]} AS order_id",
            f"get(values, {layout.place('ORDER_ID')}) AS spelling",
        )
    )
    return (
        order_keys_df.groupBy(*ORDER_KEY)
        .agg(
            F.sort_array(F.collect_set("spelling")).alias("spellings"),
            F.count("*").alias("record_count"),
            F.max_by("spelling", F.struct(*POSITION_COLS)).alias("winning_spelling"),
        )
        .filter("size(spellings) > 1")
    )
