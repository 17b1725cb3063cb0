"""Skew-aware `lag`, `lead` and running aggregates for keys too large for one task.

A regular window sends all rows of a key to one task. Here a hot key's rows are range-partitioned on
the order column into spans, and each span is its own window partition. The state a span needs from
preceding spans is aggregated separately and added as one carry row, which is dropped afterwards.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rowferry.operators.changes import KEY_HASH_COL
from rowferry.operators.skew import (
    find_hot_key_hashes,
    group_by_input_partition,
    is_hot_key,
    key_hash,
    get_slice_count,
)
from rowferry.workspace import run_concurrently

SPAN_COLUMN = "_span"
_CARRY_FLAG_COLUMN = "_carried"
_PRECEDING_ROWS_FRAME = (Window.unboundedPreceding, -1)

CombineFn = Callable[[str], Column]


@dataclass(frozen=True)
class HotKeySpans:
    """Range partitioning for hot keys. The boundaries affect only data distribution, never results.

    Attributes:
        keys: The key columns.
        along: The leading sort column within a key, of integer type.
        hot: The hashes of the hot keys to split.
        cuts: The span boundaries: ascending values of `along` at which a new span starts.
    """

    keys: tuple[str, ...]
    along: str
    hot: tuple[int, ...]
    cuts: tuple[int, ...]

    @classmethod
    def measure(cls, df: DataFrame, keys: Sequence[str], order_col: str) -> HotKeySpans:
        """Estimate hot keys and quantiles with two concurrent sketches that read only the given columns."""
        num_slices = get_slice_count(df.sparkSession)
        probabilities = ", ".join(
            f"{index}D / {num_slices}" for index in range(1, num_slices)
        )
        quantiles = F.percentile_approx(
            order_col, F.expr(f"array({probabilities})"), 2 * num_slices
        )
        partition_quantiles = (
            group_by_input_partition(df)
            .agg(quantiles.alias("cuts"))
            .selectExpr(f"explode(cuts) AS {order_col}")
        )
        jobs = [
            lambda: find_hot_key_hashes(df, keys, num_slices),
            lambda: partition_quantiles.agg(quantiles).first()[0],
        ]
        hot_hashes, boundaries = run_concurrently(df.sparkSession, jobs)
        return cls(
            tuple(keys),
            order_col,
            tuple(hot_hashes),
            tuple(sorted(set(boundaries or ()))),
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Assign each row to a span by binary search over the boundaries. Non-hot keys have a single span."""
        boundaries = f"CAST(array({', '.join(f'{boundary}L' for boundary in self.cuts)}) AS array<bigint>)"
        steps = ", ".join(
            str(1 << bit) for bit in reversed(range(len(self.cuts).bit_length() or 1))
        )
        step_expr = (
            f"IF(get({boundaries}, span + step - 1) <= {self.along}, span + step, span)"
        )
        binary_search = F.expr(
            f"aggregate(array({steps}), 0, (span, step) -> {step_expr})"
        )
        span = F.when(is_hot_key(self.keys, self.hot), binary_search).otherwise(0)
        return df.withColumns({KEY_HASH_COL: key_hash(self.keys), SPAN_COLUMN: span})

    def copy_to_all(self, df: DataFrame) -> DataFrame:
        """Replicate each key's single row to all spans of that key."""
        last_span = F.when(is_hot_key(self.keys, self.hot), len(self.cuts)).otherwise(0)
        hashed = df.withColumn(KEY_HASH_COL, key_hash(self.keys))
        return hashed.withColumn(
            SPAN_COLUMN, F.explode(F.sequence(F.lit(0), last_span))
        )

    def window(self) -> WindowSpec:
        """Return a window partitioned by key and span. The hash comes first so the sort compares integers, not strings."""
        return Window.partitionBy(KEY_HASH_COL, *self.keys, SPAN_COLUMN)

    def with_neighbour(
        self,
        df: DataFrame,
        order_cols: Sequence[str],
        value_col: str,
        output_col: str,
        following: bool = False,
    ) -> DataFrame:
        """Add the per-key lag of `value_col`, or its lead if `following`. Spans must already be assigned."""
        with_edge = df.withColumn(
            "_edge", F.struct(*dict.fromkeys([*order_cols, value_col]))
        )
        boundary_rows = self._from_other_spans(
            with_edge, F.min if following else F.max, "_edge", following
        )
        carry_rows = boundary_rows.select(
            KEY_HASH_COL, *self.keys, SPAN_COLUMN, "_edge.*"
        )
        span_window = self.window().orderBy(*_build_sort_order(order_cols, following))
        return _apply_window_with_carry(
            df, carry_rows, output_col, F.lag(value_col).over(span_window)
        )

    def with_running(
        self,
        df: DataFrame,
        combine_fn: CombineFn,
        value_col: str,
        output_col: str,
        following: bool = False,
    ) -> DataFrame:
        """Add the running min, max or sum of `value_col` over the key's preceding or following rows."""
        carry_rows = self._from_other_spans(df, combine_fn, value_col, following)
        span_window = self.window().orderBy(
            F.desc(_CARRY_FLAG_COLUMN), *_build_sort_order([self.along], following)
        )
        return _apply_window_with_carry(
            df,
            carry_rows,
            output_col,
            combine_fn(value_col).over(span_window.rowsBetween(*_PRECEDING_ROWS_FRAME)),
        )

    def _from_other_spans(
        self, df: DataFrame, combine_fn: CombineFn, value_col: str, following: bool
    ) -> DataFrame:
        """For each span of a hot key, aggregate `value_col` over all preceding or following spans."""
        hot_rows = df.filter(is_hot_key(self.keys, self.hot))
        per_span = hot_rows.groupBy(KEY_HASH_COL, *self.keys, SPAN_COLUMN).agg(
            combine_fn(value_col).alias(value_col)
        )
        key_window = Window.partitionBy(KEY_HASH_COL, *self.keys).orderBy(
            *_build_sort_order([SPAN_COLUMN], following)
        )
        cumulative = per_span.withColumn(
            value_col,
            combine_fn(value_col).over(key_window.rowsBetween(*_PRECEDING_ROWS_FRAME)),
        )
        return cumulative.filter(F.isnotnull(value_col))


def _build_sort_order(columns: Sequence[str], descending: bool) -> list[Column]:
    return [F.desc(column) if descending else F.asc(column) for column in columns]


def _apply_window_with_carry(
    df: DataFrame, carry_rows: DataFrame, output_col: str, window_expr: Column
) -> DataFrame:
    unioned = df.withColumn(_CARRY_FLAG_COLUMN, F.lit(False)).unionByName(
        carry_rows.withColumn(_CARRY_FLAG_COLUMN, F.lit(True)), allowMissingColumns=True
    )
    return (
        unioned.withColumn(output_col, window_expr)
        .filter(~F.col(_CARRY_FLAG_COLUMN))
        .drop(_CARRY_FLAG_COLUMN)
    )
