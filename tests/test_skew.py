"""Compare skew-aware operators with their standard equivalents, with a third of all rows on one hot key."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rowferry.operators import skew
from rowferry.operators.chains import resolve_parent_chains
from rowferry.operators.ordered import SPAN_COLUMN, HotKeySpans
from rowferry.workspace import stage
from tests.support import assert_rows_equal, get_query_plan, collect_sorted_rows


@pytest.fixture(scope="module")
def rows(spark):
    """Return a DataFrame with a null hot key and a highly non-uniform ordering column."""
    return spark.range(9000).selectExpr(
        "IF(id % 3 = 0, NULL, id % 700) AS k", "id * id * id AS seq", "hash(id) AS v"
    )


def test_hot_key_is_split_into_small_spans(rows):
    spans = HotKeySpans.measure(rows, ["k"], "seq")
    assert len(spans.hot) == 1
    assert (
        spans.assign(rows)
        .groupBy("k", SPAN_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 3000 / 8
    )


@pytest.mark.parametrize("following, plain", [(False, F.lag), (True, F.lead)])
def test_lag_and_lead_match_standard_window(rows, following, plain):
    spans = HotKeySpans.measure(rows, ["k"], "seq")
    gapped_df = rows.filter("seq NOT BETWEEN 1e9 AND 1e11")
    actual_df = spans.with_neighbour(
        spans.assign(gapped_df), ["seq"], "v", "other", following
    )
    expected_df = gapped_df.withColumn(
        "other", plain("v").over(Window.partitionBy("k").orderBy("seq"))
    )
    assert_rows_equal(actual_df.select(*expected_df.columns), expected_df)


def test_row_copied_to_all_spans_affects_lag_only_at_its_sort_position(spark, rows):
    spans = HotKeySpans.measure(rows, ["k"], "seq")
    gapped_df = rows.filter("seq NOT BETWEEN 1e9 AND 1e11")
    copied_df = spark.sql("SELECT bigint(NULL) k, 50L seq, 7 v")
    actual_df = spans.with_neighbour(
        spans.assign(gapped_df).union(spans.copy_to_all(copied_df)),
        ["seq"],
        "v",
        "other",
    )
    expected_df = gapped_df.union(copied_df).withColumn(
        "other", F.lag("v").over(Window.partitionBy("k").orderBy("seq"))
    )
    assert_rows_equal(
        actual_df.select(*expected_df.columns).filter("seq != 50"),
        expected_df.filter("seq != 50"),
    )


@pytest.mark.parametrize("following, combine", [(False, F.sum), (True, F.min)])
def test_running_aggregates_match_standard_window(rows, following, combine):
    spans = HotKeySpans.measure(rows, ["k"], "seq")
    actual_df = spans.with_running(
        spans.assign(rows), combine, "v", "running", following
    )
    window = Window.partitionBy("k").orderBy(F.desc("seq") if following else "seq")
    expected_df = rows.withColumn(
        "running", combine("v").over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
    assert_rows_equal(actual_df.select(*expected_df.columns), expected_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_aware_join_matches_null_safe_join(spark, rows, either_join, how):
    lookup_df = spark.range(400).selectExpr("nullif(id, 0) AS k", "-id AS found")
    assert_rows_equal(
        skew.skew_aware_join(rows, stage(lookup_df), ["k"], ["seq"], how),
        skew.null_safe_join(rows, lookup_df, ["k"], how),
    )


def test_join_is_salted_when_lookup_exceeds_broadcast_threshold(
    spark, rows, monkeypatch, capsys
):
    staged_lookup = stage(
        spark.range(400).selectExpr("id AS k", "repeat('x', 1000) AS well_compressed")
    )
    assert "_salt" not in get_query_plan(
        skew.skew_aware_join(rows, staged_lookup, ["k"], ["seq"]), capsys
    )
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 400 * 1000)
    assert "_salt" in get_query_plan(
        skew.skew_aware_join(rows, staged_lookup, ["k"], ["seq"]), capsys
    )


@pytest.mark.parametrize("broadcast_bytes", [skew.BROADCAST_BYTES, 10_000, -1])
def test_parent_chains_match_sequential_traversal(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(0)
    parents = {("long", node): node - 1 if node else None for node in range(70)}
    parents |= {
        ("loops", node): parent
        for node, parent in {1: 1, 2: 3, 3: 4, 4: 2, 5: 4, 6: 99, 7: 6}.items()
    }
    parents |= {
        (None, node): rng.choice([0, 0, None, rng.randrange(330), rng.randrange(330)])
        for node in range(300)
    }

    def traverse_chain(scope, node):
        for depth in range(len(parents)):
            parent = parents[scope, node]
            if (scope, parent) not in parents:
                return "root" if parent is None else "dangling", node, depth
            node = parent
        return "cycle", None, None

    edges = pa.Table.from_pylist(
        [
            {"s": s, "node": node, "parent": parent}
            for (s, node), parent in parents.items()
        ]
    )
    actual_rows = collect_sorted_rows(
        resolve_parent_chains(spark.createDataFrame(edges), ["s"], "node", "parent")
    )
    assert len(actual_rows) == len(parents)
    assert {row[:2]: row[2:] for row in actual_rows} == {
        key: traverse_chain(*key) for key in parents
    }
