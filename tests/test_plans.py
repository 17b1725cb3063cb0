"""Tests for physical plan properties that affect how jobs scale."""

from rowferry.operators import records
from rowferry.operators.changes import get_latest_records
from rowferry.operators.layout import infer_base_layout
from rowferry.plans import audit, throughput, transport
from rowferry.plans.units import UNIT_OPTIONS
from rowferry.sources.datasets import STOCK_KEY, Source, read_dataset
from tests.support import get_query_plan


def test_large_feed_is_decoded_and_cast_without_shuffle_or_python_udfs(
    spark, awkward_dir, tmp_path, capsys
):
    source = Source(str(tmp_path))
    source.land(
        read_dataset(spark, awkward_dir, "unit_messages").repartition(
            spark.sparkContext.defaultParallelism
        )
    )
    layout = infer_base_layout(source.read(spark), UNIT_OPTIONS)
    plan = get_query_plan(
        records.select_valid_changes(
            records.judge(source.read(spark), layout, distinct=False), layout
        ),
        capsys,
    )
    assert "Exchange" not in plan and "Python" not in plan
    assert plan.count("from_json(") == 1


def test_changes_are_partially_aggregated_before_single_shuffle(
    spark, awkward_dir, capsys
):
    plan = get_query_plan(
        get_latest_records(
            read_dataset(spark, awkward_dir, "stock_changes"), STOCK_KEY
        ),
        capsys,
    )
    _, before_shuffle = plan.split("Exchange")
    assert "partial_max_by" in before_shuffle


def test_jobs_use_column_pruning_and_predicate_pushdown(spark, awkward_dir, capsys):
    assert "attributes" not in get_query_plan(
        throughput.meter_throughput(spark, awkward_dir), capsys
    )
    assert "body" not in get_query_plan(
        transport.late_messages(spark, awkward_dir), capsys
    )
    assert "LessThan(insert_ts" in get_query_plan(
        audit.stock_net_changes(spark, awkward_dir), capsys
    )
