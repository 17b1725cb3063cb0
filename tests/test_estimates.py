from bisect import bisect_left, bisect_right

import pytest

from rowferry.plans import estimates, estimates_sql
from tests.support import query, collect_sorted_rows, stock, write_datasets


def assert_close(estimated, exact):
    assert [row[:-1] for row in estimated] == [row[:-1] for row in exact]
    assert [row[-1] for row in estimated] == pytest.approx(
        [row[-1] for row in exact], rel=0.05, abs=2
    )


@pytest.fixture(scope="module")
def many_keys_dir(tmp_path_factory):
    """Write a skewed dataset whose key cardinality exceeds the capacity of every sketch.

    One hot key has a third of the rows, and two keys are near the hot-key threshold.
    """
    materials = [
        *map(str, range(60_000)),
        *["hot"] * 30_000,
        *["above"] * 190,
        *["below"] * 85,
    ]
    changes = [stock(seq, material) for seq, material in enumerate(materials)]
    return write_datasets(
        tmp_path_factory.mktemp("many_keys"), stock_changes=changes[::2] + changes[1::2]
    )


@pytest.fixture(params=["sample_dir", "awkward_dir", "many_keys_dir"])
def stock_dir(request):
    return request.getfixturevalue(request.param)


def test_changed_key_counts_are_within_five_percent(spark, stock_dir):
    exact = collect_sorted_rows(query(estimates_sql.CHANGED_KEYS, stock_dir))
    assert_close(
        collect_sorted_rows(estimates.approx_changed_keys(spark, stock_dir)), exact
    )


def test_key_cardinalities_are_within_five_percent(spark, data_dir):
    exact = collect_sorted_rows(query(estimates_sql.KEY_CARDINALITIES, data_dir))
    assert_close(
        collect_sorted_rows(estimates.approx_key_cardinality(spark, data_dir)), exact
    )


def test_reports_all_hot_keys_and_no_cold_keys(spark, stock_dir):
    exact = {
        row[:-1]: row[-1]
        for row in collect_sorted_rows(query(estimates_sql.CHANGES_PER_KEY, stock_dir))
    }
    total = sum(exact.values())
    hot_keys = {
        row[:-2]: row[-2:]
        for row in collect_sorted_rows(estimates.approx_hot_keys(spark, stock_dir))
    }
    assert hot_keys.keys() >= {
        key for key, count in exact.items() if count >= 0.002 * total
    }
    for key, (estimate, reported_total) in hot_keys.items():
        assert exact[key] >= 0.001 * total >= abs(estimate - exact[key])
        assert reported_total == total


def test_lag_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    lags_by_feed = dict(collect_sorted_rows(query(estimates_sql.WRITE_LAGS, data_dir)))
    estimated = collect_sorted_rows(estimates.approx_write_lag(spark, data_dir))
    assert [row[0] for row in estimated] == list(lags_by_feed)
    for feed_id, count, *quantiles, max_lag in estimated:
        lags = lags_by_feed[feed_id]
        assert (count, max_lag) == (len(lags), lags[-1])
        for probability, lag in zip([0.5, 0.95, 0.99], quantiles):
            assert lag in lags
            assert bisect_left(lags, lag) <= (probability + 0.005) * count
            assert bisect_right(lags, lag) >= (probability - 0.005) * count
