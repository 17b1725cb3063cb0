import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from rowferry.llm.arrays import factorize_keys


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 9))
    | st.lists(st.integers(2**58, 2**61))
    | st.lists(st.integers(0, 2**63 - 1))
)
def test_factorize_keys_returns_sorted_uniques_and_codes_for_small_and_large_keys(keys):
    uniques, codes = factorize_keys(np.array(keys, np.int64))
    assert uniques.tolist() == sorted(set(keys))
    assert uniques[codes].tolist() == keys
