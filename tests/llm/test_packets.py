import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rowferry.llm import packets
from rowferry.llm.language_model import LanguageModel
from rowferry.workspace import configured
from tests.llm.corpus import EDGE_CASE_TEXTS, index_by_doc_id, documents, generate_prose

WIDTH_BOUNDARIES = [
    sign * 2**bits + offset
    for sign in (1, -1)
    for bits in (7, 15, 23)
    for offset in (-1, 0, 1)
]
NUMBERS = st.sampled_from(
    [0, -(2**63), 2**63 - 1, *WIDTH_BOUNDARIES]
) | st.integers(-(2**63), 2**63 - 1)


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), NUMBERS, NUMBERS)))
def test_pack_unpack_preserves_records_and_order_within_shards(records):
    shards, *columns = np.array(records, np.int64).reshape(-1, 3).T
    unpacked = packets.unpack([packets.pack(shards, columns)], 2)
    actual = [
        (shard, *record) for shard, values in unpacked for record in values.T.tolist()
    ]
    assert actual == sorted(records, key=lambda record: record[0])


def test_unpack_fills_null_arrays_with_zeros():
    batch = pa.record_batch({"shard": [3, 3], "w": [[1, 2], [5]], "n": [None, [7]]})
    assert [
        (shard, values.tolist()) for shard, values in packets.unpack([batch], 2)
    ] == [(3, [[1, 2, 5], [0, 0, 7]])]


def test_packed_batch_is_readable_by_spark(spark):
    batch = packets.pack(np.array([4000**2, 0, 4000**2]), [np.array([2**62, -1, 7])])
    df = spark.createDataFrame(pa.table(batch)).toDF("shard", "w")
    assert df.dtypes == [("shard", "int"), ("w", "array<bigint>")]
    assert df.collect() == [(0, [-1]), (4000**2, [2**62, 7])]


def test_scores_are_independent_of_shuffle_partition_count(spark):
    docs = documents(
        spark, [*(generate_prose(seed, 150) for seed in range(20)), *EDGE_CASE_TEXTS]
    )

    def fit_and_score():
        model = LanguageModel.fit(
            docs.filter("doc_id > 2"), shard_tokens=100, common_words=15
        )
        return index_by_doc_id(model.score(docs))

    baseline = fit_and_score()
    with configured(spark, "spark.sql.shuffle.partitions", "7"):
        assert fit_and_score() == baseline
