import math
import random
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from rowferry.llm import packing
from rowferry.llm.bin_evolution import Island
from rowferry.llm.jobs import TRAINING_TOKENIZER
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose
from tests.llm.test_bpe import both


def group_and_validate_sequences(rows, capacity):
    """Group chunks by sequence ID, asserting that they are contiguous and fit within the capacity."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sum(chunk.length for chunk in sequences[row.sequence_id])
        assert row.offset + row.length <= capacity
        sequences[row.sequence_id].append(row)
    return sequences


def get_expected_chunks(texts, capacity):
    for doc_id, text in texts:
        ids = [
            *both(TRAINING_TOKENIZER)[1]
            .encode(text or "", add_special_tokens=False)
            .ids,
            0,
        ]
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), zlib.crc32(
                struct.pack(f"<{len(chunk)}I", *chunk)
            )


def best_fit_decreasing(lengths, capacity):
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (remaining for remaining in remaining_capacities if remaining >= length),
            default=None,
        )
        if best_fit is None:
            remaining_capacities.append(capacity - length)
        else:
            remaining_capacities[remaining_capacities.index(best_fit)] -= length
    return len(remaining_capacities)


def test_every_token_is_packed_exactly_once(spark):
    texts = [
        *enumerate([*EDGE_CASE_TEXTS, "a " * 63, "a " * 64, generate_prose(1, 500)]),
        (None, "b"),
        (None, "b"),
    ]
    docs = documents(spark, texts).withColumn("length", F.lit(-1))
    chunks_df = packing.tokenize_and_chunk(docs, both(TRAINING_TOKENIZER)[0], 64, 0)
    packed_df = packing.pack_sequences(chunks_df, 64)
    rows = packed_df.collect()
    assert Counter(row[:5] for row in rows) == Counter(get_expected_chunks(texts, 64))
    expected = {
        sequence_id: sum((chunk.ids for chunk in chunks), [])
        for sequence_id, chunks in group_and_validate_sequences(rows, 64).items()
    }
    assert {
        row.sequence_id: row.ids for row in packing.assemble(packed_df).collect()
    } == expected


def test_packing_wastes_at_most_one_sequence_per_shard_with_skewed_lengths(spark):
    rng = random.Random(1)
    lengths = [100] * 1000 + [
        min(int(rng.lognormvariate(4.5, 1)) + 1, 512) for _ in range(2000)
    ]
    chunks_df = spark.createDataFrame(
        [(length, "x") for length in lengths], "length long, sequence_id string"
    )
    rows = packing.pack_sequences(
        chunks_df, 512, packing.SearchConfig(shard_pieces=1000)
    ).collect()
    assert sorted(row.length for row in rows) == sorted(lengths)
    assert (
        len(group_and_validate_sequences(rows, 512))
        <= math.ceil(sum(lengths) / 512) + 3
    )


def test_evolution_outperforms_best_fit_decreasing_and_initial_population():
    lengths = np.sort(np.random.default_rng(0).integers(200, 500, 240))[::-1]
    island = Island(lengths, 1000, np.random.default_rng(1))
    initial_population = island.founders(4)
    best = island.evolve(initial_population, 4, 600)[0]
    assert (
        len(initial_population[0].fills)
        == best_fit_decreasing(lengths.tolist(), 1000)
        > len(best.fills)
    )
    assert best.cost < min(individual.cost for individual in initial_population)
    assert best.fills.max() <= 1000 and best.fills.sum() == lengths.sum()


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        packing.pack_sequences(
            spark.createDataFrame([(length,), (8,)], "length long"), 8
        )
