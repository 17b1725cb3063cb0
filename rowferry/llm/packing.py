"""Pack documents into training sequences of a maximum length, splitting only documents that exceed it.

Chunks are hash-partitioned into shards of bounded size, regardless of length, source or duplication. Each shard is
packed by an island-model grouping genetic algorithm. An epoch is a Spark stage with one group per island,
and the shuffle between epochs migrates each island's best packing to the next island in a ring topology.
"""

from __future__ import annotations

import math
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
    run_starts,
)
from rowferry.llm.bin_evolution import Island, Packing
from rowferry.llm.bpe import Tokenizer
from rowferry.llm.tasks import map_texts, ship_library, spread
from rowferry.workspace import stage

_CHUNK_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
)
_POPULATION_SCHEMA = "shard bigint, island int, lengths binary, packings array<binary>"


@dataclass(frozen=True)
class SearchConfig:
    """Genetic algorithm settings for sequence packing.

    Attributes:
        shard_pieces: Approximate number of chunks per shard. Each shard may waste part of one sequence.
        islands: Number of populations per shard.
        population: Number of packings per island.
        founders: Number of initial packings built from scratch, which costs far more than generating offspring.
        epochs: Number of evolution rounds per island. Elites migrate between epochs.
        children: Number of offspring per island per epoch, unless the island has reached the lower bound.
        seed: Random seed for reproducibility.
    """

    shard_pieces: int = 16_384
    islands: int = 3
    population: int = 4
    founders: int = 2
    epochs: int = 3
    children: int = 40
    seed: int = 0


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer: Tokenizer,
    capacity: int,
    end_id: int,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split the result into chunks of `capacity` tokens plus a remainder.

    Returns one row per chunk with `doc_id`, `piece`, `start`, `length`, `ids_crc32` (over the token ids as
    little-endian int32) and, if `with_ids` is set, `ids`. A null or empty text produces one chunk with only `end_id`.
    Duplicate rows produce duplicate chunks, and other columns are ignored.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def chunk_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoded = tokenizer_bc.value.encode(batch["text"])
        bounds = encoded.offsets.to_numpy().astype(np.int64)
        ids = np.insert(encoded.values.to_numpy(), bounds[1:], end_id).astype("<i4")
        doc_lengths = np.diff(bounds) + 1
        chunk_counts = -(-doc_lengths // capacity)
        doc_idx = lengths_to_segment_ids(chunk_counts)
        chunk_idx = ranges(np.zeros_like(chunk_counts), chunk_counts)
        lengths = np.minimum(doc_lengths[doc_idx] - chunk_idx * capacity, capacity)
        offsets = lengths_to_offsets(lengths)
        columns = {
            "doc_id": batch["doc_id"].take(doc_idx),
            "piece": chunk_idx.astype(np.int32),
            "start": chunk_idx * capacity,
            "length": lengths,
            "ids_crc32": np.array(
                [zlib.crc32(chunk) for chunk in np.split(ids, offsets[1:-1])], np.int64
            ),
        }
        return pa.record_batch(
            columns | ({"ids": to_list_array(ids, offsets)} if with_ids else {})
        )

    texts_df = docs.select(F.col("doc_id").cast("bigint"), "text")
    return map_texts(
        texts_df, chunk_batch, _CHUNK_SCHEMA + (", ids array<int>" if with_ids else "")
    )


def pack_sequences(
    chunks_df: DataFrame, capacity: int, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Add `sequence_id` and `offset` so that each sequence's chunks are contiguous from 0 and fit within `capacity`.

    Every row, including duplicates, is assigned once. Raises `ValueError` unless every `length` is in [1, `capacity`].
    """
    ship_library(chunks_df.sparkSession)
    length = F.col("length")
    # Start each chunk in its own sequence and materialize the ids to keep them stable. Full chunks are not repacked.
    initial_df = chunks_df.withColumns(
        {
            "sequence_id": F.monotonically_increasing_id(),
            "offset": F.lit(0).cast("bigint"),
        }
    )
    is_valid = F.coalesce(length.between(1, capacity), F.lit(False))
    staged = stage(
        initial_df, partial=F.count_if(length < capacity), misfits=F.count_if(~is_valid)
    )
    if n_invalid := staged.metrics["misfits"]:
        raise ValueError(f"{n_invalid} pieces have no length from 1 to {capacity}")
    n_shards = max(1, math.ceil(staged.metrics["partial"] / config.shard_pieces))
    partial_df = staged.rows.filter(length < capacity).select(
        F.pmod(F.xxhash64("sequence_id"), F.lit(n_shards)).alias("shard"),
        F.struct("*").alias("row"),
    )

    def pack_shard(table: pa.Table, populations: pa.Table) -> pa.Table:
        return _apply_packing(
            pa.Table.from_struct_array(table["row"]),
            min(_read(populations)[1], key=lambda p: p.cost),
        )

    evolved_df = _evolve_populations(
        partial_df.select("shard", "row.length"), n_shards, capacity, config
    )
    packed_df = (
        partial_df.groupBy("shard")
        .cogroup(evolved_df.groupBy("shard"))
        .applyInArrow(pack_shard, staged.rows.schema)
    )
    return staged.rows.filter(length == capacity).unionByName(packed_df)


def assemble(packed_df: DataFrame) -> DataFrame:
    """Concatenate the `ids` of packed chunks into sequences. Returns `sequence_id`, `ids`, `doc_ids` and `offsets`."""
    sorted_chunks = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_chunks)
        .selectExpr(
            "sequence_id",
            "flatten(parts.ids) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def _evolve_populations(
    lengths_df: DataFrame, n_shards: int, capacity: int, config: SearchConfig
) -> DataFrame:
    """Run all epochs and return the final population of every island."""

    def init_islands(table: pa.Table) -> pa.Table:
        sorted_lengths = np.sort(table["length"].to_numpy())[::-1]
        return _build_migration_table(
            table["shard"][0].as_py(),
            sorted_lengths,
            [(i, []) for i in range(config.islands)],
        )

    def make_evolve_fn(epoch: int):
        def evolve(table: pa.Table) -> pa.Table:
            shard = table["shard"][0].as_py()
            island_id = table["island"][0].as_py()
            lengths, population = _read(table)
            island = Island(
                lengths,
                capacity,
                np.random.default_rng([config.seed, shard, island_id, epoch]),
            )
            population = population or island.founders(config.founders)
            population = island.evolve(population, config.population, config.children)
            return _build_migration_table(
                shard,
                lengths,
                [
                    (island_id, population),
                    ((island_id + 1) % config.islands, population[:1]),
                ],
            )

        return evolve

    populations_df = lengths_df.groupBy("shard").applyInArrow(
        init_islands, _POPULATION_SCHEMA
    )
    for epoch in range(config.epochs):
        island_groups = spread(
            populations_df, n_shards * config.islands, "shard", "island"
        ).groupBy("shard", "island")
        populations_df = island_groups.applyInArrow(
            make_evolve_fn(epoch), _POPULATION_SCHEMA
        )
    return populations_df


def _build_migration_table(
    shard: int, lengths: np.ndarray, migrations: list[tuple[int, list[Packing]]]
) -> pa.Table:
    """Serialize each (destination island, packings) pair into a table row."""
    genomes = [
        [packing.bins.tobytes() for packing in packings] for _, packings in migrations
    ]
    return pa.table(
        {
            "shard": pa.array([shard] * len(migrations), pa.int64()),
            "island": pa.array([island_id for island_id, _ in migrations], pa.int32()),
            "lengths": pa.array(
                [lengths.astype(np.int32).tobytes()] * len(migrations), pa.binary()
            ),
            "packings": pa.array(genomes, pa.list_(pa.binary())),
        }
    )


def _read(table: pa.Table) -> tuple[np.ndarray, list[Packing]]:
    """Deserialize the chunk lengths and packings of one shard. The result is independent of row order."""
    lengths = np.frombuffer(table["lengths"][0].as_py(), np.int32)
    genomes = sorted(
        genome for packings in table["packings"].to_pylist() for genome in packings
    )
    return lengths, [
        Packing.of(np.frombuffer(genome, np.int32), lengths) for genome in genomes
    ]


def _apply_packing(chunks: pa.Table, packing: Packing) -> pa.Table:
    """Assign `sequence_id` and `offset` to a shard's chunks. Each sequence reuses the id of its first chunk."""
    bin_order = np.argsort(packing.bins, kind="stable")
    chunks = chunks.sort_by(
        [("length", "descending"), ("sequence_id", "ascending")]
    ).take(bin_order)
    bin_starts = run_starts(packing.bins[bin_order])[packing.bins[bin_order]]
    offsets = lengths_to_offsets(chunks["length"].to_numpy())[:-1]
    columns = {
        "sequence_id": chunks["sequence_id"].take(bin_starts),
        "offset": pa.array(offsets - offsets[bin_starts]),
    }
    return pa.table(
        {name: columns.get(name, chunks[name]) for name in chunks.column_names}
    )
