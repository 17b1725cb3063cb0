"""Group near-duplicate documents using an exact Jaccard similarity join on their word shingles.

1. Deduplicate documents with identical shingle sets, keeping the smallest id as the representative.
2. Apply a prefix filter. Similar sets must share several prefix shingles, which prunes most documents, even those
   with some boilerplate. Candidates that share a prefix shingle are grouped into a *neighbourhood*. It is keyed by
   one candidate's id, so near duplicates are compared once rather than once per shingle.
3. Partition neighbourhoods into blocks of bounded size. A *tile* indexes one block in a trie and probes it with
   another. When grouping, each tile emits only a spanning forest of its edges.
4. Join each block with itself and the next block first. This connects most of a large near-duplicate group in
   linear work, so the remaining tiles are only needed for members that are still disconnected.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowferry.llm.arrays import to_list_array, lengths_to_offsets, ranges
from rowferry.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    smallest_reachable,
)
from rowferry.llm.set_trie import SetTrie
from rowferry.llm.shingles import Shingler
from rowferry.llm.tasks import map_texts, collect_top_k, eager_shuffle_cleanup
from rowferry.operators.skew import skew_aware_join
from rowferry.workspace import StagedDataFrame, stage

_SIGNATURE_SCHEMA = "doc_id bigint, n_shingles bigint, digest binary, prefix array<bigint>, slack int, needed int"
# Prefixes extend past the slack (the shingles a similar set may lack) by a constant plus one per _EXTENSION_PER shingles.
_EXTENSION, _EXTENSION_PER = 4, 32
# Fixed weight added to each set's shingle count. Bounds the sets per block, and therefore the pairs per tile.
_SET_WEIGHT = 256
# Block pairs for each member: adjacent blocks in a ring, or all pairs with at least one loose (unsettled) block.
_ADJACENT_BLOCK_PAIRS = """transform(
    array(block, (block + 1) % blocks, (block + blocks - 1) % blocks), other -> struct(block AS a, other AS b))"""
_REMAINING_BLOCK_PAIRS = """transform(
    IF(settled, IF(loose > 0, sequence(0, loose - 1), array()), sequence(0, blocks - 1)),
    other -> struct(block AS a, other AS b))"""


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching and partitioning settings for the similarity join. The last two do not affect results.

    Attributes:
        shingle_words: Number of words per shingle.
        threshold: Minimum Jaccard similarity for a match. The comparison is exact and inclusive.
        block_shingles: Approximate number of shingles per block, which bounds task memory.
        frequent_shingles: Maximum number of frequent shingles to broadcast so that they sort last.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    block_shingles: int = 2**19
    frequent_shingles: int = 2**20

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need a word, and the threshold must be above 0 and at most 1"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, without floating-point representation error."""
        return Fraction(self.threshold).limit_denominator(10**6)


def find_near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` (the smallest id in the connected component) for each row.

    Null texts and texts with no words never match. Rows with the same id share their edges, and rows with a null
    id get a null component. Other columns are ignored. The input is scanned three times.
    """
    with eager_shuffle_cleanup(docs.sparkSession):
        inputs = _prepare_join_inputs(docs, config)
        components = connected_components(
            _find_spanning_edges(inputs, config).union(inputs.copies)
        )
    labelled = skew_aware_join(
        inputs.described,
        components.select("node AS doc_id", "other"),
        ["doc_id"],
        ["digest"],
    )
    return labelled.select(
        "doc_id", "n_shingles", F.coalesce("other", "doc_id").alias("component_id")
    )


def find_similar_pairs(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each similar pair once, as a `doc_id` and a smaller `other_id`.

    Nulls, empty texts and duplicate ids are handled as in `find_near_duplicate_groups`. Among documents with
    identical shingle sets, only the smallest id is matched against other sets; the rest are paired with it and
    flagged `is_copy`. The output has one row per near-duplicate pair, so prefer groups when they are sufficient.
    """
    with eager_shuffle_cleanup(docs.sparkSession):
        inputs = _prepare_join_inputs(docs, config)
        pairs = _join_tiles(
            _assign_blocks(inputs.members, config),
            _REMAINING_BLOCK_PAIRS,
            inputs.sets,
            config,
            _pairs_to_edges,
        )
    edges = pairs.filter("node != other").distinct().withColumn("is_copy", F.lit(False))
    return edges.union(inputs.copies.distinct().select("*", F.lit(True))).toDF(
        "doc_id", "other_id", "is_copy"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, unchanged, and all rows with a null id.

    If several rows share that id, one is kept. Texts are shuffled only when many documents are dropped.
    """
    grouped = (
        find_near_duplicate_groups(docs, config)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
    )
    keep_flags = grouped.agg(
        F.expr("any(component_id = doc_id) AS stays"), F.count("*").alias("n")
    )
    duplicates = stage(
        keep_flags.filter("NOT stays OR n > 1").drop("n"), repeated=F.count_if("stays")
    )
    flagged = skew_aware_join(
        docs.select("doc_id", F.struct("*").alias("row")),
        duplicates,
        ["doc_id"],
        ["row.text"],
    )
    deduplicated = flagged.filter("stays IS NULL")
    if duplicates.metrics["repeated"]:
        deduplicated = deduplicated.union(
            flagged.filter("stays").dropDuplicates(["doc_id"])
        )
    return deduplicated.select("row.*")


class _JoinInputs(NamedTuple):
    """Per-row signatures, edges between identical sets, neighbourhood members and their shingle sets."""

    described: DataFrame
    copies: DataFrame
    members: DataFrame
    sets: StagedDataFrame


def _prepare_join_inputs(docs: DataFrame, config: SimilarityConfig) -> _JoinInputs:
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    shingler_bc = docs.sparkSession.sparkContext.broadcast(_fit_shingler(texts, config))

    def shingle_batch(batch: pa.RecordBatch) -> pa.ListArray:
        return shingler_bc.value.sets(batch["text"])

    signatures = stage(
        map_texts(
            texts,
            lambda batch: _compute_signatures(batch, shingle_batch(batch), config),
            _SIGNATURE_SCHEMA,
        )
    ).rows
    eligible = signatures.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    with_min_id = skew_aware_join(
        eligible,
        stage(_holders(eligible, "digest").filter("shared")),
        ["digest"],
        ["doc_id"],
    )
    candidates = stage(
        _find_candidates(with_min_id.filter("coalesce(smallest = doc_id, true)"))
    ).rows
    members = stage(_assign_neighbourhoods(candidates)).rows
    sets = stage(_build_member_sets(texts, members, shingle_batch))
    weights = sets.rows.select(
        "doc_id", (F.size("shingles") + _SET_WEIGHT).alias("weight")
    )
    return _JoinInputs(
        described=signatures,
        copies=with_min_id.filter("smallest != doc_id").selectExpr(
            "doc_id AS node", "smallest AS other"
        ),
        members=members.join(weights.hint("merge"), "doc_id").withColumn(
            "settled", F.lit(False)
        ),
        sets=sets,
    )


def _fit_shingler(texts: DataFrame, config: SimilarityConfig) -> Shingler:
    """Fit a shingler on the most frequent (boilerplate) shingles. Only those repeated within a batch are counted."""
    width = config.shingle_words

    def count_repeated_shingles(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch(
            list(Shingler(width).repeated(batch["text"])), ["shingle", "n"]
        )

    counts = map_texts(
        texts.select("text"), count_repeated_shingles, "shingle bigint, n bigint"
    ).groupBy("shingle")
    counts = stage(counts.agg(F.sum("n").alias("n")), total=F.sum("n"))
    frequent = collect_top_k(
        counts.rows, counts.metrics["total"] or 0, config.frequent_shingles
    )
    return Shingler(
        width, *(column.to_numpy() for column in frequent.sort_by("shingle").columns)
    )


def _compute_signatures(
    batch: pa.RecordBatch, sets: pa.ListArray, config: SimilarityConfig
) -> pa.RecordBatch:
    """Compute the size, digest and prefix of each shingle set.

    At most `slack` of a set's shingles can be missing from a similar set. Their first k common shingles therefore
    fall within the first `slack + k` of each, so the two prefixes overlap by at least `needed` shingles.
    """
    values = sets.values.to_numpy()
    offsets = sets.offsets.to_numpy().astype(np.int64)
    ratio = config.ratio
    sizes = np.diff(offsets)
    slack = sizes * (ratio.denominator - ratio.numerator) // ratio.denominator
    prefix_lengths = np.minimum(slack + _EXTENSION + sizes // _EXTENSION_PER, sizes)
    min_match_sizes = sizes - slack
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_shingles": sizes,
            "digest": pa.array(
                map(xxhash.xxh3_128_digest, np.split(values, offsets[1:-1])),
                pa.binary(),
            ),
            "prefix": to_list_array(
                values[ranges(offsets[:-1], prefix_lengths)],
                lengths_to_offsets(prefix_lengths),
            ),
            "slack": slack.astype(np.int32),
            "needed": np.minimum(
                _EXTENSION + min_match_sizes // _EXTENSION_PER, min_match_sizes
            ).astype(np.int32),
        }
    )


def _holders(df: DataFrame, key: str) -> DataFrame:
    """Return the `smallest` document id for each key value, and whether the value is `shared` by multiple ids."""
    return df.groupBy(key).agg(
        F.min("doc_id").alias("smallest"),
        F.expr("min(doc_id) != max(doc_id) AS shared"),
    )


def _find_candidates(signatures: DataFrame) -> DataFrame:
    """Return the sets that share enough prefix shingles with others, with their unshared shingle count as `own`.

    Counting unshared shingles rather than shared ones avoids a join, since each identifies a single document.
    """
    postings = signatures.select("doc_id", F.explode("prefix").alias("shingle"))
    unshared = (
        _holders(postings, "shingle")
        .filter("NOT shared")
        .selectExpr("smallest", "NULL", "1")
    )
    counts = signatures.selectExpr(
        "doc_id", "size(prefix) - needed AS spare", "0 AS own"
    ).union(unshared)
    has_min_overlap = F.expr("sum(own) <= max(spare) OR count(spare) > 1 AS enough")
    candidates = (
        counts.groupBy("doc_id")
        .agg(F.sum("own").alias("own"), has_min_overlap)
        .filter("enough")
    )
    return skew_aware_join(
        signatures, stage(candidates), ["doc_id"], ["digest"], "inner"
    ).select("doc_id", "prefix", "needed", "own")


def _assign_neighbourhoods(candidates: DataFrame) -> DataFrame:
    """Assign candidates to neighbourhoods, returning one row per `hood` and `doc_id`.

    Each prefix shingle maps to the candidate containing it that has the fewest unshared shingles, which is usually
    the same one across near duplicates. A set skips neighbourhoods that together cover fewer than half of its
    `needed` shingles. Even if two similar sets both do so, at least one common shingle remains.
    """
    postings = candidates.select(
        "doc_id", "needed", "own", F.explode("prefix").alias("shingle")
    )
    neighbourhoods = postings.groupBy("shingle").agg(
        F.expr("min(struct(own, doc_id)).doc_id AS hood"), F.count("*").alias("n")
    )
    assigned = skew_aware_join(
        postings,
        stage(neighbourhoods.filter("n > 1").drop("n")),
        ["shingle"],
        ["doc_id"],
        "inner",
    )
    overlaps = assigned.groupBy("doc_id", "hood").agg(
        F.count("*").alias("n"), F.min("needed").alias("needed")
    )
    doc_window = Window.partitionBy("doc_id")
    is_member = 2 * F.sum("n").over(doc_window.orderBy("n", "hood")) >= F.min(
        "needed"
    ).over(doc_window)
    return (
        overlaps.withColumn("goes", is_member).filter("goes").select("hood", "doc_id")
    )


def _build_member_sets(
    texts: DataFrame,
    members: DataFrame,
    shingle_batch: Callable[[pa.RecordBatch], pa.ListArray],
) -> DataFrame:
    """Recompute full shingle sets for members only, since full sets are several times larger than prefixes."""
    member_texts = skew_aware_join(
        texts,
        stage(members.select("doc_id").distinct()),
        ["doc_id"],
        ["text"],
        "left_semi",
    )
    return map_texts(
        member_texts,
        lambda batch: pa.record_batch(
            {"doc_id": batch["doc_id"], "shingles": shingle_batch(batch)}
        ),
        "doc_id bigint, shingles array<bigint>",
    )


def _find_spanning_edges(inputs: _JoinInputs, config: SimilarityConfig) -> DataFrame:
    """Return edges (`EDGE_SCHEMA`) with the same connected components as the similar pairs in all neighbourhoods."""
    assignments = stage(_assign_blocks(inputs.members, config), most=F.max("blocks"))
    edges = _join_tiles(
        assignments.rows, _ADJACENT_BLOCK_PAIRS, inputs.sets, config, smallest_reachable
    )
    # With at most three blocks in a ring, the adjacent pairs already cover every block pair.
    if (assignments.metrics["most"] or 0) <= 3:
        return edges
    components = connected_components(edges)
    flagged = _flag_largest_component(
        assignments.rows.filter("blocks > 3").select("hood", "doc_id", "weight"),
        components,
    )
    remaining_edges = _join_tiles(
        _assign_blocks(flagged, config),
        _REMAINING_BLOCK_PAIRS,
        inputs.sets,
        config,
        smallest_reachable,
    )
    return components.rows.union(remaining_edges)


def _assign_blocks(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Hash-partition each neighbourhood into `blocks` blocks. The first `loose` hold the members not yet `settled`."""
    members = stage(members).rows
    unsettled_blocks, settled_blocks = (
        f"CAST(ceil(sum(IF({condition}, weight, 0)) / {config.block_shingles}) AS int)"
        for condition in ("NOT settled", "settled")
    )
    agg_exprs = (
        f"{unsettled_blocks} AS loose",
        f"{unsettled_blocks} + {settled_blocks} AS blocks",
        "count(*) AS n",
    )
    block_counts = (
        members.groupBy("hood").agg(*map(F.expr, agg_exprs)).filter("n > 1").drop("n")
    )
    block_expr = "IF(settled, loose + pmod(hash(doc_id), blocks - loose), pmod(hash(doc_id), loose))"
    return skew_aware_join(
        members, stage(block_counts), ["hood"], ["doc_id"], "inner"
    ).withColumn("block", F.expr(block_expr))


def _flag_largest_component(
    members: DataFrame, components: StagedDataFrame
) -> DataFrame:
    """Flag each neighbourhood's largest component as `settled`, since no more edges are needed between its members."""
    labelled = skew_aware_join(
        members, components.select("node AS doc_id", "other"), ["doc_id"], ["hood"]
    )
    labelled = stage(labelled.withColumn("root", F.coalesce("other", "doc_id"))).rows
    sizes = labelled.groupBy("hood", "root").agg(F.sum("weight").alias("weight"))
    largest = sizes.groupBy("hood").agg(
        F.max(F.struct("weight", "root"))["root"].alias("largest")
    )
    with_largest = skew_aware_join(
        labelled, stage(largest), ["hood"], ["doc_id"], "inner"
    )
    return with_largest.selectExpr(
        "hood", "doc_id", "weight", "root = largest AS settled"
    )


def _join_tiles(
    assignments: DataFrame,
    block_pairs_expr: str,
    sets: StagedDataFrame,
    config: SimilarityConfig,
    to_edges: Callable[[np.ndarray, np.ndarray], pa.RecordBatch],
) -> DataFrame:
    """Replicate each member's set to the tiles listed by `block_pairs_expr`, then run the similarity join per tile."""
    ratio = config.ratio

    def join_tile(tile: pa.Table) -> pa.Table:
        build_side = tile.filter(tile["is_stored"])
        probe_side = tile.filter(tile["is_probing"])
        build_ids = build_side["doc_id"].to_numpy()
        probe_ids = probe_side["doc_id"].to_numpy()
        trie = SetTrie(build_side["shingles"].combine_chunks())
        is_similar = np.zeros((len(build_ids), len(probe_ids)), bool)
        for build_index, matches in trie.join(
            probe_side["shingles"].combine_chunks(), ratio
        ):
            is_similar[build_index, matches] = True
        build_indexes, probe_indexes = np.nonzero(is_similar)
        return pa.table(to_edges(build_ids[build_indexes], probe_ids[probe_indexes]))

    unique_pairs_expr = f"array_distinct(transform({block_pairs_expr}, p -> struct(least(p.a, p.b) AS a, greatest(p.a, p.b) AS b)))"
    tile_members = assignments.selectExpr(
        "hood", "doc_id", "block", f"inline({unique_pairs_expr})"
    )
    tile_members = tile_members.selectExpr(
        "hood", "a", "b", "doc_id", "block = a AS is_stored", "block = b AS is_probing"
    )
    tiles = skew_aware_join(
        sets.rows, stage(tile_members), ["doc_id"], ["doc_id"], "inner"
    )
    return tiles.groupBy("hood", "a", "b").applyInArrow(join_tile, EDGE_SCHEMA)


def _pairs_to_edges(first: np.ndarray, second: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"node": np.maximum(first, second), "other": np.minimum(first, second)}
    )
