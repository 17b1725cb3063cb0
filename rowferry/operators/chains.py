"""Resolve chains of parent references between rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.operators.skew import is_broadcastable, skew_aware_join
from rowferry.workspace import StagedDataFrame, stage

_IS_UNRESOLVED = "outcome IS NULL"
_IS_RESOLVED = "outcome IS NOT NULL"


def resolve_parent_chains(
    edges_df: DataFrame, scope_cols: Sequence[str], node_col: str, parent_col: str
) -> DataFrame:
    """Return the `outcome`, `last` node and `depth` of each node's parent chain.

    The outcome is `root` if the chain ends at a node with no parent, `dangling` if it references a
    missing parent, or `cycle` if it enters a cycle. Nodes must be unique within their scope.

    Uses pointer jumping: each iteration extends an unresolved chain by the path its next ancestor has covered,
    so the distance doubles and a million edges take twenty iterations. Every iteration resolves at least the
    shortest remaining acyclic chain, so once an iteration resolves none, all remaining chains lead to cycles.
    """
    key_cols = [*scope_cols, node_col]
    join_keys = [*scope_cols, "ahead"]
    outcome_expr = f"IF({parent_col} IS NULL, 'root', NULL) AS outcome"
    current = _stage(
        edges_df.selectExpr(
            *key_cols,
            f"{node_col} AS last",
            f"{parent_col} AS ahead",
            "0L AS depth",
            outcome_expr,
        )
    )
    resolved_df = current.rows.filter(_IS_RESOLVED)
    initial_size = current.size
    while unresolved_count := current.metrics["open"]:
        unresolved_df = current.rows.filter(_IS_UNRESOLVED)
        nodes = StagedDataFrame(
            resolved_df.unionByName(unresolved_df), initial_size
        ).select(
            *scope_cols,
            f"{node_col} AS ahead",
            "struct(last, ahead, depth, outcome) AS found",
        )
        if is_broadcastable(current) and not is_broadcastable(nodes):
            # Only a few long chains remain in later iterations, so semi-join first to avoid shuffling every node.
            nodes = stage(
                skew_aware_join(
                    nodes.rows,
                    current.select(*join_keys),
                    join_keys,
                    join_keys,
                    "left_semi",
                )
            )
        current = _stage(
            skew_aware_join(unresolved_df, nodes, join_keys, [node_col]).selectExpr(
                *key_cols,
                "coalesce(found.last, last) AS last",
                "found.ahead AS ahead",
                "depth + coalesce(found.depth + 1, 0) AS depth",
                "IF(found IS NULL, 'dangling', found.outcome) AS outcome",
            )
        )
        if current.metrics["open"] == unresolved_count:
            break
        resolved_df = resolved_df.unionByName(current.rows.filter(_IS_RESOLVED))
    cycles_df = current.rows.filter(_IS_UNRESOLVED).select(
        *key_cols, F.lit("cycle").alias("outcome")
    )
    return resolved_df.select(*key_cols, "outcome", "last", "depth").unionByName(
        cycles_df, allowMissingColumns=True
    )


def _stage(chains_df: DataFrame) -> StagedDataFrame:
    return stage(chains_df, open=F.count_if(F.expr(_IS_UNRESOLVED)))
