"""Resolve parent links into chain roots and depths by pointer jumping.

Every node starts pointing at its parent. In each round a pending node looks up the node it points
at and takes over that node's pointer, adding its distance, so the distance covered doubles per
round: a chain of depth d is resolved in about log2(d) rounds, each one equi-join. A node becomes
resolved when it points at a root, poisoned when it points at a node with conflicting parents. A
round in which no pending node resolves proves that the rest lie on or below a cycle.

Every round's state is checkpointed to the session's shared checkpoint folder, so the lineage stays
one round long and a lost executor recomputes one round at most. The lookup of a popular root (a
key holding many children) is a skewed join key, which adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagledger.session import checkpoint_dir

RESOLVED, PENDING, POISONED = "R", "P", "X"


def initial_state(edges: DataFrame, node: str, parent: str) -> DataFrame:
    """(node, ptr, dist, status) for every distinct non-NULL node."""
    per_node = (
        edges.where(F.col(node).isNotNull())
        .groupBy(F.col(node).alias("node"))
        .agg(
            F.countDistinct(parent).alias("_parents"),
            F.max(parent).alias("_parent"),
        )
    )
    present = per_node.select(F.col("node").alias("_parent"), F.lit(True).alias("_present"))
    with_parent = per_node.join(present, "_parent", "left")
    starts_chain = (F.col("_parents") == 0) | F.col("_present").isNull()
    status = (
        F.when(F.col("_parents") > 1, POISONED)
        .when(starts_chain, RESOLVED)
        .otherwise(PENDING)
    )
    return with_parent.select(
        "node",
        F.when(F.col("_parents") > 1, None)
        .when(starts_chain, F.col("node"))
        .otherwise(F.col("_parent"))
        .alias("ptr"),
        F.when(F.col("_parents") > 1, None).when(starts_chain, 0).otherwise(1).alias("dist"),
        status.alias("status"),
    )


def jump(state: DataFrame) -> DataFrame:
    """One round: every pending node follows its pointer's pointer."""
    done = state.where(F.col("status") != PENDING)
    pending = state.where(F.col("status") == PENDING)
    target = state.select(
        F.col("node").alias("ptr"),
        F.col("ptr").alias("_tptr"),
        F.col("dist").alias("_tdist"),
        F.col("status").alias("_tstatus"),
    )
    moved = pending.join(target, "ptr", "left").select(
        "node",
        F.when(F.col("_tstatus") == POISONED, None).otherwise(F.col("_tptr")).alias("ptr"),
        F.when(F.col("_tstatus") == POISONED, None)
        .otherwise(F.col("dist") + F.col("_tdist"))
        .alias("dist"),
        F.coalesce(F.col("_tstatus"), F.lit(POISONED)).alias("status"),
    )
    return done.unionByName(moved)


def resolve_chains(
    edges: DataFrame, node: str = "subscription_id", parent: str = "parent_id"
) -> DataFrame:
    """(node, resolved_root, depth); NULL for nodes with conflicting parents, on or below a cycle,
    or below such a node."""
    checkpoint_dir(edges.sparkSession)
    state = initial_state(edges, node, parent).checkpoint(eager=True)
    pending = state.where(F.col("status") == PENDING).count()
    while pending:
        state = jump(state).checkpoint(eager=True)
        now = state.where(F.col("status") == PENDING).count()
        if now == pending:
            break
        pending = now
    resolved = F.col("status") == RESOLVED
    return state.select(
        F.col("node").alias(node),
        F.when(resolved, F.col("ptr")).alias("resolved_root"),
        F.when(resolved, F.col("dist")).cast("int").alias("depth"),
    )
