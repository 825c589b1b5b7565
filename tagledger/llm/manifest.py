"""A Merkle manifest of a dataset: one digest for all records, and a short proof for each.

Records are the leaves of one tree per group, such as a source. Every ``fanout`` consecutive nodes of a
level have one parent, whose digest is that of their digests. At each level the first node of each run is
joined with its siblings by their computed places, and emits the parent. The roots of the groups are the
leaves of one more tree, whose root stands for the whole dataset. The steps of a record hold the digests
that stand beside its path, so whoever has the record and its steps can compute the root again.

Digests are SHA-256 and are hashed as lower-case hex text; tables between the levels hold their 32 bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagledger.llm.common import packed, small_side, stored
from tagledger.operators.sequence import global_sequence

FANOUT = 3
_BYTES = 32  # of a digest
_GROUP_BYTES = 40  # of a group's row, beside its name
_STEPS = "array<struct<left:binary,right:binary>>"


def record_digest(*values: Column) -> Column:
    """The hex digest of a record: each value as its length in bytes, ``:`` and itself, or ``-`` for NULL."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]), 256)


def _hex(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def grow(leaves: DataFrame, largest: int, fanout: int = FANOUT) -> tuple[DataFrame, DataFrame]:
    """The roots (tree, digest) over ``leaves``, and the ``steps`` (tree, at, steps) from each leaf up.

    ``leaves`` has tree, at (gapless from 0 in each tree), size (leaves of the tree) and digest; ``largest``
    is the largest size. A tree of one leaf has that leaf as its root and no steps. Roots of small trees
    pass through the levels that only larger trees need.
    """
    nodes, levels = leaves, []
    while largest > 1:
        runs, run = nodes.where(F.col("at") % fanout == 0), [F.col("digest")]
        for offset in range(1, fanout):
            sibling = nodes.select("tree", F.col("at").alias("place"), F.col("digest").alias(f"sibling{offset}"))
            runs = runs.withColumn("place", F.col("at") + offset).join(sibling, ["tree", "place"], "left").drop("place")
            run.append(F.coalesce(f"sibling{offset}", F.lit(b"")))
        level = stored(runs.select(
            "tree", (F.col("at") / fanout).cast("long").alias("at"), "size", "digest",
            F.when(F.col("size") > 1, F.concat(*run)).otherwise(F.lit(b"")).alias("run")))
        nodes = level.select("tree", "at", F.ceil(F.col("size") / fanout).alias("size"), F.when(
            F.col("size") > 1, F.unhex(F.sha2(_hex(F.col("run")), 256))).otherwise(F.col("digest")).alias("digest"))
        levels.append(level.select("tree", "at", F.array("run").alias("runs")))
        largest = -(-largest // fanout)

    # The digests of all runs above each run, joined from the root down.
    paths = None
    for level in reversed(levels):
        if paths is not None:
            above = stored(paths).select("tree", F.col("at").alias("parent"), F.col("runs").alias("more"))
            level = level.withColumn("parent", (F.col("at") / fanout).cast("long")).join(above, ["tree", "parent"])
            level = level.select("tree", "at", F.concat("runs", "more").alias("runs"))
        paths = level
    if paths is None:
        return nodes.select("tree", "digest"), leaves.select("tree", "at", F.from_json(F.lit("[]"), _STEPS).alias("steps"))

    def step(run: Column, level: Column) -> Column:
        slot = ((F.col("at") / F.pow(F.lit(float(fanout)), level)).cast("long") % fanout).cast("int")
        beside = F.struct(F.substring(run, F.lit(1), slot * _BYTES).alias("left"), F.substring(run, (slot + 1) * _BYTES + 1, F.length(run)).alias("right"))
        return F.when(F.length(run) > 0, beside)

    places = leaves.select("tree", "at", (F.col("at") / fanout).cast("long").alias("parent"))
    steps = places.join(paths.withColumnRenamed("at", "parent"), ["tree", "parent"])
    return nodes.select("tree", "digest"), steps.select("tree", "at", F.array_compact(F.transform("runs", step)).alias("steps"))


def build(
    records: DataFrame, *, leaf_col: str = "leaf", group_col: str = "source", order_col: str = "doc_id", fanout: int = FANOUT
) -> DataFrame:
    """(row, leaf, subroot, root, steps) for each record: itself, hex digests and the steps of its proof.

    ``leaf_col`` holds the hex digest of each record. Within a group records ascend by ``order_col``, those
    without one first, and equal ones by their digest, so the roots do not depend on the order of rows. Groups
    ascend by the bytes of their name, the one without a name first. An empty table gives no rows.
    """
    rows = packed(records).select(
        F.col(f"row.`{group_col}`").alias("group"), F.col(f"row.`{order_col}`").alias("order"),
        F.unhex(F.col(f"row.`{leaf_col}`")).alias("digest"), "row")
    numbered = global_sequence(rows, ["group", "order", "digest"], name="number")
    groups = numbered.groupBy("group").agg(F.min("number").alias("first"), F.count("*").alias("size"))
    groups = stored(global_sequence(groups, ["group"], name="tree"))
    count, largest = groups.agg(F.count("*"), F.max("size")).first()
    named = small_side(groups.withColumnRenamed("group", "of"), F.coalesce(F.octet_length("of"), F.lit(0)) + _GROUP_BYTES)
    placed = stored(numbered.join(named, F.col("group").eqNullSafe(F.col("of"))).select(
        "tree", (F.col("number") - F.col("first")).alias("at"), "size", "digest", "row"))

    subroots, steps = grow(placed.select("tree", "at", "size", "digest"), largest or 0, fanout)
    tops = stored(subroots.select(
        F.lit(0).cast("long").alias("tree"), (F.col("tree") - 1).alias("at"), F.lit(count).cast("long").alias("size"), "digest"))
    top, top_steps = grow(tops, count, fanout)
    root = top.first()
    over = stored(tops.join(top_steps.drop("tree"), "at").select(
        (F.col("at") + 1).alias("tree"), F.col("digest").alias("subroot"), F.col("steps").alias("top_steps")))
    over = small_side(over, F.lit(_GROUP_BYTES) + F.size("top_steps") * _BYTES * fanout)
    return placed.join(steps, ["tree", "at"]).join(over, "tree").select(
        "row",
        _hex(F.col("digest")).alias("leaf"),
        _hex(F.col("subroot")).alias("subroot"),
        F.lit(root and root["digest"].hex()).cast("string").alias("root"),
        F.concat("steps", "top_steps").alias("steps"),
    )


def folded(leaf: Column, steps: Column) -> Column:
    """The root that follows from a record's hex digest and the steps of its proof."""
    return F.aggregate(steps, leaf, lambda own, step: F.sha2(F.concat(_hex(step["left"]), own, _hex(step["right"])), 256))


def proof_digest(steps: Column) -> Column:
    """One hex digest over all digests of a proof, from the record up and from left to right."""
    beside = F.transform(steps, lambda step: _hex(F.concat(step["left"], step["right"])))
    return F.sha2(F.array_join(beside, ""), 256)
