"""Exact duplicates by block naming: equal texts get one integer name, without relying on hashes.

A text is cut into blocks of a fixed size. Blocks that occur more than once are sorted and numbered,
so that equal blocks carry equal integers. Then adjacent names are paired and the pairs are numbered
the same way, until one name is left for a whole text. A block or pair that occurs only once proves
that no other text equals its own, so such a text leaves the process at once; what is shuffled
after the first round are integers of repeated texts only.

Texts of any length are handled, since a round halves the number of names. Hot texts are counted
before they are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagledger.llm.common import ascii_lower, cut, small_side
from tagledger.operators.sequence import global_sequence

BLOCK_CHARS = 32768


def _numbered(parts: DataFrame, by: Sequence[str]) -> DataFrame:
    """(``by``, name): the distinct values that occur more than once, numbered in sorted order."""
    repeated = parts.groupBy(*by).count().where("count > 1").select(*by)
    return global_sequence(repeated, by, name="name")


def _named(parts: DataFrame, by: Sequence[str], size: Column) -> DataFrame:
    """One row per text whose ``parts`` all have a name: id, mark, copies and ``names`` in order."""
    found = parts.join(small_side(_numbered(parts, by), size), list(by)).groupBy("id", "mark", "at", "parts").agg(
        F.first("name").alias("name"), F.sum("copies").alias("copies")
    )
    return (
        found.groupBy("id", "mark", "parts")
        .agg(F.sort_array(F.collect_list(F.struct("at", "name"))).alias("found"), F.first("copies").alias("copies"))
        .where(F.size("found") == F.col("parts"))
        .select("id", "mark", "copies", F.col("found.name").alias("names"))
    )


def name_texts(texts: DataFrame) -> DataFrame:
    """(id, mark, copies, level, name) of every text that may have an equal one.

    ``texts`` has ``id``, ``mark`` (anything that tells texts under one id apart) and ``text``.
    Two texts are equal exactly when their ``level`` and ``name`` are. Texts that are missing from
    the result are equal to no other. ``copies`` counts the rows with this id and text.
    """
    blocks = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{BLOCK_CHARS}}}"), F.lit(0))
    blocks = F.when(F.col("text") == "", F.array(F.lit(""))).otherwise(blocks)
    parts = texts.select("id", "mark", blocks.alias("blocks")).select(
        "id", "mark", F.size("blocks").alias("parts"), F.lit(1).alias("copies"),
        F.posexplode("blocks").alias("at", "block"),
    )
    state, level, done = cut(_named(parts, ["block"], F.octet_length("block") + 16)), 0, []
    while True:
        done.append(state.where(F.size("names") == 1).select(
            "id", "mark", "copies", F.lit(level).alias("level"), F.col("names")[0].alias("name")))
        rest = state.where(F.size("names") > 1)
        if rest.isEmpty():
            break
        # Name 0 stands beside the last one where their number is odd.
        pairs = F.transform(
            F.sequence(F.lit(0), F.size("names") - 1, F.lit(2)),
            lambda i: F.struct(F.get("names", i).alias("left"),
                               F.coalesce(F.get("names", i + 1), F.lit(0)).alias("right")),
        )
        parts = rest.select("id", "mark", "copies", pairs.alias("pairs")).select(
            "id", "mark", "copies", F.size("pairs").alias("parts"), F.posexplode("pairs").alias("at", "pair")
        ).select("id", "mark", "copies", "parts", "at", "pair.left", "pair.right")
        state, level = cut(_named(parts, ["left", "right"], F.lit(24))), level + 1
    named = done[0]
    for more in done[1:]:
        named = named.unionByName(more)
    return named


def exact_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and text_sha256.

    Texts are equal when identical after lower-casing A-Z; NULL counts as empty. Of equal texts the
    one with the largest id is kept. Rows that repeat both id and text share one verdict. An id that
    is NULL counts as the smallest. Other columns are ignored; an empty table gives an empty result.
    """
    text = ascii_lower(F.coalesce(F.col(text_col), F.lit("")))
    texts = documents.select(F.col(id_col).alias("id"), text.alias("text")).withColumn(
        "mark", F.xxhash64("text"))
    named = name_texts(texts)
    groups = named.groupBy("level", "name").agg(
        F.max("id").alias("keep_id"), F.sum("copies").alias("group_size"))
    verdicts = named.join(groups, ["level", "name"]).select(
        F.col("id").alias("of_id"), F.col("mark").alias("of_mark"), "keep_id", "group_size")
    rows = texts.select("id", "mark", F.sha2("text", 256).alias("text_sha256"))
    same = rows["id"].eqNullSafe(verdicts["of_id"]) & (rows["mark"] == verdicts["of_mark"])
    keep = F.when(F.col("of_mark").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return rows.join(verdicts, same, "left").select(
        F.col("id").alias("doc_id"),
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("id").eqNullSafe(keep).alias("kept"),
        "text_sha256",
    )
