"""Mix sources to target weights with a low-discrepancy schedule of equal-token blocks.

The mix is a sequence of slots, each of which takes one block of words from one source. Slot n maps
the n-th point of the golden-ratio sequence through the cumulative shares of slots to its source. The
points fill the unit interval evenly from the start, so every stretch of the mix is close to the
target weights, not just the whole. A source's documents are laid end to end in a seeded random
order and cut into blocks of equal length; its k-th slot takes its k-th block, and starts over when
they run out.

Blocks grow with the corpus, so that the schedule stays small. A source whose target would fill few of
them has shorter blocks, and the more slots: each source comes near its target at any size of the
corpus. Offsets are prefix sums over hashed cells, so that a source
that holds most of the corpus is spread over many tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagledger.llm.common import cut, packed, small_side

SLOTS = 1 << 18
LEAST_SLOTS = 1024  # slots of a source, unless its target has fewer words
CELLS = 4096
MOST_PASSES = 3  # how often a document may be taken
_GOLDEN = (math.sqrt(5) - 1) / 2


def count_words(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; none in NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """(source, weight): the ``weights`` in turn over the sources by code point, NULL last."""
    # One row per source: a window without a key is fine on a table of sources.
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    choice = F.array(*[F.lit(float(w)) for w in weights])
    return sources.select("source", F.get(choice, place % len(weights)).alias("weight"))


def targets(sources: DataFrame, most_passes: int = MOST_PASSES) -> DataFrame:
    """Add ``target``: the words each source gives to a mix as large as all sources together.

    ``sources`` has source, source_size and weight. A target stops at ``most_passes`` times the
    source's size, and the excess goes to the others by weight. With every source at the level at
    which it fills up (its limit by weight), those whose level lies below the common one are full.
    """
    limit = F.col("source_size") * F.lit(float(most_passes))
    up_to = Window.orderBy("level").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    ranked = sources.withColumn("most", limit).withColumn("level", F.col("most") / F.col("weight"))
    ranked = ranked.select(
        "*",
        F.sum("source_size").over(everything).alias("total"),
        (F.sum("weight").over(everything) - F.sum("weight").over(up_to)).alias("open_weight"),
        F.sum("most").over(up_to).alias("filled"),
    )
    full = F.col("filled") + F.col("level") * F.col("open_weight") < F.col("total")
    ranked = ranked.withColumn("full", full)
    left = F.col("total") - F.coalesce(F.sum(F.when(F.col("full"), F.col("most"))).over(everything), F.lit(0.0))
    shared = F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    target = F.when(F.col("full"), F.col("most")).otherwise(F.least("most", left * F.col("weight") / shared))
    return ranked.select(*sources.columns, F.coalesce(target, F.lit(0.0)).alias("target"))


def schedule(sources: DataFrame, slots: int) -> DataFrame:
    """(slot, number, turn): which source each slot takes from, and its how-manieth slot that is.

    ``sources`` has ``number`` and ``due``, the slots that its target fills. Points and shares meet in cells of the unit interval,
    so that a slot is compared only with the sources whose share touches its cell.
    """
    below = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    shares = sources.where("due > 0").select(
        "number", "due", F.sum("due").over(below).alias("high"),
        F.sum("due").over(Window.partitionBy()).alias("total"),
    ).select("number", ((F.col("high") - F.col("due")) / F.col("total")).alias("low"),
             (F.col("high") / F.col("total")).alias("high"))
    last = F.max("high").over(Window.partitionBy())
    shares = shares.withColumn("high", F.when(F.col("high") == last, 2.0).otherwise(F.col("high")))
    cell = lambda x: F.least(F.floor(x * CELLS), F.lit(CELLS - 1))
    shares = shares.withColumn("cell", F.explode(F.sequence(cell(F.col("low")), cell(F.col("high")))))
    point = (F.col("id") + 0.5) * F.lit(_GOLDEN)
    points = sources.sparkSession.range(slots).select(
        F.col("id").alias("slot"), (point - F.floor(point)).alias("point"))
    taken = points.withColumn("cell", cell(F.col("point"))).join(shares, "cell").where(
        "point >= low AND point < high")
    # A source fills a bounded number of slots at any size, so that they always fit a window.
    turn = F.row_number().over(Window.partitionBy("number").orderBy("slot")) - 1
    return taken.select("slot", "number", turn.cast("long").alias("turn"))


def laid_out(documents: DataFrame, seed: int) -> DataFrame:
    """Add ``start``: words of the same source (``number``) before a document in random order."""
    draw = F.xxhash64(F.lit(seed), "id", "mark")
    rows = documents.withColumn("draw", draw).withColumn("cell", F.pmod("draw", F.lit(CELLS)))
    before = Window.partitionBy("number").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = rows.groupBy("number", "cell").agg(F.sum("size").alias("words")).select(
        "number", "cell", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("number", "cell").orderBy("draw", "id", "mark").rowsBetween(
        Window.unboundedPreceding, -1)
    placed = rows.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    return placed.join(cells, ["number", "cell"]).select(
        *documents.columns, (F.col("offset") + F.col("inside")).alias("start"))


def mix(
    documents: DataFrame,
    weights: tuple[int, ...] = (1, 2, 3),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    slots: int = SLOTS,
    seed: int = 17,
) -> DataFrame:
    """One row per document: id, mark, size, source_size, target, taken and times.

    ``taken`` counts the words that the slots take from the document, repeats included, and
    ``times`` the slots that take its beginning: how often it enters a mix of whole documents.
    ``mark`` is a hash of the text, to tell rows with one id apart. NULL texts have no words. NULL
    is a source of its own. Where all texts are empty, nothing is taken.
    """
    sized = cut(documents.select(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("mark"), F.col(source_col).alias("source"),
        count_words(F.col(text_col)).alias("size")))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = sources.join(
        cyclic_weights(sources, weights).withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))
    ).drop("of")
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    plan = cut(targets(weighted).withColumn("number", number))
    total = plan.agg(F.sum("source_size")).first()[0] or 0
    longest = max(1, math.ceil(total / slots))
    length = F.greatest(F.lit(1), F.least(F.lit(longest), F.floor(F.col("target") / LEAST_SLOTS))).cast("long")
    plan = plan.withColumn("length", length).withColumn("due", F.col("target") / F.col("length"))
    taken = schedule(plan, math.ceil(plan.agg(F.sum("due")).first()[0] or 0))
    blocks = F.greatest(F.lit(1), F.ceil(F.col("source_size") / F.col("length")))
    used = taken.join(plan.select("number", blocks.alias("blocks")), "number").where(
        F.col("turn") < F.col("blocks") * MOST_PASSES
    ).groupBy("number", (F.col("turn") % F.col("blocks")).alias("block")).agg(F.count("*").alias("times"))

    placed = cut(laid_out(
        sized.join(plan.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of", "source", "weight"),
        seed))
    first = F.floor(F.col("start") / F.col("length"))
    last = F.floor((F.col("start") + F.greatest("size", F.lit(1)) - 1) / F.col("length"))
    pieces = placed.select("id", "mark", "number", "start", "size", "length", F.explode(F.sequence(first, last)).alias("block"))
    inside = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * F.col("length")) - F.greatest(
        F.col("start"), F.col("block") * F.col("length"))
    takes = pieces.join(used, ["number", "block"]).groupBy("number", "start", "mark", "id").agg(
        F.sum(inside * F.col("times")).alias("taken"),
        F.max(F.when(F.col("block") == F.floor(F.col("start") / F.col("length")), F.col("times"))).alias("times"),
    ).toDF("of_number", "of_start", "of_mark", "of_id", "taken", "times")
    same = "number = of_number AND start = of_start AND mark = of_mark AND id <=> of_id"
    return placed.join(takes, F.expr(same), "left").select(
        "id", "mark", "size", "source_size", "target",
        F.coalesce("taken", F.lit(0)).cast("long").alias("taken"),
        F.coalesce("times", F.lit(0)).cast("long").alias("times"))


def mixed(documents: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents of the mix, each as often as slots take its beginning, with their own columns.

    Rows that repeat both id and text are taken equally often.
    """
    takes = mix(documents, id_col=id_col, text_col=text_col, **options).groupBy("id", "mark").agg(F.max("times").alias("times"))
    takes = small_side(cut(takes.where("times > 0").select(F.struct("id", "mark", "times").alias("take"))), F.lit(32))
    rows = packed(documents)
    same = F.col(f"row.`{id_col}`").eqNullSafe(F.col("take.id")) & (F.xxhash64(F.col(f"row.`{text_col}`")) == F.col("take.mark"))
    repeated = rows.join(takes, same).select("row", F.explode(F.sequence(F.lit(1), F.col("take.times"))).alias("pass"))
    return repeated.select("row.*")
